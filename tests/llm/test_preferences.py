from __future__ import annotations

from tabulon.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def rendered(role: str, text: str) -> str:
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_shared_turns_are_the_prompt(spark):
    # Conversations made up for the test.
    start = [("system", "Be brief."), ("user", "Two and two?"), ("assistant", "Four."), ("user", "Sure?")]
    pairs = {
        1: (start + [("assistant", "Yes.")], start + [("assistant", "No."), ("user", "Oh.")]),
        2: (start, start),
        3: ([("assistant", "Hi")], [("user", "Hi")]),
        4: (start[:2] + [("assistant", "4")], start[:2]),
        5: (start, []),
        6: ([("user", None), (None, "x"), ("assistant", "a")], [("user", ""), ("", "x"), ("assistant", "b")]),
    }
    table = lambda side: spark.createDataFrame(
        [(i, k, *turn, 0) for i, pair in pairs.items() for k, turn in enumerate(pair[side]) for _ in range(2)] + [(None, 0, "user", "x", 0)], SCHEMA)
    rows = sorted(format_preferences(table(0), table(1)).collect(), key=lambda r: (r["turn"], r["position"]))
    assert {r["id"] for r in rows} == {1, 3, 4, 6}
    for i in (1, 3, 4, 6):
        shared = next((k for k, (a, b) in enumerate(zip(*pairs[i])) if [x or "" for x in a] != [x or "" for x in b]), min(map(len, pairs[i])))
        own = [r for r in rows if r["id"] == i]
        assert [r["text"] for r in own if r["part"] == "prompt"] == [rendered(a or "", b or "") for a, b in pairs[i][0][:shared]]
        for side, part in enumerate(("chosen", "rejected")):
            turns = pairs[i][side][shared:]
            assert [(r["text"], r["learn"]) for r in own if r["part"] == part] == [(rendered(a, b), a == "assistant") for a, b in turns]
        assert not any(r["learn"] for r in own if r["part"] == "prompt")


def test_equal_turn_numbers_and_empty_tables(spark):
    chosen = spark.createDataFrame([(1, None, "user", "b", 0), (1, None, "user", "a", 0), (1, 1, "assistant", "x", 0)], SCHEMA)
    rejected = spark.createDataFrame([(1, None, "user", "a", 0), (1, None, "user", "b", 0), (1, 1, "assistant", "y", 0)], SCHEMA)
    rows = format_preferences(chosen, rejected).orderBy("part", "turn", "position").collect()
    assert [r["part"] for r in rows] == ["chosen", "prompt", "prompt", "rejected"] and rows[1]["text"] == rendered("user", "a")
    assert format_preferences(chosen.limit(0), rejected).count() == 0
