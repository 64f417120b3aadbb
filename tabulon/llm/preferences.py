"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_TURN = -(1 << 63)


def turns_of(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, name: str) -> DataFrame:
    """One row per turn: its messages in a fixed order, repeated ones once."""
    message = F.struct(
        F.coalesce(conversations[role_col].cast("string"), F.lit("")).alias("role"), F.coalesce(conversations[text_col].cast("string"), F.lit("")).alias("text"))
    turn = F.coalesce(conversations[turn_col].cast("long"), F.lit(FIRST_TURN))
    return conversations.select(conversations[id_col].alias("id"), turn.alias("turn"), message.alias("message")).groupBy("id", "turn").agg(
        F.array_sort(F.collect_set("message")).alias(name))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """Rendered turns of each pair: ``id``, ``part``, ``turn``, ``position``, ``text`` and ``learn``.

    The turns that both conversations start with are the ``prompt`` and appear once. What
    follows are the two completions, ``chosen`` and ``rejected``. Only completion turns of
    ``learn_role`` are to be learnt from; the mask ``learn`` is false for all else. Joined in
    the order of ``turn`` and ``position``, prompt and completion are a conversation in the
    ChatML layout.

    Pairs of equal conversations and ids that are on one side only say nothing about
    preference and are left out, as are null ids. Turns with equal numbers are ordered by
    role and text, repeated rows count once, null turn numbers come first, and null roles
    and texts are empty. Each turn is a row of its own, so conversations may have any length.
    """
    names = (id_col, turn_col, role_col, text_col)
    both = turns_of(chosen, *names, "chosen").join(turns_of(rejected, *names, "rejected"), ["id", "turn"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = both.groupBy("id").agg(F.min(F.when(differs, F.col("turn"))).alias("parts_at"), F.count("chosen").alias("a"), F.count("rejected").alias("b"))
    parting = parting.where("parts_at is not null and a > 0 and b > 0").select("id", "parts_at")
    shared = F.col("turn") < F.col("parts_at")
    part = lambda name, messages: F.struct(F.lit(name).alias("part"), F.col(messages).alias("messages"))
    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    turns = both.join(parting, "id").select("id", "turn", F.explode(parts).alias("p")).select("id", "turn", "p.part", F.posexplode("p.messages").alias("position", "message"))
    text = F.concat(F.lit("<|im_start|>"), F.col("message.role"), F.lit("\n"), F.col("message.text"), F.lit("<|im_end|>\n"))
    return turns.select("id", "part", "turn", "position", text.alias("text"), ((F.col("part") != "prompt") & (F.col("message.role") == learn_role)).alias("learn"))
