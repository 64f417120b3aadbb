from __future__ import annotations

import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulon.llm.encoding import ByteLevelEncoder, load_encoder, read_tokenizer
from tabulon.llm.token_counts import balanced_batches, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(BYTE_LEVEL)
# Made up for the test: white space of all kinds, contractions, digits, signs, a special token's string.
PARTS = ["It's ", "  ", "\n\n", " \t x", "naïve", "日本語", "\x1c", " ", "12 345", "<|endoftext|>", "don't", "!?", " ", "é'll", "á", "🙂", "\x85", "_"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6)), max_size=12))
def test_byte_level_ids_equal_the_library(parts):
    text = "".join(parts)
    encoder = load_encoder(*read_tokenizer(BYTE_LEVEL))
    assert isinstance(encoder, ByteLevelEncoder)
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == expected
    assert [i for piece in encoder.pieces(text, 5) for i in encoder.encode(piece)] == expected


@pytest.mark.parametrize("text", ["word" + " " * 1_000_000, "\n" * 1_000_000, (" " * 999 + "a") * 1000])
def test_long_runs_of_blanks_take_no_longer_than_other_text(text):
    encoder = load_encoder(*read_tokenizer(BYTE_LEVEL))
    start = time.process_time()
    found = encoder.encode(text)
    assert time.process_time() - start < 1
    assert found == LIBRARY.encode(text, add_special_tokens=False).ids


def test_batches_are_balanced_by_bytes():
    encoder = load_encoder(*read_tokenizer(BYTE_LEVEL))
    texts = ["naïve " * 400, None, "日本 " * 900, "a b"] * 3
    batches = list(balanced_batches(texts, encoder, 2000))
    sizes = [sum(len(piece.encode()) for piece in pieces) for _, pieces in batches]
    assert max(sizes) < 2000 * 3 and len(batches) > 5
    joined = [""] * len(texts)
    for owners, pieces in batches:
        for i, piece in zip(owners, pieces):
            joined[i] += piece
    assert joined == [t or "" for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_of_odd_rows(spark, name):
    long = "word and more, " * 5000
    rows = [(1, None), (2, ""), (3, "Hello  there"), (3, "Hello  there"), (4, long), (None, "x <|endoftext|> y")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, os.path.join(FOLDER, name), limit=1000, batch_bytes=1000).collect()
    encoder = load_encoder(*read_tokenizer(os.path.join(FOLDER, name)))
    assert sorted(map(tuple, got), key=str) == sorted(
        ((i, len((t or "").encode()), n := len(encoder.encode(t or "")), n > 1000) for i, t in rows), key=str
    )
    assert count_tokens(docs.limit(0), os.path.join(FOLDER, name)).count() == 0
