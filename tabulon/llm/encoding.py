"""Token ids of texts by public tokenizer files, ready to run inside Spark tasks.

The Spark driver reads the tokenizer's file once and ships its bytes, so executors
need no copy of it. Byte-level BPE files of the ``tokenizers`` library are run by
``tiktoken``, which gives the same ids several times faster; any other layout goes
to the file's own library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import regex

# A merge pair never crosses a match of this pattern. The usual form also has a
# look-ahead for runs of white space; `_GAP` cuts those runs beforehand instead.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# White space as Unicode defines it; Python's own \s has four control characters more.
_SPACE = "\t-\r \x85\xa0  -     　"
# A match starts where its run starts, so a long run is tried once, not from each of its characters.
_GAP = re.compile(f"(?<![{_SPACE}])[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])")
# Between a letter and a following word or sign, a match of `_WORDS` always ends.
_SAFE_CUT = regex.compile(r"(?<=\p{L})(?= \p{L}|[^\s\p{L}\p{N}'])")


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind (the file's extension) and content of a tokenizer file."""
    with open(path, "rb") as file:
        return path.rsplit(".", 1)[-1], file.read()


@lru_cache(maxsize=4)
def load_encoder(kind: str, content: bytes) -> Encoder:
    """The encoder of a tokenizer file; Python workers keep it from task to task."""
    if kind == "model":
        return SentencePieceEncoder(content)
    if kind == "json":
        layout = json.loads(content)
        return ByteLevelEncoder(layout) if ByteLevelEncoder.fits(layout) else LibraryEncoder(content)
    raise ValueError(f"Unknown kind of tokenizer file: .{kind}")


class Encoder:
    """Ids of whole texts, without added begin, end or other special tokens."""

    def encode(self, text: str) -> list[int]:
        return self.encode_batch([text])[0]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, worked out in one call of the library."""
        raise NotImplementedError

    def pieces(self, text: str, most: int) -> Iterator[str]:
        """Parts whose ids, one after another, are those of the text; about ``most`` characters each if possible."""
        yield text


class LibraryEncoder(Encoder):
    """Any tokenizer of the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content.decode("utf-8"))

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch(texts, add_special_tokens=False)]


class SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


def byte_of_character() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies: visible Latin-1 characters stand for themselves, the rest follow from code point 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelEncoder(Encoder):
    """Byte-level BPE whose ids follow the order of its merges."""

    def __init__(self, layout: dict):
        from tiktoken import Encoding

        self._special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        stands_for = byte_of_character()
        ranks = {
            bytes(stands_for[c] for c in token): i
            for token, i in layout["model"]["vocab"].items()
            if token not in self._special
        }
        self._encoding = Encoding("byte_level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fits(layout: dict) -> bool:
        """Whether the file is plain byte-level BPE, for which ranks and merges agree."""
        model, before = layout["model"], layout.get("pre_tokenizer") or {}
        if model.get("type", "BPE") != "BPE" or before.get("type") != "ByteLevel" or layout.get("normalizer"):
            return False
        if before.get("add_prefix_space") or not before.get("use_regex", True) or model.get("dropout"):
            return False
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in layout["added_tokens"]):
            return False
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [model["vocab"].get(a + b) for a, b in merges]
        return merged == list(range(256, 256 + len(merges)))

    def _between_special(self, text: str) -> list[str]:
        return self._split.split(text) if self._split else [text]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in texts]
        owners, parts = [], []
        for i, text in enumerate(texts):
            for between in self._between_special(text):
                start = 0
                if between not in self._special:
                    for gap in _GAP.finditer(between):
                        owners.append(i)
                        parts.append(between[start : gap.end()])
                        start = gap.end()
                owners.append(i)
                parts.append(between[start:] if start else between)
        ordinary = [p for p in parts if p not in self._special]
        # The library starts a thread for each batch, which a single text does not repay.
        plain = iter(self._encoding.encode_ordinary_batch(ordinary, num_threads=1)) if len(texts) > 1 else map(self._encoding.encode_ordinary, ordinary)
        for i, part in zip(owners, parts):
            if part in self._special:
                ids[i].append(self._special[part])
            else:
                ids[i] += next(plain)
        return ids

    def pieces(self, text: str, most: int) -> Iterator[str]:
        if len(text) <= most:
            yield text
            return
        for part in self._between_special(text):
            start = 0
            while part not in self._special and len(part) - start > most and (cut := _SAFE_CUT.search(part, start + most)):
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:]
