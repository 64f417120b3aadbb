"""Search for many phrases at once by the Wu-Manber method.

All phrases are aligned at their first ``reach`` bytes, the length of the shortest. A
table tells for the hash of each block of text how far the search may jump before any
phrase could end there. Where it says nowhere, the phrases that have this block at
their end are compared with the text itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

BLOCK = 12
TABLE_BITS = 22
# Short phrases would shorten the jumps of long ones, so each range of lengths is searched on its own.
LENGTH_RANGES = (4, 12, 24)


class AlignedPhrases:
    """Phrases of about one length."""

    def __init__(self, phrases: list[bytes]):
        self.reach = reach = min(map(len, phrases))
        self.block = block = min(BLOCK, max(1, reach // 2 + 1))
        self.mask = mask = (1 << TABLE_BITS) - 1
        self.jumps = jumps = bytearray([min(255, reach - block + 1)]) * (mask + 1)
        self.by_end: dict[bytes, list[bytes]] = defaultdict(list)
        for phrase in phrases:
            for end in range(max(block, reach - 254), reach + 1):
                k = hash(phrase[end - block : end]) & mask
                if jumps[k] > reach - end:
                    jumps[k] = reach - end
            self.by_end[phrase[reach - block : reach]].append(phrase)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        reach, block, mask, jumps, by_end = self.reach, self.block, self.mask, self.jumps, self.by_end
        end, last = reach, len(text)
        while end <= last:
            seen = text[end - block : end]
            if jump := jumps[hash(seen) & mask]:
                end += jump
                continue
            for phrase in by_end.get(seen, ()):
                if text.startswith(phrase, end - reach):
                    yield end - reach, phrase
            end += 1


class PhraseSearch:
    def __init__(self, phrases: Iterable[bytes]):
        length_range = lambda phrase: sum(len(phrase) >= x for x in LENGTH_RANGES)
        ordered = sorted(set(phrases) - {b""}, key=length_range)
        self.groups = [AlignedPhrases(list(group)) for _, group in groupby(ordered, length_range)]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(position, phrase) of every occurrence, overlapping ones too."""
        for group in self.groups:
            yield from group.find(text)
