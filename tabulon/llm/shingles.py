"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# White space separates words; A-Z become lower case.
WORD_BYTES = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
GROUP_BYTES = 1 << 19
# Odd numbers have inverses modulo 2^64, so that a hash can be shifted to any position.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over their range."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Hashes of all runs of ``size`` words; a text of fewer words is one shingle, one without words none."""

    def __init__(self, size: int = 5):
        self.size = size
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, length: int) -> None:
        if len(self.powers) < length:
            factors = np.full((2, length), [[BASE], [INVERSE]], np.uint64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.cumprod(factors, axis=1, dtype=np.uint64)

    def sets(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The sorted, distinct hashes of each text."""
        lines: list[list[bytes]] = []
        held = 0
        for text in texts:
            lines.append(words := (text or b"").translate(WORD_BYTES).split())
            held += len(text or b"") + 8 * len(words)
            if held > GROUP_BYTES:
                yield from self._sets(lines)
                lines, held = [], 0
        yield from self._sets(lines)

    def _sets(self, lines: list[list[bytes]]) -> Iterator[np.ndarray]:
        buffer = np.frombuffer(b" ".join(b" ".join(words) for words in lines if words) + b" ", np.uint8)
        self._reach(len(buffer) + 1)
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[buffer] * self.powers[: len(buffer)], out=sums[1:])
        ends = np.flatnonzero(buffer == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        at = 0
        for words in lines:
            n = len(words)
            if not n:
                yield np.zeros(0, np.uint64)
                continue
            last = max(n - self.size + 1, 1)
            first = starts[at : at + last]
            end = ends[at + n - last : at + n]
            hashes = np.sort(mix((sums[end] - sums[first]) * self.inverses[first]))
            yield hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            at += n
