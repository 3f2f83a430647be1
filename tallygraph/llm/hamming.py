"""Segment layout for multi-index Hamming search over 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint, with the XOR masks of the Hamming ball to search around its value."""

    shift: int
    width: int
    flips: list[int]

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1


def build_segments(radius: int, n_segments: int) -> list[Segment]:
    """Split 64 bits into segments so that fingerprints within `radius` bits match in at least one Hamming ball.

    The segment radii, each plus one, sum to `radius + 1`. By the pigeonhole principle, two fingerprints that
    match in no segment must differ in more than `radius` bits.
    """
    if not 0 <= radius < 64 or not 2 <= n_segments <= 64:
        raise ValueError(
            "The radius must be 0 to 63 bits, and the number of segments 2 to 64."
        )
    segments, shift = [], 0
    for i in range(min(n_segments, radius + 1)):
        width, max_flips = (
            len(range(i, 64, n_segments)),
            len(range(i, radius + 1, n_segments)) - 1,
        )
        flips = [
            sum(1 << bit for bit in bits)
            for n in range(max_flips + 1)
            for bits in combinations(range(width), n)
        ]
        segments.append(Segment(shift, width, flips))
        shift += width
    return segments
