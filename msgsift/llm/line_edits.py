"""Edit distance matching for lines, and the join keys used to find candidate matches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd base for a polynomial hash modulo 2**64, which hashes each variant in constant time regardless of its length.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VARIANTS_PER_BATCH = 65_536


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether two sequences differ by at most `max_edits` insertions, deletions and substitutions."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if mismatch is None:
        return True
    edits = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        within_edit_distance(left[mismatch + i :], right[mismatch + j :], max_edits - 1)
        for i, j in edits
    )


@dataclass(frozen=True)
class EditBound:
    """Edit distance threshold: lines match within `max_edits` edits, measured in `unit`s (word or character).

    Lines shorter than `min_length` units must match exactly. Words are split on ASCII whitespace, whose kind and
    amount are ignored. A line of n units has about n ** max_edits deletion variants.
    """

    max_edits: int = 1
    unit: str = "word"
    min_length: int = 5

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_length
        ):
            raise ValueError(f"Invalid {self}")

    def units(self, words: list[bytes]) -> list[bytes]:
        return (
            words
            if self.unit == "word"
            else [character.encode() for character in b" ".join(words).decode()]
        )

    def matches(self, line: bytes, other: bytes) -> bool:
        return within_edit_distance(
            self.units(line.split()), self.units(other.split()), self.max_edits
        )

    def anchor_slices(self, length: int) -> list[tuple[int, slice]]:
        """Return indexed segments of a line, such that any two lines within the edit bound share at least one.

        Of k + 1 disjoint segments of the shorter line, k edits leave one intact: the first at the same offset, the
        last at the same offset from the end, or another shifted by at most k. Widths are rounded down to two
        significant bits, so lines of similar length usually need only one width.
        """
        max_edits, segments = self.max_edits, set()
        for shorter_length in (
            range(max(length - max_edits, self.min_length), length + 1)
            if max_edits
            else ()
        ):
            max_width = shorter_length // (max_edits + 1)
            width = max_width - max_width % (1 << max(max_width.bit_length() - 2, 0))
            inner = (
                (idx, idx * width + shift)
                for idx in range(1, max_edits)
                for shift in range(-max_edits, max_edits + 1)
            )
            segments.update(
                (idx, start, width)
                for idx, start in ((0, 0), *inner, (max_edits, length - width))
            )
        return [
            (idx, slice(start, start + width))
            for idx, start, width in segments
            if start >= 0
        ]

    def variants(self, line: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashes of the remaining units and of the deleted positions, for every deletion of up to `max_edits` units."""
        units = self.units(line.split())
        unit_hashes = np.fromiter(map(xxh3_64_intdigest, units), np.uint64, len(units))
        prefix_sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(
            unit_hashes * np.cumprod(np.full(len(units), _BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        yield prefix_sums[-1:], prefix_sums[:1]
        for n_deleted in range(1, self.max_edits + 1):
            for deletions in batched(
                combinations(range(len(units)), n_deleted), _VARIANTS_PER_BATCH
            ):
                keys = np.full(len(deletions), prefix_sums[-1])
                gaps = np.zeros(len(deletions), np.uint64)
                for positions in np.array(deletions, np.uint64).T[::-1]:
                    keys = prefix_sums[positions] + (
                        keys - prefix_sums[positions + 1]
                    ) * np.uint64(_INVERSE)
                    gaps = gaps * np.uint64(_BASE) + positions + 1
                yield keys, gaps
