"""Bounds on text length and common subsequence length implied by a similarity threshold.

Two texts with similarity of at least t become equal after a few character deletions from each.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Search:
    """The similarity threshold and tuning parameters for a similarity join.

    With `recall` below 1, `find_similar_spellings` uses a cheaper, sketch-based join. At any text
    length, it finds about that fraction of the names exactly at the threshold, and a higher
    fraction of closer matches. The other tuning parameters never affect the result.
    """

    threshold: float
    recall: float = 1.0
    broadcast_bytes: int = 64 << 20
    texts_per_tile: int = 2_000
    few_long_texts: int = 64
    crowded_block: int = 10_000
    texts_per_cell: int = 200_000

    @staticmethod
    def _drops(length: str, ratio: float) -> str:
        # The epsilon keeps floating-point error from tightening the bound.
        return f"int(({length}) * {ratio + 1e-9}d)"

    def most_drops(self, length: str) -> str:
        """Return SQL for the maximum deletions for any match, which also bounds its extra length."""
        return self._drops(length, 2 * (1 - self.threshold) / self.threshold)

    def most_shorter(self, length: str) -> str:
        """Return SQL for how many characters shorter a matching text can be."""
        return self._drops(length, 2 * (1 - self.threshold) / (2 - self.threshold))

    def drops_between(self, length: str, other_length: str) -> str:
        """Return SQL for the maximum total deletions between similar texts of the given lengths."""
        return self._drops(f"{length} + {other_length}", 1 - self.threshold)

    def fewest_common(self, length: str, other_length: str) -> str:
        """Return SQL for the common subsequence length that texts of these lengths need to match."""
        return f"shiftright({length} + {other_length} - {self.drops_between(length, other_length)} + 1, 1)"
