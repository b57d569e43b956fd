"""Sparse 0/1 matrices by rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stemtally.llm.text import ranges


@dataclass
class SparseRows:
    """Compressed rows: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        row = np.repeat(np.arange(self.height), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return SparseRows(starts, row[order], self.height)

    def work(self, other: SparseRows) -> np.ndarray:
        """For each one of this matrix, how many ones of ``other`` it meets in the product."""
        return np.diff(other.starts)[self.columns]

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries, in order of row and column.

        Gustavson's way: row i of the product is the sum of the rows of ``other``
        that row i of this matrix names.
        """
        work = self.work(other)
        row = np.repeat(np.repeat(np.arange(self.height), np.diff(self.starts)), work)
        column = other.columns[np.repeat(other.starts[self.columns], work) + ranges(work)]
        entry = np.sort(row * other.width + column, kind="stable")
        first = np.flatnonzero(np.concatenate((entry[:1] == entry[:1], entry[1:] != entry[:-1])))
        return *np.divmod(entry[first], max(1, other.width)), np.diff(np.concatenate((first, [len(entry)])))
