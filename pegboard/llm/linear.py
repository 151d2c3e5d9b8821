"""Linear classifiers on hashed word features, fitted on bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pegboard.llm.words import text_pieces

_ADDRESS_BITS = 20


@dataclass
class Entries:
    """A sparse matrix: the value at each (row, column), with the number of rows and columns."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int
    columns: int

    def take(self, chosen: np.ndarray) -> "Entries":
        """The rows where ``chosen`` is true, renumbered."""
        keep = chosen[self.row]
        return Entries((np.cumsum(chosen) - 1)[self.row[keep]], self.column[keep], self.value[keep], int(chosen.sum()), self.columns)

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray, columns: int) -> "Entries":
        """Ones at the columns that each row lists."""
        flat = lists.combine_chunks()
        row = np.repeat(np.arange(len(flat)), flat.value_lengths().to_numpy(zero_copy_only=False))
        return cls(row, flat.flatten().to_numpy(), np.ones(len(row)), len(flat), columns)

    def lists(self) -> pa.ListArray:
        """The columns of each row, which must be in order."""
        ends = np.searchsorted(self.row, np.arange(self.rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, self.column.astype(np.int64))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.rows)


class FeatureIndex:
    """Finds the column of each chosen feature hash."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes.astype(np.uint64))
        self.first = np.searchsorted(self.hashes >> np.uint64(64 - _ADDRESS_BITS), np.arange((1 << _ADDRESS_BITS) + 1)).astype(np.int32)

    def entries(self, features: np.ndarray, row: np.ndarray, rows: int) -> Entries:
        """Which rows have which chosen features, each counted once."""
        slot = features >> np.uint64(64 - _ADDRESS_BITS)
        some = np.flatnonzero(self.first[slot + np.uint64(1)] > self.first[slot])
        features, row = features[some], row[some]
        at = np.minimum(np.searchsorted(self.hashes, features), max(len(self.hashes) - 1, 0))
        hit = self.hashes[at] == features if len(self.hashes) else np.zeros(0, dtype=bool)
        pairs = np.unique(row[hit].astype(np.int64) * max(len(self.hashes), 1) + at[hit])
        return Entries(pairs // max(len(self.hashes), 1), pairs % max(len(self.hashes), 1), np.ones(len(pairs)), rows, len(self.hashes))


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def score(self, entries: Entries) -> np.ndarray:
        """Probability of class 1 for each row."""
        return sigmoid(entries.times(self.weights) + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(entries: Entries, target: np.ndarray, penalty: float = 1.0, steps: int = 250) -> LinearModel:
    """Logistic regression on targets from 0 to 1, by Adam over all rows."""
    weights, bias = np.zeros(entries.columns), float(np.log((target.sum() + 1) / (len(target) - target.sum() + 1)))
    first, second = np.zeros(entries.columns + 1), np.zeros(entries.columns + 1)
    for step in range(1, steps + 1):
        error = sigmoid(entries.times(weights) + bias) - target
        slope = np.bincount(entries.column, entries.value * error[entries.row], entries.columns) + penalty * weights
        slope = np.append(slope, error.sum()) / max(len(target), 1)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return LinearModel(weights, float(bias))


def feature_counts(features: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
    """Arrow function: how many texts of class 1 and of class 0 in a batch have each feature.

    The batches have ``target`` and ``text``; ``features`` gives the feature hashes of some texts with the text of each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = batch.column("target").to_numpy()
            for first, last, data, offsets in text_pieces(batch.column("text")):
                hashes, row = features(data, offsets)
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
                found, inverse = np.unique(hashes[fresh], return_inverse=True)
                ones = np.bincount(inverse, target[first:last][row[fresh]], len(found))
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(ones), pa.array(np.bincount(inverse, minlength=len(found)) - ones)],
                                      names=["feature", "ones", "zeros"])
    return run


FEATURE_COUNTS = "feature long, ones double, zeros double"
