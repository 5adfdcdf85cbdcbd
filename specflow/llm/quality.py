"""Text quality classifier: kernel ridge regression on document statistics by random Fourier features.

Each text is reduced to a few shares and lengths. Cosines of random projections of these
approximate a Gaussian kernel, so a ridge regression on them fits curved boundaries. Its normal
equations are sums over rows: every partition adds up its own, and only these sums are combined.
Isotonic regression on labelled rows kept out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.words import word_blocks

STATISTICS = ("log_words", "log_word_length", "repeated_next", "distinct_words", "letterless_words",
              "symbols", "exclamations", "capitals", "digits", "stops")
FEATURES, KERNEL_WIDTH, RIDGE, CELLS = 128, 3.0, 1e-3, 200


@dataclass
class QualityModel:
    """Scaling of the statistics, regression weights and the calibrated score at ``raw`` values."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        raw = _features(statistics, self.mean, self.scale) @ self.weights
        return np.clip(np.interp(raw, self.raw, self.calibrated), 0.0, 1.0)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` (see ``STATISTICS``) of every whole text; null counts as empty."""
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_statistics_only, "doc_id long, statistics array<double>"))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``statistics`` and ``quality`` (0 or 1); rows with nulls are ignored.

    Three quarters of the rows, chosen by a hash of their statistics, fit the regression; the rest
    calibrate it. Without labelled rows every score is 0.5. The driver receives about 8,000 sums and
    200 calibration cells, however many rows there are.
    """
    labelled = labelled.where("statistics IS NOT NULL AND quality IN (0, 1)").select("statistics", F.col("quality").cast("double"))
    moments = labelled.agg(*(f(F.col("statistics")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop))).first()
    if moments[0] is None:
        none = np.zeros(len(STATISTICS))
        return QualityModel(none, none + 1, np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    mean, scale = np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-3)
    held_back = F.pmod(F.xxhash64("statistics"), F.lit(4)) == 0

    sums = (labelled.where(~held_back).mapInArrow(partial(_normal_equations, mean=mean, scale=scale), "cell int, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    n = FEATURES + 1
    flat = np.zeros(n * (n + 1))
    flat[sums["cell"].to_numpy(int)] = sums["value"]
    gram, right = flat[:n * n].reshape(n, n), flat[n * n:]
    gram = np.triu(gram) + np.triu(gram, 1).T
    weights = np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1]) * np.eye(n), right)

    cells = (labelled.where(held_back).mapInArrow(partial(_calibration_cells, mean=mean, scale=scale, weights=weights),
                                                  "cell int, quality double")
             .groupBy("cell").agg(F.count("*").alias("n"), F.sum("quality").alias("ones")).orderBy("cell").toPandas())
    if cells.empty:
        return QualityModel(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return QualityModel(mean, scale, weights, _cell_middle(cells["cell"].to_numpy()),
                        isotonic(cells["ones"].to_numpy(float), cells["n"].to_numpy(float)))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, from ``document_statistics``."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_matrix(batch["statistics"])))], ["doc_id", "score"])

    return statistics.mapInArrow(scores, "doc_id long, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel, at_least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose whole text scores below ``at_least``; no join or shuffle."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(model.score(_text_statistics(batch[text_col])) >= at_least))

    return docs.mapInArrow(good, docs.schema)


def isotonic(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rising shares fitted to ``ones`` out of ``n`` per cell by pooling adjacent violators.

    Each cell is first drawn towards the overall share with the weight of one row.
    """
    overall = ones.sum() / n.sum()
    pools: list[list[float]] = []
    for good, total in zip(ones + overall, n + 1):
        pools.append([good, total, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, total, cells = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + total, pools[-1][2] + cells]
    return np.repeat([p[0] / p[1] for p in pools], [int(p[2]) for p in pools])


# --- per batch ---

def _byte_kinds() -> np.ndarray:
    """0 letter (also every non-ASCII byte), 1 capital, 2 digit, 3 stop, 4 exclamation or question mark, 5 space, 6 symbol."""
    kinds = np.full(256, 6, np.int8)
    kinds[128:] = 0
    kinds[97:123] = 0
    kinds[65:91] = 1
    kinds[48:58] = 2
    kinds[[ord(c) for c in ".,;:'\"-()"]] = 3
    kinds[[ord(c) for c in "!?"]] = 4
    kinds[[9, 10, 11, 12, 13, 32]] = 5
    return kinds


def _text_statistics(texts: pa.Array) -> np.ndarray:
    kinds, out = _byte_kinds(), np.zeros((len(texts), len(STATISTICS)))
    for block in word_blocks(texts):
        own = kinds[block.data]
        counts = np.stack([np.diff(np.concatenate([[0], np.cumsum(own == k)])[block.bounds]) for k in range(7)])
        size = np.maximum(1, counts.sum(axis=0) - counts[5])
        words = np.diff(block.first)
        some, row = np.maximum(1, words), block.row_of_word()
        again = np.zeros(len(row), bool)
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((block.hashes, row))
        new = np.ones(len(row), bool)
        new[1:] = (block.hashes[order][1:] != block.hashes[order][:-1]) | (row[1:] != row[:-1])
        letters = np.concatenate([[0], np.cumsum(own <= 1)])
        letterless = letters[block.end] == letters[block.start]
        per_row = lambda marked: np.bincount(row[marked], minlength=len(words))
        out[block.rows] = np.stack([
            np.log1p(words), np.log(size / some), per_row(again) / some, per_row(new) / some, per_row(letterless) / some,
            counts[6] / size, counts[4] / size, counts[1] / size, counts[2] / size, counts[3] / size], axis=1)
    return out


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _statistics_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(_text_statistics(batch["text"]))], ["doc_id", "statistics"])


def _features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of the scaled statistics, and a constant."""
    rng = np.random.default_rng(20240504)
    directions = rng.standard_normal((len(STATISTICS), FEATURES)) / KERNEL_WIDTH
    waves = np.cos((statistics - mean) / scale @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.concatenate([waves * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1))], axis=1)


def _normal_equations(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One partition's sums: the upper triangle of the Gram matrix, then the right-hand side."""
    n = FEATURES + 1
    gram, right = np.zeros((n, n)), np.zeros(n)
    for batch in batches:
        x = _features(_matrix(batch["statistics"]), mean, scale)
        gram += x.T @ x
        right += x.T @ batch["quality"].to_numpy()
    cells = np.concatenate([np.flatnonzero(np.triu(np.ones((n, n)))), n * n + np.arange(n)])
    if gram[-1, -1]:
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(np.concatenate([gram.ravel(), right])[cells])],
                                         ["cell", "value"])


def _cell_middle(cell: np.ndarray) -> np.ndarray:
    """Raw scores from -0.5 to 1.5 are calibrated in ``CELLS`` cells."""
    return (cell + 0.5) * 2 / CELLS - 0.5


def _calibration_cells(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray,
                       weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = _features(_matrix(batch["statistics"]), mean, scale) @ weights
        cell = np.clip((raw + 0.5) * CELLS / 2, 0, CELLS - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cell), batch["quality"]], ["cell", "quality"])
