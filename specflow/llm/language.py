"""Language identification with interpolated Kneser-Ney character models.

Every language gets a model of letters given the up to two before them in the same word, counted
over all its training texts. A text gets the language whose model needs the fewest nats per letter.
Counts are kept under the full n-gram, 21 bits for each letter, so no two n-grams of any script share a
number. The models grow with the corpus: Spark writes them to the shared folder, and every Python
process that scores texts reads them from there into sorted arrays. The driver never holds them.

Texts left out of the counts calibrate the result: how often the choice is right at a given lead
over the second language, and how many nats per letter a text of a language needs at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.quality import isotonic
from specflow.llm.words import row_blocks, text_bytes
from specflow.sources.scratch import fresh_dir, materialize

ORDER, SYMBOL_BITS = 3, 21
#: Languages with fewer texts are counted whole; none of their texts calibrates.
FEW_TEXTS = 200
HELD_COUNTS = 3_000_000
UNDETERMINED = "und"
LEADS = 64


@dataclass
class Table:
    """Numbers by n-gram in sorted arrays."""

    keys: np.ndarray
    values: np.ndarray

    def at(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(keys), self.values.shape[1]))
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[place] == keys)[:, None], self.values[place], 0.0)


@dataclass
class LanguageModels:
    """Where the counts of all languages are stored, and what is small: discounts and calibration."""

    folder: str
    languages: list[str]
    discounts: dict[tuple[str, int], float]
    symbols: int
    confidence: np.ndarray | None = None
    most_nats: dict[str, float] | None = None

    def nats(self, keys: np.ndarray) -> np.ndarray:
        """Cost of the last letter of each n-gram, a column per language."""
        tables = _stored_tables(self.folder)
        none = Table(np.empty(0, np.int64), np.empty((0, 2)))
        out = np.empty((len(keys), len(self.languages)), np.float32)
        for column, language in enumerate(self.languages):
            p = np.full(len(keys), 1.0 / self.symbols)
            for order in range(1, ORDER + 1):
                own = keys & np.int64((1 << SYMBOL_BITS * order) - 1)
                count = tables.get((language, order, False), none).at(own)[:, 0]
                total, followers = tables.get((language, order, True), none).at(own >> SYMBOL_BITS).T
                discount = self.discounts.get((language, order), 0.5)
                seen = total > 0
                p = np.where(seen, (np.maximum(count - discount, 0) + discount * followers * p) / np.maximum(total, 1), p)
            out[:, column] = -np.log(np.maximum(p, 1e-12))
        return out


@lru_cache(2)
def _stored_tables(folder: str) -> dict[tuple[str, int, bool], Table]:
    """By language and order: n-gram counts, and (True) totals and continuations of contexts."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
    rows = pyarrow.dataset.dataset(path, filesystem=files, format="parquet").to_table()
    languages = rows["lang"].combine_chunks().dictionary_encode()
    code = languages.indices.to_numpy().astype(np.int64) * 2 * ORDER + rows["order"].to_numpy() * 2 - 2 + rows["context"].to_numpy()
    keys, values = rows["key"].to_numpy(), np.stack([rows["n"].to_numpy(), rows["followers"].to_numpy()], 1).astype(np.float64)
    by_table = np.lexsort((keys, code))
    code, keys, values = code[by_table], keys[by_table], values[by_table]
    found, first = np.unique(code, return_index=True)
    names = languages.dictionary.to_pylist()
    return {(names[c // (2 * ORDER)], int(c % (2 * ORDER)) // 2 + 1, bool(c % 2)): Table(keys[at:to], values[at:to])
            for c, at, to in zip(found, first, [*first[1:], len(code)])}


def fit_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Count all texts with a language, but for one in sixteen (by a hash of the text) that calibrates.

    Languages with fewer than ``FEW_TEXTS`` texts are counted whole. Copies of a text each count.
    """
    known = texts.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    common = [r["lang"] for r in known.groupBy("lang").count().where(F.col("count") >= FEW_TEXTS).collect()]
    calibrating = (F.pmod(F.xxhash64("text"), F.lit(16)) == 0) & F.col("lang").isin(common)
    level = materialize(known.where(~calibrating).mapInArrow(_gram_counts, "lang string, gram long, n long")
                        .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")

    tables, discounts = [], {}
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # how many different letters precede; at the start of a word nothing does, so occurrences count
            lower = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1)
            initial = (F.shiftright("gram", SYMBOL_BITS * (order - 1)).bitwiseAND((1 << SYMBOL_BITS) - 1) == 0) & F.lit(order > 1)
            level = materialize(level.select("lang", lower.alias("gram"), F.when(initial, F.col("n")).otherwise(F.lit(1)).alias("n"))
                                .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
        of_order = [F.lit(order).alias("order"), "key", "n", "followers"]
        tables.append(level.select("lang", F.col("gram").alias("key"), "n", F.lit(0).cast("long").alias("followers"))
                      .select("lang", F.lit(False).alias("context"), *of_order))
        tables.append(level.groupBy("lang", F.shiftright("gram", SYMBOL_BITS).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("followers"))
                      .select("lang", F.lit(True).alias("context"), *of_order))
        for row in level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect():
            discounts[row.lang, order] = min(0.95, max(0.1, row.once / max(1, row.once + 2 * row.twice)))
    languages = sorted({lang for lang, _ in discounts})
    symbols = max([1, *(r["count"] for r in level.groupBy("lang").count().collect())])  # letters of the largest alphabet
    folder = fresh_dir(texts.sparkSession, "language-models")
    reduce(DataFrame.unionByName, tables).write.parquet(folder)
    models = LanguageModels(folder, languages, discounts, symbols)
    return _calibrated(models, known.where(calibrating)) if languages else models


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text.

    Returns ``doc_id``, ``lang_pred`` (``und`` for a null text or one without letters), ``score``
    (probability that the choice is right, 0 for ``und``), ``nats_per_letter`` and ``rejected``:
    whether the text fits even its best language worse than nearly all texts of that language do. Of languages
    that fit equally well, the first by name is chosen.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = broadcast.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for batch in batches:
            best, lead, nats = _choices(own, batch["text"])
            known = best < len(own.languages)
            score = np.where(known, own.confidence[_lead_cell(lead)] if own.confidence is not None else 0.0, 0.0)
            limit = np.array([*((own.most_nats or {}).get(x, np.inf) for x in own.languages), -1.0])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(nats, mask=~known),
                 pa.array(~known | (nats > limit[best]))],
                ["doc_id", "lang_pred", "score", "nats_per_letter", "rejected"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, nats_per_letter double, rejected boolean"))


def _calibrated(models: LanguageModels, texts: DataFrame) -> LanguageModels:
    """Fit confidence by lead, and each language's largest usual cost, on texts that weren't counted."""
    broadcast = texts.sparkSession.sparkContext.broadcast(models)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = broadcast.value
        for batch in batches:
            best, lead, nats = _choices(own, batch["text"])
            known = best < len(own.languages)
            right = np.array([*own.languages, ""], object)[best] == batch["lang"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].filter(pa.array(known)), pa.array(_lead_cell(lead[known]).astype(np.int32)),
                 pa.array(right[known].astype(np.int32)), pa.array(nats[known])], ["lang", "cell", "right", "nats"])

    found = materialize(texts.mapInArrow(leads, "lang string, cell int, right int, nats double"), "leads")
    cells = found.groupBy("cell").agg(F.count("*").alias("n"), F.sum("right").alias("ones")).toPandas()
    n, ones = np.zeros(LEADS), np.zeros(LEADS)
    n[cells["cell"]], ones[cells["cell"]] = cells["n"], cells["ones"]
    models.confidence = isotonic(ones, n) if n.sum() else np.linspace(0.5, 1, LEADS)
    usual = found.where("right = 1").groupBy("lang").agg(F.avg("nats"), F.stddev_pop("nats")).collect()
    models.most_nats = {lang: mean + 6 * max(deviation, 0.05) for lang, mean, deviation in usual}
    return models


# --- per batch ---

@lru_cache(1)
def _symbols() -> np.ndarray:
    """A number for every letter, the same for both cases; 0 for all other characters."""
    table = np.zeros(0x110000, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0]) + 1
    return table


def _letters(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For blocks of rows: the key of every letter with the two before it in its word, and its row.

    The end of a word counts as a letter.
    """
    data, offsets = text_bytes(texts)
    table = _symbols()
    for rows in row_blocks(offsets):
        own = data[offsets[rows.start]:offsets[rows.stop]]
        symbols = table[np.frombuffer(own.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        starts = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])[offsets[rows.start:rows.stop + 1] - offsets[rows.start]]
        row = np.repeat(np.arange(rows.stop - rows.start, dtype=np.int32), np.diff(starts))
        initial = starts[:-1][starts[:-1] < len(symbols)]
        key, before, within = symbols.copy(), symbols, None
        for k in range(1, ORDER):
            shifted = np.zeros_like(symbols)
            shifted[1:] = before[:-1]
            shifted[initial] = 0
            before = shifted if within is None else np.where(within, shifted, 0)
            within = before > 0
            key |= before << (SYMBOL_BITS * k)
        real = key >> SYMBOL_BITS | symbols
        keep = (symbols > 0) | (real > 0)
        yield rows, key[keep], row[keep]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language, passed on when a task holds ``HELD_COUNTS`` of them."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        names, code = np.unique(batch["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for rows, keys, row in _letters(batch["text"]):
            of_letter = code[rows][row]
            for i in np.unique(of_letter):
                held.setdefault(str(names[i]), []).append(_summed(keys[of_letter == i]))
        if sum(len(k) for parts in held.values() for k, _ in parts) > HELD_COUNTS:
            held = {lang: [_summed(*map(np.concatenate, zip(*parts)))] for lang, parts in held.items()}
            if sum(len(parts[0][0]) for parts in held.values()) > HELD_COUNTS // 2:
                yield from _count_rows(held)
                held = {}
    yield from _count_rows({lang: [_summed(*map(np.concatenate, zip(*parts)))] for lang, parts in held.items()})


def _summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if n is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _count_rows(held: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    for lang, parts in held.items():
        for keys, n in parts:
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(keys)), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])


def _choices(models: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: index of the best language (their number if there is no letter), its lead over the second in nats, its nats per letter."""
    n_languages = len(models.languages)
    best, lead, nats = np.full(len(texts), n_languages), np.zeros(len(texts)), np.zeros(len(texts))
    if not n_languages:
        return best, lead, nats
    for rows, keys, row in _letters(texts):
        different = np.unique(keys)
        cost = models.nats(different)
        place = _places(different, keys)
        size = np.bincount(row, minlength=rows.stop - rows.start)
        total = np.stack([np.bincount(row, cost[:, i][place], len(size)) for i in range(n_languages)])
        order = np.sort(total, axis=0)
        some = size > 0
        best[rows] = np.where(some, total.argmin(axis=0), n_languages)
        lead[rows] = (order[1] - order[0]) if n_languages > 1 else size
        nats[rows] = order[0] / np.maximum(1, size)
    return best, lead, nats


def _places(different: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in the sorted ``different``: most by a direct table, clashes by search."""
    table = np.zeros(1 << 20, np.int32)
    slot = lambda k: (k ^ (k >> 17) ^ (k >> 31)) & ((1 << 20) - 1)
    table[slot(different)] = np.arange(len(different))
    place = table[slot(keys)]
    wrong = np.flatnonzero(different[place] != keys)
    place[wrong] = np.searchsorted(different, keys[wrong])
    return place


def _lead_cell(lead: np.ndarray) -> np.ndarray:
    return np.minimum(LEADS - 1, np.log2(1 + np.maximum(lead, 0)) * 4).astype(int)
