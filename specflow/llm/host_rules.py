"""Text quality rules with a verdict on the host, by built-in Spark functions only.

Simple rules fail single documents. A host most of whose documents fail is likely to be bad
altogether, so its other documents go too. Failure rates of small hosts say little; they are drawn
towards the rate of all hosts by a beta prior that is estimated from the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specflow.sources.scratch import materialize

SPACE, NOT_SPACE = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def judge_by_host(docs: DataFrame, min_words: int = 10, max_repeated: float = 0.2, max_host_rate: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Text counts, the verdict of the text rules and the final verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words
    in 5-word windows that occur twice or more in the text), ``base_failed`` (too few words, or too large
    a share of them repeated), ``host_rate`` (the host's failure rate after shrinking) and ``kept``
    (neither the text nor the host failed). A null text has no words and fails. A document without a
    host is judged by its text alone. Every input row is judged, repeated ids too.
    """
    counts = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                         *text_counts(F.col(text_col).cast("string")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = materialize(counts.withColumn("base_failed", failed), "text-counts")
    hosts = materialize(host_rates(judged), "host-rates")
    return (judged.join(hosts, "host", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate",
                    (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept")))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host`` and ``host_rate``: failures shrunk by a beta prior whose moments match those of all hosts.

    The spread that chance alone gives hosts of their sizes is taken off the spread of the rates. The
    prior weighs as much as 2 to 10,000 documents.
    """
    hosts = (judged.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failures")))
    rate = F.col("failures") / F.col("n")
    prior = (hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise"))
             .select("mean", (F.col("mean") * (1 - F.col("mean"))).alias("single"), "spread", "noise").first())
    if prior is None or prior["mean"] is None:
        return hosts.select("host", F.lit(0.0).alias("host_rate"))
    between = prior["spread"] - prior["single"] * prior["noise"]
    weight = min(10_000.0, max(2.0, prior["single"] / between - 1)) if between > 0 else 10_000.0
    return hosts.select("host", ((F.col("failures") + weight * prior["mean"]) / (F.col("n") + weight)).alias("host_rate"))


def text_counts(text: Column) -> list[Column]:
    """The five counts of ``judge_by_host`` as columns of one projection."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({NOT_SPACE}+)"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    found = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                            _repeated_words(w, 5).cast("long").alias("n_repeat_words")))
    return [F.inline(F.array(found)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Number of words covered by ``width``-word windows that occur more than once."""
    windows = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))).otherwise(F.array().cast("array<bigint>"))
    return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w, width)))


def _covered(windows: Column, width: int) -> Column:
    """Sort window hashes with their places, keep places next to an equal hash, add up what each covers anew."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = _with(placed, lambda s: F.transform(
        F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])), lambda x: x["i"]))
    return _with(F.sort_array(places), lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - at, F.lit(width)))), F.lit(0), lambda a, b: a + b))
