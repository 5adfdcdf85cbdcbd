"""Fill-in-the-middle samples: a text cut in three, its middle moved to the end.

A language model that reads such samples learns to write what belongs between two given parts. The
cuts lie between units, which are lines by default. One regular expression is made for every row, with
the units that the prefix and the middle take as counted groups. They are possessive, so a text of a
million lines is matched in one pass without a stack. A single replacement then puts the sample together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def fill_in_middle(docs: DataFrame, seed: int, rate: int = 100, suffix_first: int = 50, unit: str = LINE,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a sample made of every whole text, and how it was cut.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (characters, null for plain
    samples) and ``output``. ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those
    as ``<S>suffix<P>prefix<M>middle`` (``spm``), the others as ``<P>prefix<S>suffix<M>middle`` (``psm``). The
    rest stays plain, as do empty texts and texts that contain a marker. ``unit`` must match every text
    piece by piece without gaps, and must not have groups.

    Cuts and forms follow from ``seed`` and the id alone, so rows that repeat an id are cut at the same draws
    and a run gives the same samples again. A null text counts as empty, a null id as an empty one. All
    columns stay; those with the names of new ones are replaced.
    """
    # columns of docs may have any name, so they travel in a struct
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256).alias("hash"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))

    def draw(k: int) -> Column:
        return F.conv(F.substring("hash", 8 * k - 7, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    cut = [F.pmod(draw(k), F.col("n") + 1) for k in (1, 2)]
    rows = rows.select(
        "row", "text", "n", F.least(*cut).alias("start"), F.greatest(*cut).alias("end"),
        F.when((F.col("text") == "") | marked | (F.pmod(draw(3), F.lit(100)) >= rate), PLAIN)
        .when(F.pmod(draw(4), F.lit(100)) < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST).alias("form"))
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)\z",
                              F.col("start"), F.col("end") - F.col("start"))
    order = F.when(F.col("form") == SUFFIX_FIRST, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.withColumn("output", F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))
    parts = sample_parts("output", "form")
    new = ["n", "form", "prefix_chars", "middle_chars", "output"]
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], "n", "form",
                       F.length(parts[0]).cast("long").alias("prefix_chars"), F.length(parts[1]).cast("long").alias("middle_chars"), "output")


def sample_parts(output: str = "output", form: str = "form") -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a sample; null for plain ones."""
    first = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    prefix = F.when(F.col(form) == SUFFIX_FIRST, F.substring_index(first, PREFIX, -1)).when(
        F.col(form) == PREFIX_FIRST, _without(F.substring_index(first, SUFFIX, 1), PREFIX))
    suffix = F.when(F.col(form) == SUFFIX_FIRST, _without(F.substring_index(first, PREFIX, 1), SUFFIX)).when(
        F.col(form) == PREFIX_FIRST, F.substring_index(first, SUFFIX, -1))
    return prefix, F.when(F.col(form) != PLAIN, middle), suffix


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that a sample was made of."""
    prefix, middle, suffix = sample_parts(output, form)
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(F.concat(prefix, middle, suffix))


def _without(text: Column, marker: str) -> Column:
    return F.substr(text, F.lit(len(marker) + 1))
