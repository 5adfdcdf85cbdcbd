"""Specification records as a catalogue of models: unit checks, spec sheets, doubtful types."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.functions.keys import make_key, model_key, type_key
from specflow.functions.parse import parse_int_text
from specflow.schema import ATTRIBUTE_FIELDS, RAW_FIELDS
from specflow.sources.scratch import materialize

# Metric unit, the imperial unit that follows in parentheses, and its amount in one metric unit.
UNIT_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("kg", "pounds", "2.204620"),
    ("mm", "inches", "0.039370"),
    ("ccm", "cubic inches", "0.061024"),
    ("litres", "US gallons", "0.264172"),
    ("km/h", "mph", "0.621371"),
)

NUMBER_RE = r"([0-9]+(?:\.[0-9]+)?)"
TWO_UNITS_RE = rf"^{NUMBER_RE} ([a-z/]+) \({NUMBER_RE} ([A-Za-z ]+)\)\z"


def _half_last_digit(number: Column) -> Column:
    """Half a unit of the last written digit: 0.05 for ``186.0``, 0.5 for ``790``."""
    decimals = F.length(F.regexp_extract(number, r"\.([0-9]+)", 1))
    return F.concat(F.lit("0."), F.repeat(F.lit("0"), decimals), F.lit("5")).try_cast("decimal(24,12)")


def unit_mismatches(records: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """Values such as ``"186.0 kg (410.1 pounds)"`` whose two numbers disagree beyond rounding.

    Either number may be off by half a unit of its last written digit. Decimal arithmetic keeps
    the comparison exact for numbers of up to 14 digits before and 10 after the point.
    """
    factors = F.create_map(*[F.lit(v) for metric, imperial, f in UNIT_PAIRS for v in (f"{metric}|{imperial}", Decimal(f))])
    values = records.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ATTRIBUTE_FIELDS])).alias("v")).select(
        id_col, "v.*").where(F.trim("value").rlike(TWO_UNITS_RE))
    a, metric_unit, b, imperial_unit = (F.regexp_extract(F.trim("value"), TWO_UNITS_RE, i) for i in (1, 2, 3, 4))
    read = values.select(
        "*", a.try_cast("decimal(24,10)").alias("a"), b.try_cast("decimal(24,10)").alias("b"),
        _half_last_digit(a).alias("half_a"), _half_last_digit(b).alias("half_b"),
        F.try_element_at(factors, F.concat(metric_unit, F.lit("|"), imperial_unit)).alias("f"))
    expected = F.col("a") * F.col("f")
    return read.where(F.abs(F.col("b") - expected) > F.col("half_a") * F.col("f") + F.col("half_b")).select(
        id_col, "column_name", "value", F.col("a").cast("double").alias("metric"),
        F.col("b").cast("double").alias("imperial"), expected.cast("double").alias("expected_imperial"))


def model_spec_sheets(records: DataFrame) -> DataFrame:
    """One sheet per make, model and year with the commonest value of the type and each attribute.

    Values are trimmed, missing ones don't vote, and the smallest of equally common values wins.
    ``conflicts`` names the fields on which the records of the model differ.
    """
    fields = ("type", *ATTRIBUTE_FIELDS)
    values = records.select(
        make_key("make").alias("make_key"), model_key("model").alias("model_key"), parse_int_text("year").alias("year"),
        *[F.nullif(F.trim(f), F.lit("")).alias(f) for f in fields],
    ).where("make_key IS NOT NULL AND model_key IS NOT NULL AND year IS NOT NULL")
    sheets = values.groupBy("make_key", "model_key", "year").agg(
        F.count("*").alias("n_records"),
        F.array_compact(F.array(*[F.when(F.min(f) != F.max(f), F.lit(f)) for f in fields])).alias("conflicts"),
        *[F.mode(f, True).alias(f) for f in fields])
    return sheets.select("make_key", "model_key", "year", "n_records", "conflicts", *fields)


def complete_spec_sheets(sheets: DataFrame) -> DataFrame:
    """Spec sheets whose gaps are filled from the nearest other year of the same model.

    Of two equally near years the earlier one counts. Only values that a sheet had at first are carried over.
    ``filled`` names the filled fields, and ``filled_from`` the years that their values come from. A
    window holds the years of one model, however many records those had.
    """
    fields = ("type", *ATTRIBUTE_FIELDS)
    by_year = Window.partitionBy("make_key", "model_key").orderBy("year")
    earlier, later = by_year.rowsBetween(Window.unboundedPreceding, -1), by_year.rowsBetween(1, Window.unboundedFollowing)
    held = {f: F.when(F.col(f).isNotNull(), F.struct("year", F.col(f).alias("value"))) for f in fields}
    near = sheets.select("make_key", "model_key", "year", *fields,
                         *[F.last(held[f], True).over(earlier).alias(f"{f}_before") for f in fields],
                         *[F.first(held[f], True).over(later).alias(f"{f}_after") for f in fields])

    def carried(f: str) -> Column:
        before, after = F.col(f"{f}_before"), F.col(f"{f}_after")
        later_is_nearer = before.isNull() | (after["year"] - F.col("year") < F.col("year") - before["year"])
        return F.when(F.col(f).isNull(), F.when(after.isNotNull() & later_is_nearer, after).otherwise(before))

    gaps = near.select("make_key", "model_key", "year", *fields, *[carried(f).alias(f"{f}_carried") for f in fields])
    return gaps.select(
        "make_key", "model_key", "year",
        F.array_compact(F.array(*[F.when(F.col(f"{f}_carried").isNotNull(), F.lit(f)) for f in fields])).alias("filled"),
        F.array_compact(F.array(*[F.col(f"{f}_carried")["year"] for f in fields])).alias("filled_from"),
        *[F.coalesce(f, F.col(f"{f}_carried")["value"]).alias(f) for f in fields])


# Attributes that tell types apart by the number they start with.
TYPE_MEASURES: tuple[str, ...] = (
    "displacement", "dry_weight", "front_wheel_travel", "fuel_capacity", "ground_clearance", "power",
    "rear_wheel_travel", "seat_height", "top_speed", "total_weight", "wheelbase", "front_tire", "gearbox", "compression",
)
# How many listings of 0.3 times the overall variance steady the variance of a type.
PRIOR_ROWS, PRIOR_SPREAD = 3.0, 0.3


def mislabelled_types(records: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """The type that each listing's measurements suggest, and whether it differs from the stated one.

    Every type is described by the mean and variance of each measurement (naive Bayes with normal
    distributions). A listing is judged without itself and its copies: their share is subtracted
    from the sums of their type. The sums hold one entry per type, so every task can have them all.
    Listings without a type are left out.
    """
    fields = F.to_json(F.struct(*RAW_FIELDS))
    measured = materialize(records.select(
        id_col, type_key("type").alias("type_key"), F.sha2(fields, 256).alias("text_id"),
        *[F.regexp_extract(c, r"^\s*([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double").alias(c) for c in TYPE_MEASURES],
    ).where("type_key IS NOT NULL"), "type-measures")
    copied = materialize(measured.groupBy("text_id").agg(F.count("*").alias("n_equal")).where("n_equal > 1"), "copies")

    def sums(c: str) -> Column:
        return F.struct(F.count(c).alias("n"), F.coalesce(F.sum(c), F.lit(0.0)).alias("x"),
                        F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0)).alias("xx"))

    types = materialize(measured.groupBy("type_key").agg(
        F.count("*").alias("n_rows"), *[sums(c).alias(c) for c in TYPE_MEASURES]), "type-sums")
    overall = F.struct(*[F.struct(F.avg(c).alias("mean"), F.var_pop(c).alias("var")).alias(c) for c in TYPE_MEASURES])
    known = (measured.join(copied, "text_id", "left").withColumn("n_equal", F.coalesce("n_equal", F.lit(1)))
             .withColumn("types", types.agg(F.collect_list(F.struct(*types.columns))).scalar())
             .withColumn("overall", measured.agg(overall).scalar()))

    def fit(of_type: Column) -> Column:
        own = F.when(of_type["type_key"] == F.col("type_key"), F.col("n_equal")).otherwise(0)
        score = F.log(of_type["n_rows"] - own + 0.5)
        for c in TYPE_MEASURES:
            x, total, every = F.col(c), of_type[c], F.col(f"overall.{c}")
            n = total["n"] - own
            mean = F.when(n > 0, (total["x"] - own * x) / n).otherwise(every["mean"])
            squares = F.greatest(total["xx"] - own * x * x - n * mean * mean, F.lit(0.0))
            variance = (squares + PRIOR_ROWS * PRIOR_SPREAD * every["var"]) / (n + PRIOR_ROWS) + 1e-9
            score = score - F.coalesce((F.log(variance) + (x - mean) * (x - mean) / variance) / 2, F.lit(0.0))
        return F.struct(score.alias("score"), of_type["type_key"].alias("type_key"))

    scored = known.select(id_col, "type_key", F.transform("types", fit).alias("fits")).withColumn("best", F.array_max("fits"))
    odds = F.aggregate("fits", F.lit(0.0), lambda total, t: total + F.exp(t["score"] - F.col("best.score")))
    return scored.select(id_col, "type_key", F.col("best.type_key").alias("predicted_type"), (1 / odds).alias("confidence"),
                         (F.col("best.type_key") != F.col("type_key")).alias("suspect"))
