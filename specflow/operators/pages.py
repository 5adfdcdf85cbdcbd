"""Answers that the API returns in pages of 30 records.

An answer is what one run got for one make and year. Its pages start at offsets 0, 30, 60 and so
on, and a page of fewer than 30 records is the last. Which pages make up an answer is decided from
narrow columns and stored; bodies are read only for the pages chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.functions.json_body import array_length, body_records, is_usable
from specflow.functions.keys import make_key, model_key
from specflow.schema import ATTRIBUTE_FIELDS, RAW_FIELDS
from specflow.sources.scratch import materialize

PAGE_SIZE = 30
REQUEST = ("make_key", "request_year")
ANSWER = ("run_id", *REQUEST)
SPEC_FIELDS: tuple[str, ...] = ("type", *ATTRIBUTE_FIELDS)


def answer_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The latest usable page of each offset, stored, with its place in its answer.

    ``n_before`` counts the records of earlier pages and ``part`` says whether the page belongs to a
    complete answer. Answers that lack a page keep one row or more with ``missing_offset``, the first
    offset without a usable page. ``answered_at`` and ``answer_id`` are the fetch time and id of the
    page at offset 0, which order the answers to a request.
    """
    usable = is_usable("status", "body", null_ok=True)
    narrow = pages.select(
        "run_id", make_key("make").alias("make_key"), F.col("year").alias("request_year"), "page_offset",
        "fetched_at", "page_id", F.when(usable, F.coalesce(array_length("body"), F.lit(0))).alias("n"))
    latest = F.max_by(F.struct("page_id", "fetched_at", "n"), F.when(F.col("n").isNotNull(), F.struct("fetched_at", "page_id")))
    found = narrow.groupBy(*ANSWER, "page_offset").agg(latest.alias("page")).select(
        *ANSWER, F.when(F.col("page").isNotNull() & (F.col("page_offset") >= 0), F.col("page_offset")).alias("page_offset"), "page.*")

    answer = Window.partitionBy(*ANSWER)
    in_order = answer.orderBy(F.col("page_offset").asc_nulls_last())
    on_grid = F.col("page_offset") % page_size == 0
    # pages at other offsets belong to no answer; the n-th page on the grid must start at (n - 1) * page_size
    numbered = found.withColumn("rank", F.count_if(on_grid).over(in_order))
    unbroken = F.coalesce(on_grid & (F.col("page_offset") == (F.col("rank") - 1) * page_size), F.lit(False))
    placed = (numbered.withColumn("unbroken", unbroken)
              .withColumn("last_offset", F.min(F.when(F.col("unbroken") & (F.col("n") < page_size), F.col("page_offset"))).over(answer))
              .withColumn("missing_offset", F.when(F.col("last_offset").isNull(), F.count_if("unbroken").over(answer) * page_size))
              .withColumn("part", F.coalesce(F.col("unbroken") & (F.col("page_offset") <= F.col("last_offset")), F.lit(False)))
              .withColumn("n_before", F.sum(F.when(F.col("part"), F.col("n"))).over(in_order) - F.col("n")))
    first = F.when(F.col("page_offset") == 0, F.struct("fetched_at", "page_id"))
    return materialize(placed.withColumn("first", F.max(first).over(answer)).select(
        *ANSWER, "page_id", "page_offset", "n", "n_before", "part", "missing_offset",
        F.col("first.fetched_at").alias("answered_at"), F.col("first.page_id").alias("answer_id")), "answer-pages")


def incomplete_answers(placed: DataFrame) -> DataFrame:
    """Answers that lack a page, with the first offset missing."""
    return placed.where("missing_offset IS NOT NULL").select(*ANSWER, F.col("missing_offset").cast("int")).distinct()


def unanswered_requests(placed: DataFrame) -> DataFrame:
    """Makes and years for which no run got a complete answer."""
    return placed.groupBy(*REQUEST).agg(F.max("part").alias("answered")).where("NOT answered").select(*REQUEST)


def latest_answers(placed: DataFrame) -> DataFrame:
    """The pages of the latest complete answer to each request."""
    parts = placed.where("part")
    latest = (parts.groupBy(*REQUEST).agg(F.max(F.struct("answered_at", "answer_id")).alias("latest"))
              .select(F.col("latest.answer_id").alias("answer_id")))
    return parts.join(latest, "answer_id", "left_semi")


def answer_records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per record of the ``chosen`` pages, with its 1-based ``pos`` in the whole answer."""
    bodies = pages.select("page_id", "body").join(chosen, "page_id")
    exploded = bodies.select(*ANSWER, "answer_id", "n_before", F.posexplode(body_records("body")).alias("i", "rec"))
    return exploded.select(*REQUEST, "run_id", "answer_id", (F.col("n_before") + F.col("i") + 1).cast("int").alias("pos"),
                           *[F.col(f"rec.{f}").alias(f) for f in RAW_FIELDS])


def _model_specs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every complete answer in its place among those to its request, and the models it holds.

    Answers carry ``seq`` and the run and time of their neighbours. Models carry ``spec``, and
    ``conflicting`` where one answer holds a model with differing values.
    """
    placed = answer_pages(pages)
    order = Window.partitionBy(*REQUEST).orderBy("answered_at", "answer_id")
    answers = materialize(
        placed.where("part AND page_offset = 0").select(
            "answer_id", "answered_at", F.row_number().over(order).alias("seq"),
            F.lag("run_id").over(order).alias("prev_run_id"), F.lead("answered_at").over(order).alias("next_answered_at")),
        "answers")
    specs = (answer_records(pages, placed.where("part")).where("model IS NOT NULL")
             .select(*ANSWER, "answer_id", model_key("model").alias("model_key"), *SPEC_FIELDS).distinct()
             .select(*ANSWER, "answer_id", "model_key", F.struct(*SPEC_FIELDS).alias("spec")))
    same_answer = Window.partitionBy(*REQUEST, "model_key", "answer_id")
    return answers, specs.withColumn("conflicting", F.count("*").over(same_answer) > 1)


def attribute_changes(pages: DataFrame) -> DataFrame:
    """For each two consecutive answers to a request, the attributes that changed, by model.

    Models held by only one of the two answers, or with differing values within one, are left out.
    """
    answers, specs = _model_specs(pages)
    history = Window.partitionBy(*REQUEST, "model_key").orderBy("seq")
    paired = specs.where("NOT conflicting").join(answers, "answer_id").select(
        "*", F.lag("seq").over(history).alias("prev_seq"), F.lag("spec").over(history).alias("prev"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"spec.{f}").eqNullSafe(F.col(f"prev.{f}")), F.lit(f)) for f in SPEC_FIELDS]))
    return (paired.where("prev_seq = seq - 1")
            .select(*REQUEST, "model_key", "run_id", "prev_run_id", changed.alias("changed")).where(F.size("changed") > 0))


def spec_history(pages: DataFrame) -> DataFrame:
    """One row per model and stretch of consecutive answers that hold it with equal values.

    ``valid_to`` is the time of the first answer after the stretch, null for the current version.
    Models that some answer holds with differing values are left out.
    """
    answers, specs = _model_specs(pages)
    model = Window.partitionBy(*REQUEST, "model_key")
    history = model.orderBy("seq")
    known = (specs.withColumn("unclear", F.max("conflicting").over(model)).where("NOT unclear")
             .join(answers, "answer_id"))
    goes_on = (F.lag("seq").over(history) == F.col("seq") - 1) & F.lag("spec").over(history).eqNullSafe(F.col("spec"))
    versions = (known.withColumn("starts", ~F.coalesce(goes_on, F.lit(False)))
                .withColumn("version", F.count_if("starts").over(history)))
    return versions.groupBy(*REQUEST, "model_key", "version", "spec").agg(
        F.min_by("run_id", "seq").alias("from_run_id"), F.min_by("answered_at", "seq").alias("valid_from"),
        F.max_by("next_answered_at", "seq").alias("valid_to"), F.count("*").alias("n_answers"),
    ).select(*REQUEST, "model_key", "from_run_id", "valid_from", "valid_to", "n_answers", "spec.*")
