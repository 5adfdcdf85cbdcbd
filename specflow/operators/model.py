"""Models fitted on the snapshot: a weight line for imputation and a type classifier.

Both train with a fixed number of passes over the data (a single aggregation for the
line, one histogram aggregation per tree level for the forest) and score row by row, so they scale
with the cluster like any other aggregation.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.functions.keys import type_key
from specflow.functions.parse import parse_quantity
from specflow.operators.normalize import MEASURES
from specflow.sources.scratch import materialize


def fit_rows(staged: DataFrame, lo: float = 45.0, hi: float = 600.0) -> DataFrame:
    """Rows usable for the weight line: plausible total, positive dry not above total."""
    return staged.where(
        F.col("dry_weight_kg").isNotNull() & F.col("total_weight_kg").between(lo, hi)
        & (F.col("dry_weight_kg") > 0) & (F.col("dry_weight_kg") <= F.col("total_weight_kg")))


def total_weight_fit(staged: DataFrame, lo: float = 45.0, hi: float = 600.0) -> DataFrame:
    """Least-squares line ``total = intercept + slope * dry`` and its R², in one aggregate."""
    rows = fit_rows(staged, lo, hi)
    y, x = F.col("total_weight_kg"), F.col("dry_weight_kg")
    fit = rows.agg(
        F.count("*").alias("n_rows"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    defined = F.col("slope").isNotNull()
    return fit.select("n_rows", "slope", "intercept", F.when(defined, F.col("r2")).alias("r2"))


def split_fit_rows(staged: DataFrame, test_fraction: float = 0.2, seed: int = 7,
                   lo: float = 45.0, hi: float = 600.0) -> tuple[DataFrame, DataFrame]:
    """Training and held-out shares of the rows usable for the weight line."""
    rows = materialize(fit_rows(staged, lo, hi).select("dry_weight_kg", "total_weight_kg"), "weight-fit-rows")
    train, test = rows.randomSplit([1.0 - test_fraction, test_fraction], seed)
    return train, test


def total_weight_fit_error(staged: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out error of the weight line, next to always guessing the training mean.

    The line is fitted on the training share only; ``mae`` and ``rmse`` are measured on
    the held-out share, ``baseline_mae`` is the error of predicting the mean training
    total. The fitted slope, intercept and mean are one row, read back to the driver.
    """
    train, test = split_fit_rows(staged, test_fraction, seed)
    y, x = F.col("total_weight_kg"), F.col("dry_weight_kg")
    fit = train.agg(F.count("*").alias("n"), F.regr_slope(y, x).alias("slope"),
                    F.regr_intercept(y, x).alias("intercept"), F.avg(y).alias("mean")).first()
    if fit["slope"] is None:
        predicted = F.lit(None).cast("double")
    else:
        predicted = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * x
    error = y - predicted
    return test.agg(
        F.lit(fit["n"]).cast("bigint").alias("n_train"), F.count("*").alias("n_test"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(y - F.lit(fit["mean"]))).alias("baseline_mae"),
    )


def impute_total_weight(staged: DataFrame, fit: DataFrame) -> DataFrame:
    """Estimated total weight for records that lack one but have a positive dry weight."""
    missing = staged.where(F.col("total_weight_kg").isNull() & (F.col("dry_weight_kg") > 0))
    line = fit.select("slope", "intercept")
    slope, intercept = line.select("slope").scalar(), line.select("intercept").scalar()
    return missing.select(
        "rec_id", "dry_weight_kg",
        (intercept + slope * F.col("dry_weight_kg")).alias("total_weight_kg_est"))


# Numeric inputs of the type classifier: every unit-bearing measurement plus both weights.
MEASURE_FEATURES: tuple[str, ...] = tuple(out for _, _, out in MEASURES) + ("dry_weight_kg", "total_weight_kg")


def type_features(staged: DataFrame) -> DataFrame:
    """``features``: the parsed measurements, a missing value encoded as -1."""
    measured = staged.withColumns({out: parse_quantity(src, unit) for src, unit, out in MEASURES})
    filled = measured.fillna(-1.0, subset=list(MEASURE_FEATURES))
    return VectorAssembler(inputCols=list(MEASURE_FEATURES), outputCol="features").transform(filled)


def train_type_classifier(labeled: DataFrame, num_trees: int = 40, max_depth: int = 8,
                          seed: int = 11) -> PipelineModel:
    """Random forest over the measurements; labels are type keys.

    Trees are grown level by level from histograms aggregated across the cluster, so
    training is a fixed number of passes whatever the data size. The returned model
    scores rows without a label and adds ``predicted_type`` and ``probability``.
    """
    indexer = StringIndexer(inputCol="type_key", outputCol="label", handleInvalid="skip").fit(labeled)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    fitted = forest.fit(indexer.transform(labeled))
    converter = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return PipelineModel(stages=[fitted, converter])


def type_classifier(staged: DataFrame) -> DataFrame:
    """Predicted type for every record whose type is missing or blank.

    Trained on all records that have a type; returns ``rec_id``, the original ``type``,
    ``predicted_type`` and the model's ``confidence`` (posterior of the predicted type).
    """
    feats = materialize(type_features(staged.withColumn("type_key", type_key("type")))
                        .select("rec_id", "type", "type_key", "features"), "type-features")
    labeled = feats.where(F.col("type_key").isNotNull())
    unlabeled = feats.where(F.col("type_key").isNull())
    model = train_type_classifier(labeled)
    scored = model.transform(unlabeled)
    return scored.select("rec_id", "type", "predicted_type",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def type_classifier_accuracy(staged: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the type classifier next to always guessing the commonest type."""
    feats = materialize(type_features(staged.withColumn("type_key", type_key("type")))
                        .where(F.col("type_key").isNotNull()).select("type_key", "features"), "type-features")
    train, test = feats.randomSplit([1.0 - test_fraction, test_fraction], seed)
    model = train_type_classifier(train)
    scored = model.transform(test)
    # One value: the commonest training type, the guess of the trivial baseline.
    top = train.groupBy("type_key").count().orderBy(F.desc("count"), "type_key").first()["type_key"]
    return scored.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("predicted_type") == F.col("type_key")).cast("double")).alias("accuracy"),
        F.avg((F.col("type_key") == top).cast("double")).alias("baseline_accuracy"),
    )
