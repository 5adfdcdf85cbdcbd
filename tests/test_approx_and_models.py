"""Approximate answers stay within their error bounds; models beat trivial baselines."""

import math

import numpy as np
from pyspark.sql import functions as F

from specflow.functions.keys import folded_model_key, make_key, type_key
from specflow.jobs import records


def test_quantiles_within_rank_tolerance(spark, sf001):
    approx = {r["type_key"]: r for r in records.approx_weight_quantiles_by_type(spark, sf001).collect()}
    from specflow.jobs.common import staged
    s = staged(spark, sf001).select(type_key("type").alias("t"), "total_weight_kg").where(
        "t IS NOT NULL AND total_weight_kg IS NOT NULL")
    by_type = {}
    for r in s.collect():
        by_type.setdefault(r["t"], []).append(r["total_weight_kg"])
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        row = approx[t]
        assert row["n_weighted"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            rank = math.ceil(q * n)
            lo, hi = values[max(0, rank - 1 - tol)], values[min(n - 1, rank - 1 + tol)]
            assert lo <= row[col] <= hi, (t, q)


def test_distinct_models_within_five_percent(spark, sf001):
    got = {r["make_key"]: r["n_models"] for r in records.approx_distinct_models_per_make(spark, sf001).collect()}
    raw = records.records(spark, sf001)
    exact = {r[0]: r[1] for r in raw.select(make_key("make").alias("m"), folded_model_key("model").alias("d"))
             .where("m IS NOT NULL AND d IS NOT NULL").groupBy("m").agg(F.countDistinct("d")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_makes_rule(spark, sf001):
    got = {r["make_key"]: r["n_estimate"] for r in records.approx_heavy_makes(spark, sf001).collect()}
    keyed = records.records(spark, sf001).select(make_key("make").alias("m")).where("m IS NOT NULL")
    total = keyed.count()
    exact = {r["m"]: r["count"] for r in keyed.groupBy("m").count().collect()}
    for m, n in exact.items():
        if n / total >= 0.05:
            assert m in got
        if n / total < 0.04:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.01 * total


def test_weight_fit_matches_least_squares(spark, sf001):
    fit = records.total_weight_fit(spark, sf001).first()
    from specflow.jobs.common import staged
    from specflow.operators.model import fit_rows
    rows = fit_rows(staged(spark, sf001)).select("dry_weight_kg", "total_weight_kg").collect()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    assert fit["n_rows"] == len(rows)
    assert math.isclose(fit["slope"], slope, rel_tol=1e-6)
    assert math.isclose(fit["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)
    resid = y - (intercept + slope * x)
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit["r2"], r2, rel_tol=1e-6)


def test_fit_undefined_without_two_dry_values(spark):
    from specflow.operators.model import total_weight_fit
    df = spark.createDataFrame([(100.0, 120.0), (100.0, 130.0)], "dry_weight_kg double, total_weight_kg double")
    r = total_weight_fit(df).first()
    assert r["n_rows"] == 2 and r["slope"] is None and r["intercept"] is None and r["r2"] is None


def test_type_classifier_beats_commonest_type(spark, sf001):
    acc = records.type_classifier_accuracy(spark, sf001).first()
    assert acc["n_test"] > 100
    assert acc["accuracy"] > acc["baseline_accuracy"] + 0.05


def test_type_classifier_covers_every_untyped_record(spark, sf001):
    pred = records.type_classifier(spark, sf001)
    from specflow.jobs.common import staged
    missing = staged(spark, sf001).where(type_key("type").isNull()).count()
    assert pred.count() == missing
    assert pred.where("predicted_type IS NULL").count() == 0


def test_scalar_udf_sees_nulls(spark, sf0001):
    out = records.scalar_udf(spark, sf0001)
    nulls = out.where("make IS NULL").select("make_chars").distinct().collect()
    assert all(r[0] == -1 for r in nulls)
    row = out.where("model IS NOT NULL").first()
    assert row["model_chars"] == len(row["model"])


def test_weight_fit_error_matches_numpy_on_the_same_split(spark, sf001):
    from specflow.jobs.common import staged
    from specflow.operators.model import split_fit_rows, total_weight_fit_error
    s = staged(spark, sf001)
    got = total_weight_fit_error(s).first()
    train, test = split_fit_rows(s)
    tr = np.array([(r[0], r[1]) for r in train.collect()])
    te = np.array([(r[0], r[1]) for r in test.collect()])
    slope, intercept = np.polyfit(tr[:, 0], tr[:, 1], 1)
    err = te[:, 1] - (intercept + slope * te[:, 0])
    assert got["n_train"] == len(tr) and got["n_test"] == len(te)
    assert math.isclose(got["mae"], np.abs(err).mean(), rel_tol=1e-6)
    assert math.isclose(got["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-6)
    assert math.isclose(got["baseline_mae"], np.abs(te[:, 1] - tr[:, 1].mean()).mean(), rel_tol=1e-6)
