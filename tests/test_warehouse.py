"""The warehouse table keeps its definition, required columns and layout."""

import os

import pytest
from pyspark.sql import functions as F

from specflow.jobs.common import staged, target
from specflow.operators.merge import replace_slices
from specflow.plans.load import load_target, replace_slices_in, sliced_table
from specflow.schema import TARGET_COLUMNS, TARGET_SCHEMA
from specflow.sources.warehouse import CatalogTable, conform


def table(spark, scratch, name, partition_by=()):
    return CatalogTable(spark, name, f"{scratch}/{name}", partition_by=partition_by)


def test_create_if_absent_is_idempotent(spark, scratch, sf0001):
    t = table(spark, scratch, "wh_create")
    assert t.create_if_absent() is True
    t.replace_rows(target(spark, sf0001))
    n = t.read().count()
    assert t.create_if_absent() is False and t.create_if_absent() is False
    assert t.read().count() == n
    definition = t.definition()
    assert [f.name for f in definition.fields] == list(TARGET_COLUMNS)
    assert {f.name for f in definition.fields if not f.nullable} == {"make", "model", "year", "type"}


def test_replace_rows_keeps_definition_and_count(spark, scratch, sf0001):
    t = table(spark, scratch, "wh_load")
    result = load_target(staged(spark, sf0001), t)
    again = load_target(staged(spark, sf0001), t)
    assert result.loaded_rows == again.loaded_rows == t.read().count()
    assert t.definition() == TARGET_SCHEMA
    rejected = result.rejected.count()
    assert rejected + result.loaded_rows == staged(spark, sf0001).count()


def test_null_in_required_column_fails_the_write(spark, scratch):
    t = table(spark, scratch, "wh_strict")
    t.create_if_absent()
    bad = spark.createDataFrame([("A", None, 2020, "T")], "make string, model string, year int, type string")
    with pytest.raises(Exception, match="NOT NULL column model"):
        t.replace_rows(bad)


def test_layout_even_and_sorted(spark, scratch, sf0001):
    t = table(spark, scratch, "wh_layout")
    t.create_if_absent()
    t.replace_rows(target(spark, sf0001), shares=4)
    parts = spark.read.parquet(t.data_folder()).withColumn("_f", F.input_file_name())
    sizes = [r["count"] for r in parts.groupBy("_f").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    for f in {r["_f"] for r in parts.select("_f").distinct().collect()}:
        years = [r["year"] for r in spark.read.parquet(f).select("year").collect()]
        assert years == sorted(years)


def test_files_hold_narrow_year_ranges_and_a_hot_year_is_split(spark, scratch):
    t = table(spark, scratch, "wh_narrow")
    t.create_if_absent()
    years = [2015 + k % 8 for k in range(4000)] + [2019] * 4000
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        t.replace_rows(conform(spark.createDataFrame([("Acme", f"A{k}", y, "Sport") for k, y in enumerate(years)],
                                                     "make string, model string, year int, type string").repartition(4)))
    finally:
        spark.conf.unset(setting)
    files = (t.read().groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
             .orderBy("first", "last").collect())
    assert len(files) == 8 and max(f["n"] for f in files) < 1.5 * len(years) / 8
    assert all(a["last"] <= b["first"] for a, b in zip(files, files[1:]))
    assert sum(f["first"] <= 2019 <= f["last"] for f in files) >= 4 and sum(f["first"] <= 2016 <= f["last"] for f in files) <= 2
    assert t.read().count() == len(years)


def test_conform_fills_missing_and_drops_unknown(spark):
    df = spark.createDataFrame([("A", "M", "2020", "T", "x")], "make string, model string, year string, type string, extra string")
    out = conform(df)
    assert out.columns == list(TARGET_COLUMNS)
    assert out.first()["year"] == 2020 and out.first()["total_weight_kg"] is None
    assert "extra" in conform(df, keep_extra=True).columns


def rows(spark, *values):
    return conform(spark.createDataFrame(values, "make string, model string, year int, type string"))


def models(table):
    return sorted((r["make"], r["model"], r["year"]) for r in table.read().collect())


def test_slice_merge_rewrites_only_touched_partitions(spark, scratch):
    t = sliced_table(spark, "wh_slices", os.path.join(scratch, "wh_slices"))
    t.create_if_absent()

    def files():
        folder = t.data_folder().removeprefix("file:")
        return {os.path.relpath(os.path.join(d, f), folder) for d, _, found in os.walk(folder) for f in found if f.endswith(".parquet")}

    t.replace_rows(rows(spark, ("Acme", "A1", 2019, "Sport"), (" acme", "A2", 2019, "Sport"), ("Acme", "A1", 2020, "Sport"),
                        *((f"Make {k}", "B1", 2019, "Trial") for k in range(20)), ("", "C1", 2019, "Trial")))
    before = files()
    snapshot = rows(spark, ("ACME", "A3", 2019, "Sport"), ("ACME", "A3", 2019, "Sport"), ("Cora", "D1", 2021, "Trial"))
    for _ in range(2):  # merging again changes nothing
        replace_slices_in(t, snapshot)
        assert models(t) == sorted([("", "C1", 2019), ("ACME", "A3", 2019), ("ACME", "A3", 2019), ("Acme", "A1", 2020),
                                    ("Cora", "D1", 2021), *((f"Make {k}", "B1", 2019) for k in range(20))])
    assert len({os.path.dirname(f) for f in before - files()}) == 1  # Acme's share of 2019


@pytest.mark.parametrize("partition_by", [(), ("year",), ("year", "type")])
def test_failed_replacement_leaves_the_earlier_rows(spark, scratch, partition_by):
    t = table(spark, scratch, f"wh_atomic_{len(partition_by)}", partition_by)
    t.create_if_absent()
    first = rows(spark, ("Acme", "A1", 2019, "Sport"), ("Acme", "A2", 2020, "Off road / 'x=1'"))
    t.replace_rows(first)
    held = t.read()
    bad = rows(spark, *(("Bolt", f"B{k}", 2019, "Trial") for k in range(50))).unionByName(rows(spark, ("Bolt", None, 2022, "Trial")))
    with pytest.raises(Exception, match="NOT NULL column model"):
        t.replace_rows(bad, shares=8)
    assert models(t) == [("Acme", "A1", 2019), ("Acme", "A2", 2020)]
    assert t.definition().names == [*(c for c in TARGET_COLUMNS if c not in partition_by), *partition_by]
    # rows may come from the table itself, and readers that began earlier can finish
    t.replace_rows(t.read().where("year = 2020").unionByName(rows(spark, ("Cora", "D1", 2021, "Trial"))))
    assert models(t) == [("Acme", "A2", 2020), ("Cora", "D1", 2021)]
    if not partition_by:
        assert held.count() == 2
    t.replace_rows(first.limit(0))
    assert models(t) == []


def test_slice_merge_does_not_shuffle_rows_by_slice(spark, scratch, sf0001):
    merged = replace_slices(target(spark, sf0001), staged(spark, sf0001))
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_gated_load_failure_raises_after_alerts_and_keeps_rows(spark, scratch, sf0001):
    from specflow.jobs.common import records
    from specflow.operators.quality import RangeCheckError
    from specflow.plans.load import gated_load
    t = table(spark, scratch, "wh_gate")
    t.create_if_absent()
    t.replace_rows(target(spark, sf0001))
    before = sorted(map(tuple, t.read().collect()), key=str)
    with pytest.raises(RangeCheckError):
        gated_load(spark, records(spark, sf0001), t, f"{scratch}/stage", f"{scratch}/alerts")
    assert os.path.exists(f"{scratch}/alerts/_SUCCESS")
    assert sorted(map(tuple, t.read().collect()), key=str) == before


def test_passed_gate_reads_the_stage_only_to_load_it(spark, scratch, monkeypatch):
    from specflow.plans import load, stage
    raw = spark.createDataFrame([("Acme", f"A{k}", "2019", "Sport", f"{45 + k}.0 kg") for k in range(9)] + [("Acme", None, "x", None, None)],
                                "make string, model string, year string, type string, total_weight string")
    assert stage.stage_and_count(raw, f"{scratch}/counted") == stage.StageCounts(10, 0, 0)
    assert stage.stage_and_count(raw, f"{scratch}/counted", stage.RangeRule("total_weight_kg", 46, 50), fmt="parquet") == stage.StageCounts(10, 1, 3)
    assert stage.stage_and_count(raw.limit(0), f"{scratch}/counted") == stage.StageCounts(0, 0, 0)
    monkeypatch.setattr(load, "check_stage", None)
    assert load.gated_load(spark, raw, table(spark, scratch, "wh_counted"), f"{scratch}/stage", f"{scratch}/alerts").loaded_rows == 9


def test_gated_load_success_loads_clean_rows(spark, scratch, sf0001):
    from specflow.jobs.common import records
    from specflow.plans.load import gated_load
    clean = records(spark, sf0001).where(
        F.col("rec_id").isin([r[0] for r in staged(spark, sf0001).where(
            "total_weight_kg IS NULL OR total_weight_kg BETWEEN 45 AND 600").select("rec_id").collect()]))
    t = table(spark, scratch, "wh_gate_ok")
    result = gated_load(spark, clean, t, f"{scratch}/stage", f"{scratch}/alerts", reject_uri=f"{scratch}/rej")
    expected = staged(spark, sf0001).join(clean.select("rec_id"), "rec_id").where(
        "make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND type IS NOT NULL")
    assert result.loaded_rows == expected.count() == t.read().count()
    assert spark.read.parquet(f"{scratch}/rej").count() == clean.count() - expected.count()


def test_gated_load_twice_equals_once(spark, scratch, sf0001):
    from specflow.jobs.common import records
    from specflow.plans.load import gated_load
    clean = records(spark, sf0001).join(
        staged(spark, sf0001).where("total_weight_kg IS NULL OR total_weight_kg BETWEEN 45 AND 600")
        .select("rec_id"), "rec_id", "left_semi")
    t = table(spark, scratch, "wh_twice")
    gated_load(spark, clean, t, f"{scratch}/s1", f"{scratch}/a1")
    once = sorted(map(tuple, t.read().collect()), key=str)
    gated_load(spark, clean, t, f"{scratch}/s2", f"{scratch}/a2")
    assert sorted(map(tuple, t.read().collect()), key=str) == once
    assert t.definition() == TARGET_SCHEMA


def test_parquet_stage_equals_json_stage(spark, scratch, sf0001):
    from specflow.jobs.common import records
    from specflow.plans.stage import read_stage, transform_stage
    transform_stage(records(spark, sf0001), f"{scratch}/j")
    transform_stage(records(spark, sf0001), f"{scratch}/p", fmt="parquet")
    a = read_stage(spark, f"{scratch}/j").collect()
    b = read_stage(spark, f"{scratch}/p", fmt="parquet").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_all_null_column_survives_staging_and_passes(spark, scratch):
    from specflow.operators.quality import range_report
    from specflow.plans.stage import read_stage, transform_stage
    # made-up records whose total weight is missing everywhere
    raw = spark.createDataFrame([(1, "Acme", "R1", "2019", "Sport", None, None),
                                 (2, "Acme", "R2", "2020", "Sport", "99.5 kg", None)],
                                "rec_id long, make string, model string, year string, type string, "
                                "dry_weight string, total_weight string")
    transform_stage(raw, f"{scratch}/stage")
    staged_rows = read_stage(spark, f"{scratch}/stage")
    assert "total_weight_kg" in staged_rows.columns and "wheelbase" in staged_rows.columns
    assert staged_rows.where("total_weight_kg IS NOT NULL").count() == 0
    assert all(r["passed"] for r in range_report(staged_rows).collect())
    empty = spark.createDataFrame([], raw.schema)
    assert all(r["passed"] for r in range_report(read_stage(spark, transform_stage(empty, f"{scratch}/e"))).collect())
