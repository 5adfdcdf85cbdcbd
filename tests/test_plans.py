"""Physical plans: native projections, single scans and pruned reads."""

from specflow.jobs import records, responses


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_is_one_native_projection(spark, sf001):
    from specflow.jobs.common import staged
    plan = plan_of(staged(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_violations_prune_columns(spark, sf001):
    df = records.weight_range_violations(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rec_id:bigint,make:string,model:string,year:string,total_weight:string>" in text


def test_failed_requests_pushes_nothing_through_python(spark, sf001):
    plan = plan_of(responses.failed_requests(spark, sf001))
    assert "Python" not in plan


def test_top_k_per_group_is_limited_before_shuffle(spark, sf001):
    from specflow.jobs.common import staged
    from specflow.operators.quality import range_report
    text = range_report(staged(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_request_aggregates_instead_of_windowing(spark, sf001):
    # a heavily requested make must not gather all its responses in one window partition
    plan = _executed(responses.latest_response_per_request(spark, sf001))
    assert "Window" not in plan


def test_heaviest_per_group_joins_aggregated_maxima(spark, sf001):
    plan = _executed(records.heaviest_per_make_year(spark, sf001))
    assert "Window" not in plan
    assert "LeftSemi" in plan


def test_log_dedupe_shuffles_no_bodies(spark, sf001):
    df = responses.latest_response_per_request(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    aggregate_inputs = [line for line in text.splitlines() if "Aggregate" in line and "body" in line]
    assert not aggregate_inputs


def test_outliers_do_not_shuffle_records_by_their_few_types(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")  # records are far larger, medians are not
    try:
        plan = _executed(records.weight_outliers_by_type(spark, sf001)).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
