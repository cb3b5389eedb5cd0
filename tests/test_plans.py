"""Physical-plan checks: no needless shuffles, no Python in native releases, one tokenizer run per row."""

import re

import pytest

from masquerade.jobs import analytics, releases, rules


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|roundrobinpartitioning|SinglePartition|rangepartitioning)", plan))


@pytest.mark.parametrize(
    "job",
    [releases.persons_release, releases.typed_rows_release, releases.activity_release, rules.tokenize_account_numbers],
)
def test_releases_are_one_native_projection(spark, data_dir, job):
    plan = executed_plan(job(spark, data_dir))
    assert shuffles(plan) == 0
    assert not re.search(r"Python|ArrowEval|MapInArrow", plan)


def test_visits_release_shuffles_once_by_token(spark, data_dir):
    plan = executed_plan(releases.visits_release(spark, data_dir))
    assert shuffles(plan) == 1
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, 64\)", plan)


def test_tokenizer_runs_once_per_row_in_token_analyses(spark, data_dir):
    for job in (analytics.top_tokens_by_visits, analytics.visits_join_persons):
        plan = executed_plan(job(spark, data_dir))
        assert not re.search(r"Filter [^\n]*aggregate\(", plan)


def test_top_tokens_pre_aggregates_before_the_shuffle(spark, data_dir):
    plan = executed_plan(analytics.top_tokens_by_visits(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    # The distinct count is partial on (token, visit) below the first exchange.
    first_exchange = plan.rfind("Exchange")
    assert "HashAggregate" in plan[first_exchange:]


def test_site_counts_read_only_needed_columns(spark, data_dir):
    plan = executed_plan(analytics.site_charge_bands(spark, data_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<visit_id:bigint,user_id:string,site_code:string,charge:double>"]
    assert "aggregate(" not in plan


def test_raw_customer_ids_are_never_shuffled(spark, data_dir):
    for job in (releases.orders_by_pseudonym, releases.orders_join_customers):
        plan = executed_plan(job(spark, data_dir))
        assert re.search(r"hashpartitioning\(cust_pseudonym#\d+", plan)
        assert not re.search(r"hashpartitioning\([^)]*custkey", plan)


def test_release_of_all_tables_publishes_every_view(spark, data_dir):
    releases.release_all_tables(spark, data_dir).collect()
    for name in ("persons", "visits", "activity", "typed_rows"):
        assert spark.catalog.tableExists(f"{name}_release")
        assert spark.catalog.tableExists(f"{name}_quarantine")


@pytest.mark.parametrize("job", [releases.activity_release, releases.typed_rows_release, rules.keyed_hash_names])
def test_release_projection_runs_in_whole_stage_codegen(spark, data_dir, job):
    df = job(spark, data_dir)
    df.collect()
    # Operators fused into generated code are printed with a "*(n)" prefix.
    assert re.search(r"\*\(\d+\) Project", executed_plan(df))


def test_tokenizing_release_keeps_scan_and_filter_in_whole_stage_codegen(spark, data_dir):
    df = releases.persons_release(spark, data_dir)
    df.collect()
    plan = executed_plan(df)
    # The tokenizer's fold is evaluated outside generated code, so only its projection leaves the fused stage.
    assert re.search(r"\*\(\d+\) Filter", plan)
    assert re.search(r"\*\(\d+\) ColumnarToRow", plan)


def test_default_count_hash_layout_keeps_pseudonyms_together(spark, data_dir):
    from pyspark.sql import functions as F

    out = releases.orders_by_pseudonym_default_count(spark, data_dir).withColumn("p", F.spark_partition_id())
    spread = out.groupBy("cust_pseudonym").agg(F.count_distinct("p").alias("parts"))
    assert spread.filter("parts > 1").count() == 0
