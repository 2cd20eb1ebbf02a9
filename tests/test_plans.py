"""Plan shapes that matter at scale, read from the physical plans."""

from __future__ import annotations

import pytest

from support import sf_dir
from starbrew.plans import audits, ingest, questions, staging
from starbrew.plans.layout import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_one_narrow_stage_with_pushdown(spark):
    plan = _plan(staging.stage_records(read_table(spark, sf_dir("sf0.001"), "raw_breweries")))
    assert "Exchange" not in plan
    assert "DataFilters: [isnotnull(id" in plan
    assert "source" not in plan.split("FileScan")[1].split("]")[0]


def test_question_filters_reach_the_scan_and_nothing_is_joined(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else the plan cuts the filters off
    plan = _plan(questions.run_top_regions(spark, sf_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(country,United States)" in pushed and "EqualTo(brewery_type,micro)" in pushed
    assert "Join" not in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        staging.run_stage_records, questions.run_prefix_by_region, questions.run_classify_prefix,
        audits.run_batch_changes, audits.run_coordinate_audit, ingest.run_paginated_scan,
        ingest.run_flatten_json, ingest.run_ingest_snapshot_files,
    ],
)
def test_no_python_functions_in_plans(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
