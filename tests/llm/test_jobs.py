"""Tests for the predefined corpus jobs: parity with reference SQL and physical plan checks."""

import re

import pytest

from tests.comparing import assert_matches_sql
from wardhouse.llm import jobs
from wardhouse.llm.preferences import format_preferences

JOBS_WITH_SQL = (
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    jobs.document_quality,
    jobs.near_duplicate_groups,
    jobs.source_mix,
    jobs.shard_manifest,
    jobs.license_findings,
)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_query(spark, sample_data, job):
    assert_matches_sql(spark, job, str(sample_data / "sf0.01"))


def equal_pairs(spark, data_dir):
    conversations_df = jobs.read_table(spark, data_dir, "conversations")
    return format_preferences(conversations_df, conversations_df)


@pytest.mark.parametrize(
    "job",
    [jobs.document_quality, jobs.shard_manifest, jobs.license_findings, equal_pairs],
)
def test_plan_has_no_python_udfs_or_unscalable_operators(spark, sample_data, job):
    plan = (
        job(spark, str(sample_data / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.findall(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|ExistingRDD|SinglePartition", plan
    )
