"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest
from staged import data_root

from staffwise import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_clean_plan_stays_in_the_jvm(spark, folder):
    text = plan_text(jobs.clean_employees(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_clean_plan_broadcasts_group_tables_and_sorts_nothing(spark, folder):
    text = plan_text(jobs.clean_employees(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "SinglePartition" not in text


def test_dedup_is_a_hash_aggregate(spark, folder):
    from staffwise.plans.cleaning import Cleaning
    from staffwise.operators.dedup import COPY_KEY, keep_first
    from staffwise.sources.tables import raw_employees

    c = Cleaning(raw_employees(spark, folder))
    text = plan_text(keep_first(c.validated, COPY_KEY, ["riga"], ("id",)))
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("name", ["total_headcount", "department_headcount", "age_band_headcount", "age_band"])
def test_headcounts_read_the_survivors_alone(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert text.count("FileScan") == 1 and "Join" not in text


def test_profiles_read_only_the_columns_they_use(spark, folder):
    text = plan_text(jobs.profile_ranges(spark, folder))
    assert "ReadSchema: struct<eta:string,stipendio:double>" in text


def test_headcount_filters_reach_the_scan(spark, folder):
    text = plan_text(jobs.headcount_as_of(spark, folder))
    assert "PushedFilters: [IsNotNull(valido_dal), LessThanOrEqual(valido_dal" in text
