"""Tests for query plan properties that matter at scale, such as predicate pushdown."""

import re

import pytest

from tests.builders import write_table
from tripmill.catalog import get_named_queries


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE)


def test_cleaning_filters_are_pushed_down_to_file_scan(spark, sample_dir, plan_of):
    plan = plan_of(get_named_queries()["zone_hour_rollup"](spark, sample_dir))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert "LessThanOrEqual(fare_amount,1000.0)" in pushed_filters
    assert "IsNotNull(tpep_pickup_datetime)" in pushed_filters
