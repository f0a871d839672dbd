"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from barwright.plans.cleaning.continuous import cleaned_vendor_bars
from barwright.plans.cleaning.steps import rolling_window
from barwright.plans.extraction.segments import ExtractionConfig
from barwright.plans.gaps.causes import gap_causes
from barwright.plans.gaps.coverage import coverage_rollup
from barwright.plans.quality.prices import price_spikes
from barwright.plans.research.backtest import max_drawdown
from barwright.plans.research.indicators import exponential_indicators
from barwright.plans.research.quote_feed import quotes_asof_bars
from barwright.plans.research.resampling import close_panel
from barwright.plans.research.returns import realized_volatility
from barwright.sources.tables import read_table
from tests.compare import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def test_cleaning_uses_one_scan_two_bar_shuffles_and_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(cleaned_vendor_bars(spark, sample_dir))
    assert not re.search("Python|Pandas|Join|Broadcast|SinglePartition", plan)
    # Two exchanges shuffle the bars; the other four shuffle only one row per pair or per day.
    assert len(re.findall(r"- Exchange ", plan)) == 2 + 4
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        cleaned_vendor_bars,
        close_panel,
        gap_causes,
        price_spikes,
        max_drawdown,
        exponential_indicators,
        quotes_asof_bars,
        realized_volatility,
    ],
)
def test_raw_bars_are_deduplicated_once_with_partial_aggregation(
    spark, sample_dir, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert (
        len(
            re.findall(
                r"HashAggregate\(keys=\[pair#\d+, ts#\d+\], functions=\[partial_min_by",
                plan,
            )
        )
        == 1
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    def get_pushed_filters(df):
        return re.search(
            r"PushedFilters: (.*), ReadSchema", get_executed_plan(df)
        ).group(1)

    extraction_filters = get_pushed_filters(
        ExtractionConfig(pairs=["ZOLVAR"]).bars(
            read_table(spark, sample_dir, "fx_quotes")
        )
    )
    for predicate in (
        "EqualTo(pair,ZOLVAR)",
        "EqualTo(side,bid)",
        "GreaterThanOrEqual(ts,",
        "LessThan(ts,",
    ):
        assert predicate in extraction_filters
    assert "GreaterThanOrEqual(ts," in get_pushed_filters(
        rolling_window(spark, sample_dir)
    )


def test_coverage_prunes_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(coverage_rollup(spark, sample_dir)),
    )
    columns = {
        column.split(":")[0] for schema in schemas for column in schema.split(",")
    }
    assert columns == {"bar_id", "pair", "ts", "open"}
