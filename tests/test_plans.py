"""Physical plans: built-in operators only, no pair-producing joins, pruned scans, few shuffles."""

from __future__ import annotations

import re

import pytest

from highwater.plans import feed_checks, high_studies, index_jobs, panel_jobs, timing_studies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        index_jobs.index_forward_returns,
        index_jobs.index_segment_mean_report,
        index_jobs.index_segment_median_report,
        panel_jobs.panel_returns,
        panel_jobs.exchange_segment_mean_report,
        panel_jobs.exchange_segment_median_report,
    ],
)
def test_no_python_and_no_nested_loops(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, forbidden


def test_forward_returns_shuffles_twice(spark, sf001):
    """One shuffle by series serves the latest revisions and the windows over them, and so does its sort."""
    plan = _plan(panel_jobs.panel_returns(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "Window" in plan


def test_pooled_medians_compute_the_returns_once(spark, sf001):
    plan = _plan(panel_jobs.exchange_segment_median_report(spark, sf001))
    assert len(re.findall(r"ReadSchema: struct<[^>]*close_price", plan)) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(panel_jobs.panel_returns(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "volume" not in schema and "source" not in schema and "exchange_code" not in schema


def test_band_join_is_an_equi_join(spark, sf001):
    plan = _plan(index_jobs.index_band_join(spark, sf001))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_exits_are_found_without_copies_of_the_rows(spark, sf001):
    plan = _plan(panel_jobs.panel_returns(spark, sf001))
    assert "Generate" not in plan and "Expand" not in plan


def test_spike_search_has_no_frame_that_is_recomputed_for_every_row(spark, sf001):
    plan = _plan(feed_checks.price_spike_report(spark, sf001))
    assert "1, unboundedfollowing" not in plan.lower()


def test_span_minima_take_one_window_for_each_level(spark, sf001):
    plan = _plan(high_studies.exchange_drawdown_report(spark, sf001))
    assert len(re.findall(r"\bWindow \[", plan)) <= 14


@pytest.mark.parametrize(
    "job",
    [
        panel_jobs.sector_segment_mean_report,
        panel_jobs.kind_segment_mean_report,
        panel_jobs.exchange_yearly_report,
        timing_studies.delisting_bias_report,
    ],
)
def test_returns_are_not_added_up_as_wide_decimals(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_sum(" in plan and "partial_sum(cast(" not in plan


@pytest.mark.parametrize(
    "job",
    [
        panel_jobs.kind_segment_mean_report,
        panel_jobs.instrument_segment_mean_report,
        panel_jobs.exchange_yearly_report,
        timing_studies.delisting_bias_report,
    ],
)
def test_means_take_closes_as_whole_cents_from_the_first_shuffle_on(spark, sf001, job):
    """Each close becomes a long once, before the shuffle by series, not in every later step."""
    shuffled = _plan(job(spark, sf001)).split("Exchange hashpartitioning(instrument_id")[1:]
    assert any("rint(" in below for below in shuffled)


def test_only_entries_and_falls_are_sorted_backwards(spark, sf001):
    lines = _plan(timing_studies.pullback_wait_report(spark, sf001)).splitlines()
    backwards = next(i for i, line in enumerate(lines) if "Sort [" in line and "DESC" in line)
    assert any("Filter" in line and "prev_close" in line for line in lines[backwards + 1 : backwards + 4])
