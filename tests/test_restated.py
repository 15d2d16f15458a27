"""Every job against its DuckDB restatement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff_rows, duck_connection
from highwater.plans import  index_jobs, quote_jobs
from highwater.plans import restated_sql as sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_connection(path)


def test_rerun_of_stored_jobs_changes_nothing(spark, tables):
    path, con = tables
    for job, restated in [
        (index_jobs.replace_clean_index_levels, sql.INDEX_LOAD_SQL),
        (quote_jobs.merge_quote_backfill, sql.MERGE_QUOTE_BACKFILL_SQL),
        (index_jobs.full_report_run, sql.INDEX_SEGMENT_MEDIAN_REPORT_SQL),
    ]:
        job(spark, path)
        assert diff_rows(job(spark, path), con, restated) == ""
