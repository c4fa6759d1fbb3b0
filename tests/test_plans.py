"""Plan checks: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from reelmerge.plans import jobs
from reelmerge.plans.catalogue import Catalogue

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["load_titles", "load_ratings", "load_catalogue_links", "rating_load_report",
                                  "link_load_report", "late_rating_conflicts", "repeated_lines",
                                  "orphan_links", "normalize_link_snapshot", "insert_new_link_pairs"])
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in BANNED:
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(Catalogue(spark, small_dir).ratings)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "line_id" not in scan, scan


def test_date_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.ratings_as_of(spark, small_dir, "2026-11-16 00:00:00"))
    rating_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "rating_feed" in line]
    assert rating_scans and all("PushedFilters: [IsNotNull(dump_at)" in s or "LessThanOrEqual(dump_at" in s
                                for s in rating_scans), rating_scans
