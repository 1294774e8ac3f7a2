"""Plan shape: built-in expressions only, no pair-producing joins, one shuffle for flows, pushdown."""

from __future__ import annotations

import os
import re

import pytest

from ladderflow import queries
from ladderflow.plans import reports
from ladderflow.operators import flows
from ladderflow.sources.tables import read_table
from tests.conftest import folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flows_shuffle_once_on_fund(spark):
    f = folder("sf0.01")
    text = plan_text(flows.process_flows(read_table(spark, f, "daily_etf_raw"), read_table(spark, f, "etf_master")))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(shuffles) == 1 and shuffles[0].startswith("ticker")
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all(re.search(r"\], \[ticker#\d+\], \[date#", w) for w in windows)


def test_fetches_of_a_day_are_combined_before_they_move(spark):
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_text(queries.price_history(spark, folder("sf0.001"))))
    assert shuffles and not any("run_id" in keys.replace("other_run", "") for keys in shuffles)


def test_attribution_reuses_the_flow_shuffle(spark):
    f = folder("sf0.01")
    df = flows.flow_attribution(read_table(spark, f, "daily_etf_raw"), read_table(spark, f, "etf_master"))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_text(df))
    assert len(shuffles) == 1 and shuffles[0].startswith("ticker")


def test_fund_filter_reaches_the_scan(spark):
    f = folder("sf0.01")
    view = flows.combined_view(read_table(spark, f, "daily_etf_raw"), read_table(spark, f, "etf_master"))
    text = plan_text(reports.ticker_series(view, "0091K0"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,0091K0\)", text)


def test_scan_reads_only_needed_columns(spark):
    f = folder("sf0.01")
    text = plan_text(queries.weekend_observations(spark, f).select("date", "ticker"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "aum" not in schema and "nav" not in schema


def test_bucket_report_saves_all_parts(spark):
    daily = queries.bucket_report(spark, folder("sf0.001"))
    report = os.path.dirname(os.path.dirname(daily.inputFiles()[0]))
    for part in ("kpis", "top_bucket", "daily", "series", "matrix", "matrix_totals", "ticker_series"):
        assert not spark.read.parquet(f"{report}/{part}").isEmpty(), part
