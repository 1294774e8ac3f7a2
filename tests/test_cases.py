"""Hand-worked cases for the flow, discovery, ingest, history and report rules."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from ladderflow.functions.columns import asset_class, duration_bucket, residual_duration
from ladderflow.operators import flows, history, universe
from ladderflow.plans import reports
from ladderflow.sources import chart, listing
from tests.conftest import assert_same_rows

D = dt.date
RAW_DDL = "date string, ticker string, shares_outstanding bigint, nav double, aum bigint"
MASTER_DDL = "ticker string, name string, target_date string, asset_class string, is_active bigint"
LISTING_DDL = "run_id bigint, as_of date, page int, landed_at timestamp_ntz, payload string"
CHART_DDL = "run_id bigint, as_of date, ticker string, landed_at timestamp_ntz, bar_count int, payload string"


def listing_payload(items):
    return json.dumps({"resultCode": "success", "result": {"etfItemList": items}}, ensure_ascii=False)


def chart_payload(records):
    body = "".join(f'<item data="{r}" />\n' for r in records)
    return f'<?xml version="1.0" encoding="EUC-KR" ?>\n<protocol>\n<chartdata>\n{body}</chartdata>\n</protocol>\n'


def test_flow_and_moving_averages(spark):
    # Made-up observations of one fund, worked out by hand.
    raw = spark.createDataFrame([
        ("2024-01-02", "A00001", 1000, 100.0, 100000), ("2024-01-03", "A00001", 1030, 101.0, 104030),
        ("2024-01-04", "A00001", 1030, 105.0, 108150), ("2024-01-08", "A00001", 1010, None, 0),
        ("2024-01-09", "A00001", 1100, 102.0, 112200), ("2024-01-10", "A00001", 1150, 103.0, 118450),
    ], RAW_DDL)
    master = spark.createDataFrame([("A00001", "FUND 26-12 회사채", "2026-12-15", "회사채", 1)], MASTER_DDL)
    got = flows.process_flows(raw, master).select("date", "net_shares_change", "net_fund_flow",
                                                   "flow_ma3", "flow_ma5").collect()
    assert_same_rows(got, [
        (D(2024, 1, 2), 0, 0.0, 0.0, 0.0), (D(2024, 1, 3), 30, 3000.0, 1500.0, 1500.0),
        (D(2024, 1, 4), 0, 0.0, 1000.0, 1000.0), (D(2024, 1, 8), -20, -2100.0, 300.0, 225.0),
        (D(2024, 1, 9), 0, 0.0, -700.0, 180.0), (D(2024, 1, 10), 50, 5100.0, 1000.0, 1200.0),
    ], "flows")


def test_price_move_alone_gives_zero_flow_and_changes_sum(spark):
    # Made-up observations: NAV moves every day, shares move on a pattern.
    rows = [(f"2024-02-{d:02d}", "B00001", 5000 + (d % 3) * 10, 100.0 + d, 1) for d in range(1, 28)]
    raw = spark.createDataFrame(rows, RAW_DDL)
    master = spark.createDataFrame([("B00001", "X 27-01 국고채", "2027-01-15", "국고채", 1)], MASTER_DDL)
    out = flows.process_flows(raw, master)
    total = out.agg(F.sum("net_shares_change")).first()[0]
    assert total == rows[-1][2] - rows[0][2]
    same = out.join(raw.select(F.to_date("date").alias("date"), "shares_outstanding"), "date")
    lagged = same.where(F.col("net_shares_change") == 0)
    assert lagged.where(F.col("net_fund_flow") != 0).count() == 0


@pytest.mark.parametrize("days,duration,bucket", [
    (-5, 0.0, "0.5Y 이하"), (182, 0.4983, "0.5Y 이하"), (183, 0.501, "1.0Y 구간"), (365, 0.9993, "1.0Y 구간"),
    (366, 1.0021, "1.5Y 구간"), (547, 1.4976, "1.5Y 구간"), (548, 1.5003, "2.0Y 이상")])
def test_duration_and_bucket(spark, days, duration, bucket):
    day = D(2024, 6, 1)
    df = spark.createDataFrame([(day, day + dt.timedelta(days=days))], "date date, target date")
    row = df.select(residual_duration("date", "target").alias("d")).select(
        "d", duration_bucket("d").alias("b")).first()
    assert row.d == duration and row.b == bucket


@pytest.mark.parametrize("name,target,cls", [
    ("FUND 26-12 회사채", D(2026, 12, 15), "회사채"),
    ("FUND 27-04 은행채 회사채", D(2027, 4, 15), "회사채"),
    ("FUND 2025-06 국고채 28-01", D(2025, 6, 15), "국고채"),
    ("FUND 25-09 통안채", D(2025, 9, 15), "기타채권"),
    ("FUND 20-30 국고채", None, "국고채"),
    ("FUND EQUITY 200", None, "기타채권"),
    ("FUND ２６-１２ 회사채", None, "회사채"),
    (unicodedata.normalize("NFD", "FUND 26-12 회사채"), D(2026, 12, 15), "기타채권"),
    ("  FUND 26–12 특수채 ", None, "특수채"),
])
def test_discovery_rules(spark, name, target, cls):
    df = spark.createDataFrame([(1, D(2024, 1, 2), "T00001", 0, name, 10.0, 1, 1)],
                               "run_id bigint, as_of date, ticker string, pos int, name string, nav double, "
                               "aum bigint, shares_outstanding bigint")
    found = universe.discover_universe(df).collect()
    assert (found[0].target_date if found else None) == target
    assert df.select(asset_class("name")).first()[0] == cls


def test_listing_ingest_rules(spark):
    # Made-up listing items and pages, including a page cut off mid-text.
    items = [
        {"itemcode": "000001", "itemname": "FUND 26-12 회사채", "nav": 10250.5, "marketSum": 1200},
        {"itemcode": "000002", "itemname": "FUND 27-01 회사채", "nav": 0, "marketSum": 10},
        {"itemcode": "000003", "itemname": "FUND 27-02 회사채", "marketSum": 10},
        {"itemcode": "000001", "itemname": "FUND 26-12 회사채", "nav": "10251.5", "marketSum": 1201},
        {"itemname": "NO CODE", "nav": 1, "marketSum": 1},
        {"itemcode": "000004", "itemname": "BAD", "nav": "n/a", "marketSum": 1},
        {"itemcode": "000005", "nav": None, "marketSum": None},
    ]
    pages = spark.createDataFrame([
        (7, D(2024, 1, 2), 2, dt.datetime(2024, 1, 2, 16), listing_payload(items[3:])),
        (7, D(2024, 1, 2), 1, dt.datetime(2024, 1, 2, 16), listing_payload(items[:3])),
        (7, D(2024, 1, 2), 1, dt.datetime(2024, 1, 2, 16), listing_payload(items[:3])),
        (7, D(2024, 1, 2), 3, dt.datetime(2024, 1, 2, 16), '{"resultCode":"success","result":{"etfIt'),
    ], LISTING_DDL)
    got = {r.pos: r for r in universe.listing_dedupe(listing.implied_shares(listing.listing_ingest(pages))).collect()}
    first = got[0]
    assert (first.ticker, first.nav, first.aum) == ("000001", 10251.5, 120100000000)
    assert first.shares_outstanding == int(120100000000 / 10251.5)
    single = listing.implied_shares(listing.listing_ingest(pages)).where("pos = 0").first()
    assert (single.aum, single.shares_outstanding) == (120000000000, 11706746)
    assert got[1].shares_outstanding == 0 and got[2].shares_outstanding == 0
    assert got[6].name == "" and got[6].nav == 0.0 and got[6].aum == 0
    reasons = sorted((r.page, r.pos, r.reason) for r in listing.listing_rejects(pages).collect())
    assert reasons == [(2, 1, "item_no_code"), (2, 2, "item_bad_number"), (3, None, "listing_unparseable")]


def _run(spark, run_id, as_of, funds, charts):
    """Made-up landed listing page and chart payloads of one collector run."""
    items = [{"itemcode": t, "itemname": n, "nav": nav, "marketSum": ms} for t, n, nav, ms in funds]
    lp = spark.createDataFrame([(run_id, as_of, 1, dt.datetime.combine(as_of, dt.time(16)), listing_payload(items))],
                               LISTING_DDL)
    cp = spark.createDataFrame([(run_id, as_of, t, dt.datetime.combine(as_of, dt.time(16, 5)), 30, chart_payload(recs))
                                for t, recs in charts.items()], CHART_DDL)
    return lp, cp


def _bar(day, close):
    return f"{day:%Y%m%d}|{close}|{close}|{close}|{close}|100"


def test_rebase_anchor_today_row_and_first_bar_kept(spark):
    # Made-up funds and price histories covering each rebase and today-row rule.
    as_of = D(2024, 3, 8)
    funds = [("F00001", "F 26-12 회사채", 200.0, 1), ("F00002", "F 26-11 회사채", 200.0, 1),
             ("F00003", "F 26-10 회사채", 0.0, 1), ("F00004", "F 26-09 회사채", 200.0, 1),
             ("F00005", "F 26-08 회사채", 200.0, 1)]
    charts = {
        "F00001": ["20240304|1|2|3", _bar(D(2024, 3, 4), 50), _bar(D(2024, 3, 5), 75), _bar(as_of, 100)],
        "F00002": [_bar(D(2024, 3, 6), 50), _bar(D(2024, 3, 7), 0)],
        "F00003": [_bar(D(2024, 3, 6), 50), _bar(D(2024, 3, 7), 0)],
        "F00004": [_bar(D(2024, 3, 6), 10), _bar(D(2024, 3, 6), 11), _bar(as_of, 20)],
        "F00005": [],
    }
    lp, cp = _run(spark, 1, as_of, funds, charts)
    rows = {(r.ticker, r.date): r for r in history.collect_snapshot(lp, cp, as_of, None).collect()}
    assert [rows[("F00001", D(2024, 3, d))].nav for d in (4, 5, 8)] == [100.0, 150.0, 200.0]
    assert rows[("F00002", D(2024, 3, 6))].nav == 50.0 and rows[("F00002", D(2024, 3, 7))].nav == 0.0
    assert rows[("F00002", as_of)].nav == 200.0
    assert rows[("F00003", D(2024, 3, 6))].nav is None and rows[("F00003", D(2024, 3, 7))].nav is None
    assert rows[("F00004", D(2024, 3, 6))].nav == 10 / 20 * 200.0
    assert not any(t == "F00005" for t, _ in rows)
    assert ("F00001", as_of) in rows and rows[("F00001", as_of)].nav == 200.0


def _two_runs(spark, shares_by_run, bar_days):
    lps, cps = [], []
    for run_id, (as_of, shares) in enumerate(shares_by_run, start=1):
        funds = [("R00001", "R 26-12 회사채", 100.0, shares * 100 / 1e8)]
        lp, cp = _run(spark, run_id, as_of, funds, {"R00001": [_bar(d, 100) for d in bar_days[run_id - 1]]})
        lps.append(lp)
        cps.append(cp)
    lp, cp = lps[0], cps[0]
    for a, b in zip(lps[1:], cps[1:]):
        lp, cp = lp.unionByName(a), cp.unionByName(b)
    return lp, cp


def test_report_quirks(spark):
    # Made-up view rows of two funds in two buckets.
    e = 1e8
    view = spark.createDataFrame([
        (D(2024, 1, 1), "A", "Fund A", "회사채", D(2024, 3, 1), 0.2, "0.5Y 이하", 1, 1 * e, 0.0, 0.0, 10, 1.0, 5),
        (D(2024, 1, 2), "A", "Fund A", "회사채", D(2024, 3, 1), 0.2, "0.5Y 이하", 1, 3 * e, 0.0, 0.0, 10, 1.0, 5),
        (D(2024, 1, 1), "B", "Fund B", "국고채", D(2024, 12, 1), 0.9, "1.0Y 구간", 1, 4 * e, 0.0, 0.0, 10, 1.0, 7),
    ], "date date, ticker string, name string, asset_class string, target_date date, duration double, "
       "duration_bucket string, net_shares_change bigint, net_fund_flow double, flow_ma3 double, flow_ma5 double, "
       "shares_outstanding bigint, nav double, aum bigint")
    assert reports.period_total_flow(view).first().flow_eok == 8.0
    summary = reports.ticker_summary(view).collect()
    assert [(r.ticker, r.net_fund_flow_total / e) for r in summary] == [("A", 4.0)]
    assert reports.snapshot_kpis(view).first().funds == 1 and reports.period_kpis(view).first().funds == 2
    assert reports.top_bucket(view).first().top_bucket == "0.5Y 이하"
    pivot = {(r.duration_bucket, r.date): r.flow_eok for r in reports.recent_bucket_pivot(view).collect()}
    assert pivot == {("0.5Y 이하", D(2024, 1, 1)): 1.0, ("0.5Y 이하", D(2024, 1, 2)): 3.0,
                     ("1.0Y 구간", D(2024, 1, 1)): 4.0, ("1.0Y 구간", D(2024, 1, 2)): 0.0}
    totals = {r.duration_bucket: (r.total_eok, r.mean_eok) for r in reports.recent_bucket_totals(view).collect()}
    assert totals == {"0.5Y 이하": (4.0, 2.0), "1.0Y 구간": (4.0, 2.0)}
    empty = view.where("false")
    assert reports.top_bucket(empty).first() == ("N/A", 0.0)
    assert reports.period_total_flow(empty).first() == (0.0, 0.0)
    kpis = reports.formatted_kpis(empty).first()
    assert (kpis.aum_text, kpis.flow_text, kpis.funds_text, kpis.latest_text) == ("0.00 억 원", "0.00 억 원", "0 개", None)


def test_formatting(spark):
    df = spark.createDataFrame([("T", 2.345, 123456789012, 1234567, -98765432.1)],
                               "ticker string, duration double, aum bigint, shares_outstanding bigint, period_flow double")
    from ladderflow.functions.columns import in_eok, money_text
    row = df.select(money_text(in_eok("aum"), 0, "억 원", "0").alias("a"),
                    money_text("shares_outstanding", 0, "좌", "0").alias("s"),
                    money_text(in_eok("period_flow"), 2, "억 원", "0").alias("f"),
                    F.format_number("duration", 2).alias("d")).first()
    assert (row.a, row.s, row.f) == ("1,235억 원", "1,234,567좌", "-0.99억 원")
    assert row.d == f"{2.345:.2f}"


def test_malformed_chart_payloads(spark):
    # Made-up histories, deliberately cut off or replaced by an error page.
    good = chart_payload([_bar(D(2024, 1, 2), 10), "2024010|1|1|1|1|1", "20240230|1|1|1|1|1", "20240103|1|1|1|1"])
    cp = spark.createDataFrame([
        (1, D(2024, 1, 3), "C00001", dt.datetime(2024, 1, 3), 30, good),
        (1, D(2024, 1, 3), "C00002", dt.datetime(2024, 1, 3), 30, good[:120]),
        (1, D(2024, 1, 3), "C00003", dt.datetime(2024, 1, 3), 30, "<html><body>error<br></body></html>"),
    ], CHART_DDL)
    bars = chart.chart_ingest(cp).collect()
    assert [(b.ticker, b.pos, b.date, b.close) for b in bars] == [("C00001", 0, D(2024, 1, 2), 10.0)]
    rej = sorted((r.ticker, r.pos if r.pos is not None else -1, r.reason) for r in chart.chart_rejects(cp).collect())
    assert rej == [("C00001", 1, "bar_bad_date"), ("C00001", 2, "bar_bad_date"), ("C00001", 3, "bar_short"),
                   ("C00002", -1, "chart_unparseable"), ("C00003", -1, "chart_unparseable")]


def test_row_positions_across_partitions(spark):
    from ladderflow.operators.common import row_positions
    # Made-up funds with repeated and missing assets.
    rows = [(f"T{i:05d}", None if i % 7 == 0 else (i * 37) % 50) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, aum bigint").repartition(8)
    got = row_positions(df, [F.desc_nulls_last("aum"), F.asc("ticker")], "position").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r.position, r.ticker) for r in got) == [(i + 1, t) for i, (t, _) in enumerate(expected)]


def test_item_offsets_in_blocks(spark):
    from ladderflow.sources.listing import _item_offsets
    # Made-up page item counts of two runs, with a gap in page numbers.
    pages = [(1, p, ["x"] * (p % 4)) for p in range(1, 12)] + [(2, p, ["x"] * 2) for p in (1, 5, 9)]
    df = spark.createDataFrame(pages, "run_id bigint, page int, items array<string>")
    got = {(r.run_id, r.page): r.offset for r in _item_offsets(df, block=3).collect()}
    expected, run_total = {}, {}
    for run, page, items in sorted(pages):
        expected[(run, page)] = run_total.get(run, 0)
        run_total[run] = run_total.get(run, 0) + len(items)
    assert got == expected


def test_flow_attribution_adds_up(spark):
    # Made-up observations: fund A has a missing NAV in the middle, fund B a single row.
    raw = spark.createDataFrame([
        ("2024-03-04", "A00001", 1000, 100.0, 1), ("2024-03-05", "A00001", 1100, 102.0, 1),
        ("2024-03-06", "A00001", 1050, 101.0, 1), ("2024-03-07", "A00001", 1050, None, 1),
        ("2024-03-08", "A00001", 1200, 103.0, 1), ("2024-03-05", "B00001", 500, 10.0, 1),
    ], RAW_DDL)
    master = spark.createDataFrame([("A00001", "A 26-12 회사채", "2026-12-15", "회사채", 1),
                                    ("B00001", "B 27-06 국고채", "2027-06-15", "국고채", 1)], MASTER_DDL)
    cols = ["ticker", "first_date", "last_date", "rows", "opening_value", "closing_value",
            "value_change", "net_flow", "market_move", "unexplained"]
    # Whole history of A: flows 100*100, -50*102, 0 (NAV unknown on 03-07), then 0 (previous NAV
    # unknown); market moves 1100*2, 1050*-1; 03-07 and 03-08 leave 123600 - 106050 unexplained.
    whole = flows.flow_attribution(raw, master).select(*cols).collect()
    assert_same_rows(whole, [
        ("A00001", D(2024, 3, 4), D(2024, 3, 8), 5, 100000.0, 123600.0, 23600.0, 4900.0, 1150.0, 17550.0),
        ("B00001", D(2024, 3, 5), D(2024, 3, 5), 1, 5000.0, 5000.0, 0.0, 0.0, 0.0, 0.0),
    ], "whole history")
    # From 03-05 to 03-06 the opening value is the 03-04 row's; the parts add up exactly.
    part = flows.flow_attribution(raw, master, "2024-03-05", "2024-03-06").select(*cols).collect()
    assert_same_rows(part, [
        ("A00001", D(2024, 3, 5), D(2024, 3, 6), 2, 100000.0, 106050.0, 6050.0, 4900.0, 1150.0, 0.0),
        ("B00001", D(2024, 3, 5), D(2024, 3, 5), 1, 5000.0, 5000.0, 0.0, 0.0, 0.0, 0.0),
    ], "period")
