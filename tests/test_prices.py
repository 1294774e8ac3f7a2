"""Price series, refetch plan and premiums against plain-Python versions over whole tables."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from ladderflow import queries
from ladderflow.sources.chart import chart_ingest, chart_rejects, chart_split, price_history
from ladderflow.sources.listing import listing_rejects, listing_split
from ladderflow.sources.tables import raw_rejects, raw_split, read_table
from tests import brute
from tests.conftest import assert_same_rows, folder

SETS = ["sf0.01", "odd"]


def _series(f):
    """{(date, ticker): (open, high, low, close, volume, fetches, revised)}."""
    found = defaultdict(list)
    bars, _ = brute.chart_parse(f)
    landed = {(r["run_id"], r["ticker"]): r for r in brute.rows(f, "chart_payloads")}
    for (run, ticker), (as_of, good) in bars.items():
        row = landed[run, ticker]
        data = [el.get("data").split("|") for el in ET.fromstring(brute.DECL.sub("", row["payload"], count=1)).iter("item") if el.get("data") is not None]
        for pos, day, close in good:
            if close > 0:
                values = tuple(float(data[pos][i]) if brute._numeric(data[pos][i]) else None for i in range(1, 6))
                found[day, ticker].append(((as_of, row["landed_at"], run, -pos), values))
    return {key: (*max(seen)[1], len({at[2] for at, _ in seen}), len({v[3] for _, v in seen}) > 1) for key, seen in found.items()}


@pytest.fixture(scope="module", params=SETS)
def tables(request):
    return folder(request.param), _series(folder(request.param))


def test_price_history(spark, tables):
    f, series = tables
    assert_same_rows(queries.price_history(spark, f).collect(), [(*k, *v) for k, v in series.items()], "price_history")
    newest = defaultdict(list)
    for day, ticker in sorted(series, reverse=True):
        newest[ticker].append(day)
    got = price_history(read_table(spark, f, "chart_payloads"), 3).select("date", "ticker").collect()
    assert_same_rows(got, [(d, t) for t, days in newest.items() for d in days[:3]], "latest three")


def _chosen(f):
    items, _ = brute.listing_parse(f)
    runs = brute.chosen_runs(f)
    return [u for u in brute.discover(brute.listing_dedupe(items)) if runs[u["as_of"]] == u["run_id"]]


def test_price_premium(spark, tables):
    f, series = tables
    exp = []
    for u in _chosen(f):
        bar = series.get((u["as_of"], u["ticker"]))
        if bar and u["nav"] > 0:
            exp.append((u["as_of"], u["ticker"], u["nav"], bar[3], bar[3] / u["nav"] - 1, None if bar[4] is None else bar[3] * bar[4]))
    assert exp
    assert_same_rows(queries.price_premium(spark, f).collect(), exp, "price_premium")


def test_refetch_plan(spark, tables):
    f, series = tables
    seen, runs = defaultdict(list), defaultdict(set)
    for u in _chosen(f):
        seen[u["ticker"]].append(u["as_of"])
    for r in brute.rows(f, "chart_payloads"):
        runs[r["ticker"]].add(r["run_id"])
    open_days = sorted({r["date"] for r in brute.rows(f, "trading_calendar") if r["is_open"] == 1})
    exp = []
    for ticker, dates in seen.items():
        days = [d for d in open_days if min(dates) <= d <= max(dates)]
        lacking = [d for d in days if (d, ticker) not in series]
        if lacking:
            exp.append((ticker, lacking[0], lacking[-1], len(lacking), sum(d >= lacking[0] for d in days), len(runs[ticker])))
    assert_same_rows(queries.refetch_plan(spark, f).collect(), exp, "refetch_plan")


def test_universe_history_and_maturity_filter(spark, tables):
    f, _ = tables
    seen = defaultdict(list)
    for u in _chosen(f):
        seen[u["ticker"]].append(u)
    exp = []
    for ticker, rows in seen.items():
        last = max(rows, key=lambda u: u["as_of"])
        exp.append((ticker, min(u["as_of"] for u in rows), last["as_of"], len(rows), last["name"], last["target_date"], last["asset_class"]))
    assert_same_rows(queries.universe_history(spark, f).collect(), exp, "universe_history")
    listed = brute.listing_dedupe(brute.listing_parse(f)[0]).values()
    exp = [(u["run_id"], u["ticker"], u["name"], brute.MATURITY.search(u["name"])[0]) for u in listed if brute.MATURITY.search(u["name"])]
    assert_same_rows(queries.maturity_filter(spark, f).collect(), exp, "maturity_filter")


def test_ordered_history_is_in_order(spark, tables):
    keys = [(r.date, r.ticker) for r in queries.ordered_history(spark, tables[0]).collect()]
    assert keys == sorted(keys) and keys


def test_rejects_are_kept_beside_the_result(spark, tables):
    f, _ = tables
    charts, listings, raw = (read_table(spark, f, t) for t in ("chart_payloads", "listing_payloads", "daily_etf_raw"))
    bars, rejects = chart_split(charts)
    assert_same_rows(rejects.collect(), brute.chart_parse(f)[1], "charts")
    assert_same_rows(chart_rejects(charts).collect(), brute.chart_parse(f)[1], "charts alone")
    assert_same_rows(bars.collect(), chart_ingest(charts).collect(), "bars")
    assert_same_rows(listing_split(listings)[1].collect(), brute.listing_parse(f)[1], "listings")
    assert_same_rows(listing_rejects(listings).collect(), brute.listing_parse(f)[1], "listings alone")
    good, bad = raw_split(raw)
    assert_same_rows(bad.collect(), raw_rejects(raw).collect(), "observations")
    assert good.count() + bad.count() == raw.count()


def test_last_records_of_a_history(spark):
    """Made-up history of four records, the last but one short."""
    data = "".join(f'<item data="{d}" />' for d in ("20240102|1|1|1|5|9", "20240103|1|1|1|6|9", "20240104|1", "20240105|1|1|1|7|x"))
    df = spark.sql("SELECT 1L AS run_id, DATE'2024-01-05' AS as_of, 'A' AS ticker, TIMESTAMP_NTZ'2024-01-05 16:00:00' AS landed_at").selectExpr(
        "*", f"'<protocol><chartdata>{data}</chartdata></protocol>' AS payload")
    assert sorted((r.pos, r.close) for r in chart_ingest(df, 3).collect()) == [(1, 6.0), (3, 7.0)]
    assert [(r.pos, r.reason) for r in chart_split(df, 2)[1].collect()] == [(2, "bar_short")]
    assert sorted((r.date.day, r.close, r.volume) for r in price_history(df).collect()) == [(2, 5.0, 9.0), (3, 6.0, 9.0), (5, 7.0, None)]


def test_pages_must_be_strict_json(spark):
    """Made-up pages: only the first is JSON and nothing else; the audit counts the same pages as the rejects."""
    item = '{"itemcode": "A", "itemname": "n", "nav": 1, "marketSum": 2}'
    page = '{"result": {"etfItemList": [%s]}}'
    pages = [page % item, (page % item).replace('"', "'"), page % item + " xyz", page % item.replace("1", "NaN"), page % item + page % item]
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate(pages)], "run_id long, page int, payload string").selectExpr(
        "run_id", "DATE'2024-01-05' AS as_of", "page", "TIMESTAMP_NTZ'2024-01-05 16:00:00' AS landed_at", "payload")
    good, bad = listing_split(df)
    assert [r.page for r in good.collect()] == [0]
    assert {(r.page, r.reason) for r in bad.collect()} == {(i, "listing_unparseable") for i in range(1, 5)}
    from ladderflow.operators.audit import landing_audit
    charts = df.selectExpr("run_id", "as_of", "'A' AS ticker", "landed_at", "payload").limit(0)
    assert [r.unparseable for r in landing_audit(df, charts).collect()] == [4]
