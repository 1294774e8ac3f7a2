"""Payload ingest, discovery, history replay and rebuilds against plain-Python statements of the rules."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ladderflow import queries
from tests import brute
from tests.conftest import assert_same_rows, folder

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def parsed():
    cache = {}

    def get(name):
        if name not in cache:
            f = folder(name)
            items, lrej = brute.listing_parse(f)
            bars, crej = brute.chart_parse(f)
            cache[name] = dict(items=items, lrej=lrej, bars=bars, crej=crej, dedup=brute.listing_dedupe(items))
        return cache[name]
    return get


@pytest.mark.parametrize("tables", SETS)
def test_listing_ingest(spark, parsed, tables):
    exp = [(i["run_id"], i["as_of"], i["page"], i["pos"], i["ticker"], i["name"], i["nav"], i["market_sum"])
           for i in parsed(tables)["items"]]
    assert_same_rows(queries.listing_ingest(spark, folder(tables)).collect(), exp, "listing_ingest")


@pytest.mark.parametrize("tables", SETS)
def test_implied_shares(spark, parsed, tables):
    exp = [(i["run_id"], i["pos"], i["ticker"], *brute.implied(i)) for i in parsed(tables)["items"]]
    assert_same_rows(queries.implied_shares(spark, folder(tables)).collect(), exp, "implied_shares")


@pytest.mark.parametrize("tables", SETS)
def test_listing_dedupe(spark, parsed, tables):
    exp = [(d["run_id"], d["as_of"], d["ticker"], d["pos"], d["name"], d["nav"], d["aum"], d["shares_outstanding"])
           for d in parsed(tables)["dedup"].values()]
    assert_same_rows(queries.listing_dedupe(spark, folder(tables)).collect(), exp, "listing_dedupe")


@pytest.mark.parametrize("tables", SETS)
def test_discover_universe(spark, parsed, tables):
    exp = [(u["run_id"], u["as_of"], u["ticker"], u["name"], u["target_date"], u["asset_class"], u["aum"], u["pos"])
           for u in brute.discover(parsed(tables)["dedup"])]
    assert_same_rows(queries.discover_universe(spark, folder(tables)).collect(), exp, "discover_universe")


@pytest.mark.parametrize("tables", SETS)
def test_target_dates_and_classes(spark, parsed, tables):
    names = {d["name"] for d in parsed(tables)["dedup"].values()}
    exp_cls = [(n, brute.asset_class(n)) for n in names]
    assert_same_rows(queries.asset_class_rules(spark, folder(tables)).collect(), exp_cls, "asset_class_rules")
    exp_td = [(n, *brute.target_date(n)) for n in names if brute.MATURITY.search(n)]
    assert_same_rows(queries.target_date_extract(spark, folder(tables)).collect(), exp_td, "target_date_extract")


@pytest.mark.parametrize("tables", SETS)
def test_top_funds_by_aum(spark, parsed, tables):
    runs = brute.chosen_runs(folder(tables))
    per = defaultdict(list)
    for u in brute.discover(parsed(tables)["dedup"]):
        if runs.get(u["as_of"]) == u["run_id"]:
            per[u["as_of"]].append(u)
    exp = []
    for as_of, funds in per.items():
        for rank, u in enumerate(sorted(funds, key=lambda u: (-u["aum"], u["pos"]))[:10], start=1):
            exp.append((as_of, rank, u["ticker"], u["name"], u["aum"]))
    assert_same_rows(queries.top_funds_by_aum(spark, folder(tables)).collect(), exp, "top_funds_by_aum")


@pytest.mark.parametrize("tables", SETS)
def test_chart_ingest(spark, parsed, tables):
    exp = [(run, as_of, ticker, pos, d, c) for (run, ticker), (as_of, good) in parsed(tables)["bars"].items()
           for pos, d, c in good]
    assert_same_rows(queries.chart_ingest(spark, folder(tables)).collect(), exp, "chart_ingest")


@pytest.mark.parametrize("tables", SETS)
def test_payload_rejects(spark, parsed, tables):
    p = parsed(tables)
    assert_same_rows(queries.payload_rejects(spark, folder(tables)).collect(), p["lrej"] + p["crej"], "payload_rejects")


@pytest.mark.parametrize("tables", SETS)
def test_history_replays(spark, tables):
    snaps, _ = brute.snapshot_rows(folder(tables), 10)
    for mode, fn in (("restate", queries.history_restate), ("preserve", queries.history_preserve)):
        exp = [(d, t, *v) for (d, t), v in brute.replay(snaps, mode).items()]
        assert_same_rows(fn(spark, folder(tables)).collect(), exp, f"history_{mode}")


@pytest.mark.parametrize("tables", SETS)
def test_chart_latest_fetch(spark, parsed, tables):
    best, runs = {}, defaultdict(set)
    for r in brute.rows(folder(tables), "chart_payloads"):
        key = (r["as_of"], r["ticker"])
        runs[key].add(r["run_id"])
        if key not in best or (r["landed_at"], r["run_id"]) > (best[key]["landed_at"], best[key]["run_id"]):
            best[key] = r
    bars = parsed(tables)["bars"]
    exp = [(a, t, r["run_id"], r["landed_at"], len(runs[(a, t)]), len(bars.get((r["run_id"], t), (None, []))[1]))
           for (a, t), r in best.items()]
    assert_same_rows(queries.chart_latest_fetch(spark, folder(tables)).collect(), exp, "chart_latest_fetch")


@pytest.mark.parametrize("tables", SETS)
def test_landing_audit(spark, parsed, tables):
    p = parsed(tables)
    bad_pages = {(r[1], r[2]) for r in p["lrej"] if r[5] == "listing_unparseable"}
    bad_charts = {(r[1], r[3]) for r in p["crej"] if r[5] == "chart_unparseable"}
    exp = []
    for source, table, keycol, bad in (("listing", "listing_payloads", "page", bad_pages),
                                       ("chart", "chart_payloads", "ticker", bad_charts)):
        per = defaultdict(list)
        for r in brute.rows(folder(tables), table):
            per[r["as_of"]].append(r)
        for as_of, lst in per.items():
            distinct = {(r["run_id"], r[keycol]): r for r in lst}
            exp.append((source, as_of, len(lst), len(lst) - len(distinct),
                        sum(1 for r in distinct.values() if r["landed_at"].date() > as_of),
                        len({r["run_id"] for r in lst}), sum(1 for k in distinct if k in bad)))
    assert_same_rows(queries.landing_audit(spark, folder(tables)).collect(), exp, "landing_audit")


@pytest.mark.parametrize("tables", SETS)
def test_restate_drift(spark, tables):
    snaps, _ = brute.snapshot_rows(folder(tables), 10)
    per = defaultdict(list)
    for as_of, rows in snaps.items():
        for key, v in rows.items():
            per[key].append((as_of, v))
    exp = []
    for (d, t), lst in per.items():
        lst.sort(key=lambda x: x[0])
        (a0, f), (a1, l_) = lst[0], lst[-1]
        nav_drift = None if f[1] is None or l_[1] is None else l_[1] - f[1]
        exp.append((d, t, len(lst), a0, a1, f[0], l_[0], l_[0] - f[0], f[1], l_[1], nav_drift))
    assert_same_rows(queries.restate_drift(spark, folder(tables)).collect(), exp, "restate_drift")


@pytest.mark.parametrize("tables", SETS)
def test_selection_turnover(spark, tables):
    expected = {(r.as_of, r.rank): r for r in queries.top_funds_by_aum(spark, folder(tables)).collect()}
    by_date = defaultdict(dict)
    for (as_of, rank), r in expected.items():
        by_date[as_of][r.ticker] = r
    dates = sorted(by_date)
    exp = []
    for i, d in enumerate(dates):
        prev = dates[i - 1] if i else None
        before = by_date[prev] if prev else {}
        for t, r in by_date[d].items():
            if t not in before:
                exp.append((d, prev, t, "entered", r.name, r.aum, r.rank))
        for t, r in before.items():
            if t not in by_date[d]:
                exp.append((d, prev, t, "left", r.name, r.aum, r.rank))
    assert_same_rows(queries.selection_turnover(spark, folder(tables)).collect(), exp, "selection_turnover")


def _per_run(parsed_set, discovered_only):
    dedup = parsed_set["dedup"]
    keep = {(u["run_id"], u["ticker"]) for u in brute.discover(dedup)} if discovered_only else set(dedup)
    out = {}
    for (run, ticker), (as_of, good) in parsed_set["bars"].items():
        if (run, ticker) in dedup and (run, ticker) in keep and good:
            out[(run, ticker)] = (as_of, good, dedup[(run, ticker)])
    return out


@pytest.mark.parametrize("tables", SETS)
def test_per_run_steps(spark, parsed, tables):
    f, p = folder(tables), parsed(tables)
    joined, anchors, rebased = [], [], []
    for (run, t), (as_of, good, live) in _per_run(p, False).items():
        last = max(good)[2]
        anchor = last if last > 0 else live["nav"]
        anchors.append((run, t, last, anchor))
        for pos, d, c in good:
            joined.append((run, t, pos, d, c, live["nav"], live["shares_outstanding"], live["aum"]))
            rebased.append((run, t, pos, d, None if anchor == 0 else c / anchor * live["nav"]))
    assert_same_rows(queries.chart_snapshot_join(spark, f).collect(), joined, "chart_snapshot_join")
    assert_same_rows(queries.latest_close_anchor(spark, f).collect(), anchors, "latest_close_anchor")
    assert_same_rows(queries.nav_rebase(spark, f).collect(), rebased, "nav_rebase")

    stamped, today, first = [], [], {}
    for (run, t), (as_of, good, live) in _per_run(p, True).items():
        last = max(good)[2]
        anchor = last if last > 0 else live["nav"]
        rows = [(run, t, pos, d, live["shares_outstanding"], None if anchor == 0 else c / anchor * live["nav"],
                 live["aum"], "bar") for pos, d, c in good]
        if all(d != as_of for _, d, _ in good):
            extra = (run, t, max(g[0] for g in good) + 1, as_of, live["shares_outstanding"], live["nav"],
                     live["aum"], "today")
            rows.append(extra)
            today.append((run, t, as_of, extra[4], extra[5], extra[6]))
        stamped.extend(rows)
        for r in sorted(rows, key=lambda r: r[2]):
            first.setdefault((run, r[3], t), (run, r[3], t, r[4], r[5], r[6]))
    assert_same_rows(queries.snapshot_stamp(spark, f).collect(), stamped, "snapshot_stamp")
    assert_same_rows(queries.missing_today_rows(spark, f).collect(), today, "missing_today_rows")
    assert_same_rows(queries.observation_dedupe(spark, f).collect(), first.values(), "observation_dedupe")
