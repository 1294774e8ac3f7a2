"""Payloads at the edges of what the parsers accept; all are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ladderflow.operators import history
from ladderflow.sources import chart
from ladderflow.sources.chart import chart_ingest, chart_rejects, item_data, price_history
from ladderflow.sources.listing import implied_shares, listing_ingest, listing_rejects

BAR = "20240102|1|2|3|4|5"


def test_items_of_price_histories(spark):
    item = f'<item data="{BAR}"/>'
    cases = [
        (f"<a><item data='{BAR}'/><b><item x='1' data=\"{BAR.replace('|', '&#124;')}\"></item></b></a>", [BAR, BAR]),
        (f'<a><!-- {item} --><item other-data="{BAR}"/><items data="{BAR}"/></a>', []),
        (f'<?xml version="1.0" encoding="EUC-KR" ?>\n<!DOCTYPE a>\n<a>{item}</a>\n<!-- end -->\n', [BAR]),
        (f"<a><![CDATA[{item}]]></a>", []),
        (f'<a xmlns:n="u"><n:item data="{BAR}"/>{item}</a>', [BAR]),
        (f'<a xmlns:n="u"><item n:data="{BAR}"/></a>', []),
        ('<a><item data="\U0001F600|1"/></a>', ["\U0001F600|1"]),
        (item, [BAR]),
    ]
    cases += [(bad, None) for bad in (f"<a>{item}</a> more", f"<a>{item}", "", None, "x", f"<a/>{item}", f"more <a>{item}</a>",
                                      f"<a>{item}</b>", f"<a>&none;{item}</a>", f' <?xml version="1.0"?><a>{item}</a>',
                                      f'<?xml version="1.0?><a>{item}</a>', f"<a>\uffff{item}</a>", f"<a\U0001F600>{item}</a\U0001F600>",
                                      f"<a>{item}</a></landed-payload><landed-payload>")]
    df = spark.createDataFrame([(i, payload) for i, (payload, _) in enumerate(cases)], "i int, payload string")
    assert [r.found for r in df.select("i", item_data().alias("found")).orderBy("i").collect()] == [found for _, found in cases]


def test_bars_and_rejects(spark):
    at = dt.datetime(2024, 1, 3)
    payloads = [f"<a><item data='{BAR}'/><item data='1|2'/></a>", f"<a><item data='{BAR}'/></a>tail"]
    df = spark.createDataFrame([(i, at.date(), "T", at, 30, p) for i, p in enumerate(payloads)],
                               "run_id long, as_of date, ticker string, landed_at timestamp, bar_count int, payload string")
    assert [(r.run_id, r.pos, r.close) for r in chart_ingest(df).collect()] == [(0, 0, 4.0)]
    assert {(r.run_id, r.pos, r.reason) for r in chart_rejects(df).collect()} == {(0, 1, "bar_short"), (1, None, "chart_unparseable")}


def _landed(spark, rows):
    """Histories (run, fund, closes) of one snapshot; the bars of a history are one a day."""
    at = dt.datetime(2024, 1, 31)
    items = [(run, fund, "".join(f"<item data='202401{i:02}|1|1|1|{c}|1'/>" for i, c in enumerate(closes, 1))) for run, fund, closes in rows]
    return spark.createDataFrame([(run, at.date(), fund, at, 30, f"<a>{x}</a>") for run, fund, x in items],
                                 "run_id long, as_of date, ticker string, landed_at timestamp, bar_count int, payload string")


def test_only_repeated_histories_are_aggregated(spark, monkeypatch):
    df = _landed(spark, [(1, "A", [5, 6]), (1, "B", [7]), (1, "B", [7]), (None, "C", [8]), (None, "C", [8]), (2, None, [9]), (2, None, [9, 4])])
    expected = [("A", 0, 5.0), ("A", 1, 6.0), ("B", 0, 7.0), ("C", 0, 8.0), ("None", 0, 9.0), ("None", 1, 4.0)]
    bars = chart_ingest(df)
    assert sorted((str(r.ticker), r.pos, r.close) for r in bars.collect()) == expected
    assert bars._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
    monkeypatch.setattr(chart, "MOST_REPEATED", 2)
    assert sorted((str(r.ticker), r.pos, r.close) for r in chart_ingest(df).collect()) == expected


def test_fetches_count_each_run_once(spark, monkeypatch):
    """Made-up histories: one landed twice, one with a date twice, one without a run and one without a fund."""
    df = _landed(spark, [(1, "A", [5, 6]), (1, "A", [5, 6]), (2, "A", [5]), (None, "A", [4, 6, 7]), (2, None, [9])])
    twice = df.where("run_id = 2 AND ticker = 'A'").selectExpr(
        "3L AS run_id", "as_of", "ticker", "landed_at", "bar_count", "replace(payload, '</a>', '<item data=\"20240101|1|1|1|8|1\"/></a>') AS payload")
    df = df.unionByName(twice)
    expected = [("A", 1, 5.0, 3, True), ("A", 2, 6.0, 1, False), ("A", 3, 7.0, 0, False), ("None", 1, 9.0, 1, False)]

    def series():
        return sorted((str(r.ticker), r.date.day, r.close, r.fetches, r.revised) for r in price_history(df).collect())

    assert series() == expected
    monkeypatch.setattr(chart, "MOST_REPEATED", 0)
    assert series() == expected


def test_rejects_read_the_payloads_once(spark):
    df = _landed(spark, [(1, "A", [5, "x"]), (1, "A", [5, "x"]), (None, "B", ["y"]), (None, "B", ["y"])])
    rejects = chart_rejects(df)
    assert sorted((r.ticker, r.pos, r.reason) for r in rejects.collect()) == [("A", 1, "bar_bad_close"), ("B", 0, "bar_bad_close")]
    assert "Union" not in rejects._jdf.queryExecution().optimizedPlan().toString()


def test_payloads_of_wanted_runs_stay_in_place(spark, monkeypatch):
    df = _landed(spark, [(1, "A", [5]), (2, "A", [6]), (None, "A", [7]), (2, None, [8])])
    wanted = spark.createDataFrame([(2, "A"), (2, "A"), (None, "A"), (3, "A")], "run_id long, ticker string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs, pairs = history.run_bars(df, wanted.select("run_id")), history.run_bars(df, wanted)
        assert sorted((str(r.ticker), r.close) for r in runs.collect()) == [("A", 6.0), ("None", 8.0)]
        assert [(r.run_id, r.ticker, r.close) for r in pairs.collect()] == [(2, "A", 6.0)]
        assert "SortMergeJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(history, "MOST_WANTED", 0)
        assert [(r.run_id, r.ticker, r.close) for r in history.run_bars(df, wanted).collect()] == [(2, "A", 6.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_parts_grow_with_the_number_of_histories(spark, monkeypatch):
    monkeypatch.setattr(history, "HISTORIES", 2)
    bars = history.run_bars(_landed(spark, [(run, "A", [5, 6]) for run in range(40)]))
    assert bars.rdd.getNumPartitions() == 21 and bars.count() == 80


def test_one_bad_listing_item_leaves_the_others(spark):
    at = dt.datetime(2024, 1, 3)
    item = '{"itemcode":"%s","itemname":"n","nav":%s,"marketSum":%s}'
    page = '{"result":{"etfItemList":[' + ",".join([item % ("A", "10", "1"), item % ("B", "10", "1e30"), item % ("C", "1e-9", "900"),
                                                    item % ("D", "0", "2")]) + "]}}"
    df = spark.createDataFrame([(1, at.date(), 1, at, page), (2, at.date(), 1, at, page + " xyz")],
                               "run_id long, as_of date, page int, landed_at timestamp, payload string")
    assert {(r.run_id, r.ticker, r.aum, r.shares_outstanding) for r in implied_shares(listing_ingest(df)).collect()} == {
        (1, "A", 100_000_000, 10_000_000), (1, "D", 200_000_000, 0)}
    assert {(r.run_id, r.ticker, r.reason) for r in listing_rejects(df).collect()} == {
        (1, "B", "item_bad_number"), (1, "C", "item_bad_number"), (2, None, "listing_unparseable")}
