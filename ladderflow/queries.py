"""Ready-made queries over a folder of tables, one function per report or job.

Each function takes a session and the folder holding the Parquet tables
(``listing_payloads``, ``chart_payloads``, ``etf_master``, ``daily_etf_raw``)
and returns a DataFrame. Report queries use their defaults: all dates and
classes; jobs that write do so in a fresh folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.columns import asset_class
from ladderflow.operators import audit, flows, history, prices, trading_days, universe
from ladderflow.plans import market, reports
from ladderflow.session import scratch_dir
from ladderflow.sources import chart, listing, tables

# The default fund and class of the single-fund and single-class reports.
DEFAULT_TICKER = "0091K0"
DEFAULT_CLASS = "회사채"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def _stored(spark, folder):
    return _t(spark, folder, "daily_etf_raw"), _t(spark, folder, "etf_master")


def _view(spark, folder) -> DataFrame:
    return flows.combined_view(*_stored(spark, folder))


def _flows(spark, folder) -> DataFrame:
    return flows.process_flows(*_stored(spark, folder))


def _frame(spark, folder) -> DataFrame:
    return flows.flow_frame(*_stored(spark, folder))


def _payloads(spark, folder):
    return _t(spark, folder, "listing_payloads"), _t(spark, folder, "chart_payloads")


# ------------------------------------------------------------ stored tables ----

def master_scan(spark, folder):
    return tables.master_scan(_t(spark, folder, "etf_master"), active_only=True)


def raw_scan(spark, folder):
    """Dated observations; those without a real date are kept beside them."""
    return tables.raw_split(_t(spark, folder, "daily_etf_raw"))[0]


def raw_master_join(spark, folder):
    return flows.raw_master_join(*_stored(spark, folder)).select(
        "date", "ticker", "shares_outstanding", "nav", "aum", "target_date")


def previous_observation(spark, folder):
    return flows.previous_observation(flows.raw_master_join(*_stored(spark, folder))).select(
        "date", "ticker", "prev_date", "prev_shares", "prev_nav")


def net_fund_flow(spark, folder):
    return _frame(spark, folder).select("date", "ticker", "net_shares_change", "net_fund_flow")


def flow_moving_averages(spark, folder):
    return _frame(spark, folder).select("date", "ticker", "flow_ma3", "flow_ma5")


def residual_duration(spark, folder):
    return flows.with_duration(flows.raw_master_join(*_stored(spark, folder))).select(
        "date", "ticker", "days_to_target", "duration")


def duration_bucket(spark, folder):
    return flows.with_duration(flows.raw_master_join(*_stored(spark, folder))).select(
        "date", "ticker", "duration_bucket")


def combined_view(spark, folder):
    return _view(spark, folder)


def flow_in_eok(spark, folder):
    return reports.flow_in_eok(_flows(spark, folder))


def flow_direction(spark, folder):
    return reports.flow_direction_rows(_flows(spark, folder))


def constraint_audit(spark, folder):
    raw, master = _stored(spark, folder)
    return audit.constraint_audit(master, raw)


def orphan_observations(spark, folder):
    raw, master = _stored(spark, folder)
    return audit.orphan_observations(master, raw)


def matured_active_funds(spark, folder):
    return audit.matured_active_funds(flows.raw_master_join(*_stored(spark, folder)))


def weekend_observations(spark, folder):
    return audit.weekend_observations(_t(spark, folder, "daily_etf_raw"))


def calendar_audit(spark, folder):
    return trading_days.calendar_audit(_t(spark, folder, "daily_etf_raw"), _t(spark, folder, "trading_calendar"))


def trading_day_flows(spark, folder):
    return trading_days.trading_day_flows(*_stored(spark, folder), _t(spark, folder, "trading_calendar"))


# ------------------------------------------------------------------ reports ----

def date_range_filter(spark, folder):
    return reports.report_rows(_view(spark, folder))


def asset_class_filter(spark, folder):
    return reports.asset_class_filter(_view(spark, folder), DEFAULT_CLASS)


def period_total_flow(spark, folder):
    return reports.period_total_flow(_view(spark, folder))


def latest_snapshot(spark, folder):
    return reports.latest_snapshot(_view(spark, folder))


def snapshot_kpis(spark, folder):
    return reports.snapshot_kpis(_view(spark, folder))


def ticker_period_flow(spark, folder):
    return reports.ticker_period_flow(_view(spark, folder))


def fund_flow_attribution(spark, folder):
    """Per fund, its whole stored history's change in value as net flow plus market move."""
    return flows.flow_attribution(*_stored(spark, folder))


def ticker_summary(spark, folder):
    return reports.ticker_summary(_view(spark, folder))


def period_kpis(spark, folder):
    return reports.period_kpis(_view(spark, folder))


def default_date_range(spark, folder):
    return reports.default_date_range(_view(spark, folder))


def asset_class_values(spark, folder):
    return reports.asset_class_values(_view(spark, folder))


def ticker_directory(spark, folder):
    return reports.ticker_directory(_view(spark, folder))


def summary_ranking(spark, folder):
    return reports.summary_ranking(_view(spark, folder), "aum_desc")


def summary_projection(spark, folder):
    return reports.summary_projection(_view(spark, folder))


def ticker_series(spark, folder):
    return reports.ticker_series(_view(spark, folder), DEFAULT_TICKER)


def bucket_daily_flow(spark, folder):
    return reports.bucket_daily_flow(_view(spark, folder))


def class_bucket_daily_flow(spark, folder):
    return reports.class_bucket_daily_flow(_view(spark, folder))


def market_daily_flow(spark, folder):
    return reports.market_daily_flow(_view(spark, folder))


def market_flow_ma3(spark, folder):
    return reports.market_flow_ma3(_view(spark, folder))


def bucket_period_flow(spark, folder):
    return reports.bucket_period_flow(_view(spark, folder))


def top_bucket(spark, folder):
    return reports.top_bucket(_view(spark, folder))


def bucket_series(spark, folder):
    return reports.bucket_series(_view(spark, folder))


def recent_dates(spark, folder):
    return reports.recent_dates(_view(spark, folder))


def recent_rows(spark, folder):
    return reports.recent_rows(_view(spark, folder)).drop("recency")


def recent_bucket_pivot(spark, folder):
    return reports.recent_bucket_pivot(_view(spark, folder))


def recent_bucket_totals(spark, folder):
    return reports.recent_bucket_totals(_view(spark, folder))


def formatted_report(spark, folder):
    return reports.formatted_report(_view(spark, folder))


def formatted_kpis(spark, folder):
    return reports.formatted_kpis(_view(spark, folder))


def _saved_report(spark, parts, main):
    """Save all parts of a report in one folder and return its main table."""
    folder = scratch_dir(spark, "report")
    for name, part in parts.items():
        part.write.parquet(f"{folder}/{name}")
    return spark.read.schema(parts[main].schema).parquet(f"{folder}/{main}")


def fund_report(spark, folder):
    """The ranked fund summary; the KPI row and the default fund's series are saved beside it."""
    return _saved_report(spark, reports.fund_report(_view(spark, folder), ticker=DEFAULT_TICKER), "summary")


def ordered_history(spark, folder):
    return reports.ordered_history(_view(spark, folder))


def bucket_migration(spark, folder):
    return reports.bucket_migration(_frame(spark, folder))


def flow_alerts(spark, folder):
    return market.flow_alerts(_view(spark, folder))


def maturity_rollover(spark, folder):
    return market.maturity_rollover(_view(spark, folder))


def maturity_ladder(spark, folder):
    return market.maturity_ladder(_view(spark, folder))


def flow_signal(spark, folder):
    return market.flow_signal(_frame(spark, folder))


def bucket_report(spark, folder):
    """Daily flows per bucket; the KPIs, top bucket, series and recent-date matrix are saved beside them."""
    return _saved_report(spark, reports.bucket_report(_view(spark, folder), ticker=DEFAULT_TICKER), "daily")


# ------------------------------------------------------------------ listing ----

def _listing(spark, folder):
    return universe.listing_snapshot(_t(spark, folder, "listing_payloads"))


def listing_ingest(spark, folder):
    """Typed listing items; rejected pages and items are kept beside them."""
    return listing.listing_split(_t(spark, folder, "listing_payloads"))[0]


def implied_shares(spark, folder):
    return listing.implied_shares(listing.listing_ingest(_t(spark, folder, "listing_payloads"))).select(
        "run_id", "pos", "ticker", "aum", "shares_outstanding")


def listing_dedupe(spark, folder):
    return _listing(spark, folder)


def maturity_filter(spark, folder):
    return universe.maturity_filter(_listing(spark, folder)).select("run_id", "ticker", "name", "matched")


def target_date_extract(spark, folder):
    names = universe.maturity_filter(_listing(spark, folder)).select("name").distinct()
    return universe.target_date_extract(names)


def asset_class_rules(spark, folder):
    names = _listing(spark, folder).select("name").distinct()
    return names.select("name", asset_class("name").alias("asset_class"))


def discover_universe(spark, folder):
    return universe.discover_universe(_listing(spark, folder))


def top_funds_by_aum(spark, folder):
    lp = _t(spark, folder, "listing_payloads")
    return universe.top_funds_by_aum(universe.snapshot_universe(lp), 10).select(
        "as_of", F.col("rank").cast("int").alias("rank"), "ticker", "name", "aum")


def universe_history(spark, folder):
    return universe.universe_history(universe.snapshot_universe(_t(spark, folder, "listing_payloads")))


# -------------------------------------------------------------------- chart ----

def chart_ingest(spark, folder):
    """Dated closing prices; rejected histories and records are kept beside them."""
    return chart.chart_split(_t(spark, folder, "chart_payloads"))[0]


def price_history(spark, folder):
    return chart.price_history(_t(spark, folder, "chart_payloads"))


def refetch_plan(spark, folder):
    return prices.refetch_plan(*_payloads(spark, folder), _t(spark, folder, "trading_calendar"))


def price_premium(spark, folder):
    return prices.price_premium(*_payloads(spark, folder))


def chart_latest_fetch(spark, folder):
    return audit.chart_latest_fetch(_t(spark, folder, "chart_payloads"))


def landing_audit(spark, folder):
    return audit.landing_audit(*_payloads(spark, folder))


def payload_rejects(spark, folder):
    return audit.payload_rejects(*_payloads(spark, folder))


def _joined_all_runs(spark, folder, discovered_only: bool):
    lp, cp = _payloads(spark, folder)
    lst = universe.listing_snapshot(lp)
    if discovered_only:
        # Discovery is a row filter on the listing, so it needs no join back to it.
        lst = universe.discover_universe(lst, keep_live=True)
    bars = history.run_bars(cp, lp.select("run_id"))
    return history.chart_snapshot_join(bars, lst)


def chart_snapshot_join(spark, folder):
    return _joined_all_runs(spark, folder, False).select(
        "run_id", "ticker", "pos", "date", "close", "live_nav", "live_shares", "live_aum")


def latest_close_anchor(spark, folder):
    return history.latest_close_anchor(_joined_all_runs(spark, folder, False))


def nav_rebase(spark, folder):
    return history.with_anchor(_joined_all_runs(spark, folder, False)).select(
        "run_id", "ticker", "pos", "date", "nav")


def snapshot_stamp(spark, folder):
    return history.snapshot_stamp(_joined_all_runs(spark, folder, True)).select(
        "run_id", "ticker", F.col("pos").cast("int").alias("pos"), "date", "shares_outstanding", "nav", "aum", "origin")


def missing_today_rows(spark, folder):
    return history.missing_today_rows(history.snapshot_stamp(_joined_all_runs(spark, folder, True)))


def observation_dedupe(spark, folder):
    return history.observation_dedupe(history.snapshot_stamp(_joined_all_runs(spark, folder, True))).select(
        "run_id", "date", "ticker", "shares_outstanding", "nav", "aum")


def history_restate(spark, folder):
    return history.replay_history(history.collected_rows(*_payloads(spark, folder), 10), "restate")


def history_preserve(spark, folder):
    return history.replay_history(history.collected_rows(*_payloads(spark, folder), 10), "preserve")


def restate_drift(spark, folder):
    return history.restate_drift(history.collected_rows(*_payloads(spark, folder), 10))


def selection_turnover(spark, folder):
    lp = _t(spark, folder, "listing_payloads")
    return universe.selection_turnover(universe.top_funds_by_aum(universe.snapshot_universe(lp), 10))


# --------------------------------------------------------------------- jobs ----


def daily_sync(spark, folder):
    from ladderflow.streaming.daily_sync import run_daily_sync
    lp_path = tables.table_path(folder, "listing_payloads")
    cp_path = tables.table_path(folder, "chart_payloads")
    raw, master = _stored(spark, folder)
    return run_daily_sync(spark, lp_path, cp_path, scratch_dir(spark, "sync"), master, raw)
