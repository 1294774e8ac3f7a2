"""Daily fund flows from stored observations and the fund master.

For each fund, rows are ordered by date and compared with the previous stored
row, however old. The share change is valued at the previous row's NAV, so a
price move alone gives zero flow. Duration is calendar time to the target
maturity on a 365.25-day year; moving averages count stored rows.

The whole derivation runs in one window specification over ``ticker``: one
hash exchange on the fund and one sort, then the lag and both averages are
evaluated in the same pass. A fund has at most one row per calendar day, so
no partition grows beyond the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import duration_bucket, residual_duration
from ladderflow.session import cut
from ladderflow.sources.tables import master_scan, raw_scan

FLOW_COLUMNS = ["date", "ticker", "duration", "duration_bucket", "net_shares_change",
                "net_fund_flow", "flow_ma3", "flow_ma5"]
VIEW_COLUMNS = ["date", "ticker", "name", "asset_class", "target_date", "duration", "duration_bucket",
                "net_shares_change", "net_fund_flow", "flow_ma3", "flow_ma5",
                "shares_outstanding", "nav", "aum"]


def fund_order():
    """Each fund's rows in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def flow_funds(master: DataFrame) -> DataFrame:
    """Active master rows with a real target date: the funds flows are computed for."""
    return master_scan(master, active_only=True).where(F.col("target_date").isNotNull())


def raw_master_join(observations: DataFrame, master: DataFrame) -> DataFrame:
    """Typed observations of active funds with a real target date, with that date.

    ``observations`` are stored rows (text dates); ``master`` is the stored
    master. The master side keeps name and class for the reporting view.
    """
    funds = flow_funds(master).select("ticker", "target_date", "name", "asset_class")
    return raw_scan(observations).join(funds, "ticker")


def previous_observation(joined: DataFrame) -> DataFrame:
    """Adds the previous stored row's date, shares and NAV per fund (NULL on the first row)."""
    return joined.select(
        "*",
        F.lag("date").over(fund_order()).alias("prev_date"),
        F.lag("shares_outstanding").over(fund_order()).alias("prev_shares"),
        F.lag("nav").over(fund_order()).alias("prev_nav"),
    )


def net_fund_flow(prev: DataFrame) -> DataFrame:
    """Share change and flow at the previous NAV; both 0 when the previous shares or NAV is missing."""
    missing = F.col("prev_shares").isNull() | F.col("prev_nav").isNull()
    change = F.col("shares_outstanding") - F.col("prev_shares")
    return prev.select(
        "*",
        F.when(missing, F.lit(0).cast("bigint")).otherwise(change).alias("net_shares_change"),
        F.when(missing, F.lit(0.0)).otherwise(change * F.col("prev_nav")).alias("net_fund_flow"),
    )


def flow_moving_averages(flows: DataFrame, rows=(3, 5)) -> DataFrame:
    """Trailing means of ``net_fund_flow`` over the fund's last 3 and 5 stored rows (NULLs skipped)."""
    short, long_ = rows
    return flows.select(
        "*",
        F.avg("net_fund_flow").over(fund_order().rowsBetween(-(short - 1), 0)).alias("flow_ma3"),
        F.avg("net_fund_flow").over(fund_order().rowsBetween(-(long_ - 1), 0)).alias("flow_ma5"),
    )


def with_duration(joined: DataFrame) -> DataFrame:
    """Adds days to target, residual duration and its bucket."""
    return joined.select(
        "*",
        F.datediff("target_date", "date").alias("days_to_target"),
        residual_duration("date", "target_date").alias("duration"),
        duration_bucket(residual_duration("date", "target_date")).alias("duration_bucket"),
    )


def flow_frame(observations: DataFrame, master: DataFrame) -> DataFrame:
    """Every kept observation with its flow, duration, bucket, averages and fund description."""
    joined = raw_master_join(observations, master)
    return flow_moving_averages(net_fund_flow(previous_observation(with_duration(joined))))


# Stored rows after a changed one whose flow or averages it can alter, and before it that these are computed from.
REACH = 5
_EVER = ("0001-01-01", "9999-12-31")


def changed_spans(keys: DataFrame, funds: DataFrame | None = None) -> DataFrame:
    """(ticker, first, last): from the first to the last changed observation of each fund.

    ``keys`` are changed (date, ticker) pairs. ``funds`` are tickers whose master
    row changed, which alters their whole history.
    """
    spans = keys.select("ticker", F.col("date").alias("first"), F.col("date").alias("last"))
    if funds is not None:
        spans = spans.unionByName(funds.select("ticker", *[F.lit(day).cast("date").alias(name) for name, day in zip(("first", "last"), _EVER)]))
    return spans.where(F.col("first").isNotNull()).groupBy("ticker").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def flows_of_spans(observations: DataFrame, master: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flows that changes to observations can alter, and the spans that they replace.

    A changed row alters its own flow, the next one, and averages up to five rows
    on; these need five rows before the first change. Only such rows take part, so
    a daily batch costs a few rows a fund, however long its history. Changed
    rows that are no longer stored leave a span without flows.
    """
    side = F.when(F.col("date") < F.col("first"), -1).when(F.col("date") > F.col("last"), 1).otherwise(0)
    away = F.abs(F.datediff("date", F.when(F.col("side") < 0, F.col("first")).otherwise(F.col("last"))))
    near = (raw_master_join(observations, master).join(spans, "ticker").withColumn("side", side)
            .withColumn("place", F.row_number().over(Window.partitionBy("ticker", "side").orderBy(away)))
            .where((F.col("side") == 0) | (F.col("place") <= REACH)))
    found = cut(flow_moving_averages(net_fund_flow(previous_observation(with_duration(near)))).where(F.col("side") >= 0))
    reached = found.groupBy("ticker").agg(F.max("date").alias("reached"))
    return (found.select(*FLOW_COLUMNS),
            spans.join(reached, "ticker", "left").select("ticker", "first", F.greatest("last", "reached").alias("last")))


def process_flows(observations: DataFrame, master: DataFrame) -> DataFrame:
    """The daily flow table: one row per kept observation, keyed by date and ticker."""
    return flow_frame(observations, master).select(*FLOW_COLUMNS)


def combined_view(observations: DataFrame, master: DataFrame) -> DataFrame:
    """The reporting view: flows with fund name, class, target date and the day's observation.

    Each flow row comes from exactly one stored observation with the same date
    and ticker, so the observation columns are carried through the window
    stage instead of being joined back in a second shuffle.
    """
    return flow_frame(observations, master).select(*VIEW_COLUMNS)


ATTRIBUTION_COLUMNS = ["ticker", "name", "asset_class", "first_date", "last_date", "rows",
                       "opening_value", "closing_value", "value_change", "net_flow", "market_move", "unexplained"]


def flow_attribution(observations: DataFrame, master: DataFrame, start=None, end=None) -> DataFrame:
    """Per fund, the change in position value over a period split into net flow and market move.

    A stored row is worth shares x NAV. From one row to the next,
    ``s1*n1 - s0*n0 = (s1 - s0)*n0 + s1*(n1 - n0)``: the first term is the
    row's net flow (share change at the previous NAV), the second the market
    move on the shares held. Summed over the fund's rows with
    ``start <= date <= end`` (all rows unless both are given) they add up to
    the change from the opening value (the previous stored row's, or the first
    row's when the fund starts inside the period) to the last row's value;
    ``unexplained`` is what rows with a missing NAV or share count leave over.

    The previous row is found before the period filter, so the first row of
    the period still compares with the row before it. The aggregate groups on
    the fund, the key of the flows' window, so it adds no shuffle.
    """
    rows = net_fund_flow(previous_observation(raw_master_join(observations, master)))
    if start is not None and end is not None:
        rows = rows.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    has_prev = F.col("prev_shares").isNotNull() & F.col("prev_nav").isNotNull()
    value = F.col("shares_outstanding") * F.col("nav")
    opening = F.when(has_prev, F.col("prev_shares") * F.col("prev_nav")).otherwise(value)
    market = F.when(has_prev, F.col("shares_outstanding") * (F.col("nav") - F.col("prev_nav")))
    totals = rows.groupBy("ticker").agg(
        F.max("name").alias("name"), F.max("asset_class").alias("asset_class"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by(opening, "date").alias("opening_value"), F.max_by(value, "date").alias("closing_value"),
        F.sum("net_fund_flow").alias("net_flow"),
        F.coalesce(F.sum(market), F.lit(0.0)).alias("market_move"))
    change = F.col("closing_value") - F.col("opening_value")
    return totals.select(
        "ticker", "name", "asset_class", "first_date", "last_date", "rows", "opening_value", "closing_value",
        change.alias("value_change"), "net_flow", "market_move",
        (change - F.col("net_flow") - F.col("market_move")).alias("unexplained"))
