"""Stored observations on the exchange's calendar: an audit, and flows over trading days only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import duration_bucket, residual_duration
from ladderflow.operators.flows import fund_order, net_fund_flow, previous_observation, raw_master_join
from ladderflow.sources.tables import raw_scan


def listed_days(calendar: DataFrame) -> DataFrame:
    """(date, open) of the calendar's days, repeated rows once."""
    return calendar.groupBy("date").agg((F.max("is_open") == 1).alias("open"))


def calendar_audit(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Observations on closed days, and trading days that a fund's history lacks.

    ``issue`` is 'weekend', 'holiday' or 'missing'. A fund's history runs from
    its first to its last observation; days outside the calendar are not judged.
    """
    rows, days = raw_scan(raw), listed_days(calendar)
    weekend = F.weekday("date") >= 5
    closed = rows.join(days.where("NOT open"), "date").select(
        "date", "ticker", F.when(weekend, "weekend").otherwise("holiday").alias("issue"), "shares_outstanding", "nav", "aum")
    # The days between two neighbouring observations of a fund are those it lacks.
    following = F.lead("date").over(fund_order())
    gaps = (rows.select("ticker", "date", following.alias("following"))
            .where(F.datediff("following", "date") > 1)
            .select("ticker", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("following", 1))).alias("date")))
    missing = gaps.join(days.where("open"), "date").select("date", "ticker", F.lit("missing").alias("issue"))
    return closed.unionByName(missing, allowMissingColumns=True)


def trading_day_flows(observations: DataFrame, master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flows per fund and trading day, from the fund's first to its last observation on one.

    Observations on closed days are dropped. A trading day without one takes
    the fund's latest known values, so every day's total covers the same funds.
    """
    open_days = listed_days(calendar).where("open").select("date")
    so_far = fund_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("shares_outstanding", "nav", "aum")]
    kept = (raw_master_join(observations, master).join(open_days, "date")
            .select("ticker", "target_date", F.col("date").alias("seen"), *known, F.lead("date").over(fund_order()).alias("following")))
    # Each observation holds until the day before the next one.
    until = F.coalesce(F.date_sub("following", 1), F.col("seen"))
    daily = (kept.withColumn("date", F.explode(F.sequence("seen", until))).join(open_days, "date")
             .withColumn("observed", F.col("date") == F.col("seen")))
    return (net_fund_flow(previous_observation(daily))
            .select("date", "ticker", "observed",
                    duration_bucket(residual_duration("date", "target_date")).alias("duration_bucket"),
                    "shares_outstanding", "nav", "aum", "net_shares_change", "net_fund_flow"))
