"""Bond-market reports: repayments falling due, and fund flows as a signal for returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.plans.reports import latest_date

MAX_LAG = 5


def maturity_ladder(view: DataFrame, day=None, asset_class: str | None = None) -> DataFrame:
    """Fund money falling due per target date after ``day`` (default: the view's latest date).

    Each fund counts with its latest row up to that day. The running total is
    over one row per target date.
    """
    day = latest_date(view) if day is None else F.lit(day).cast("date")
    rows = view if asset_class is None else view.where(F.col("asset_class") == asset_class)
    held = (rows.where(F.col("date") <= day).groupBy("ticker")
            .agg(F.max_by("target_date", "date").alias("target_date"), F.max_by("aum", "date").alias("aum"))
            .where(F.col("target_date") > day))
    due = held.groupBy("target_date").agg(F.count("ticker").alias("funds"), F.coalesce(F.sum("aum"), F.lit(0)).alias("aum"))
    return due.select("target_date", "funds", "aum", F.sum("aum").over(Window.orderBy("target_date")).alias("cumulative_aum"),
                      F.try_divide("aum", F.sum("aum").over(Window.partitionBy())).alias("share"))


def flow_signal(frame: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Per duration bucket, how flows relate to NAV returns on the same and following dates.

    ``frame`` is ``flow_frame`` output. Flow rate and return of a bucket and
    date are relative to its funds' previous value. The windows run over one
    row per bucket and date.
    """
    positive = (F.col("nav") > 0) & (F.col("prev_nav") > 0) & (F.col("prev_shares") > 0)
    base = F.sum(F.col("prev_shares") * F.col("prev_nav"))
    days = (frame.where(positive & F.col("net_fund_flow").isNotNull()).groupBy("duration_bucket", "date")
            .agg((F.sum("net_fund_flow") / base).alias("flow_rate"),
                 (F.sum(F.col("prev_shares") * F.col("nav")) / base - 1).alias("nav_return")))
    in_order = Window.partitionBy("duration_bucket").orderBy("date")
    later = F.array(*[F.struct(F.lit(lag).alias("lag"), F.lead("nav_return", lag).over(in_order).alias("nav_return"))
                      for lag in range(max_lag + 1)])
    pairs = (days.select("duration_bucket", "flow_rate", later.alias("later"))
             .select("duration_bucket", "flow_rate", F.explode("later").alias("l"))
             .select("duration_bucket", "flow_rate", "l.*").where("nav_return IS NOT NULL"))
    varied = (F.min("flow_rate") < F.max("flow_rate")) & (F.min("nav_return") < F.max("nav_return"))
    return pairs.groupBy("duration_bucket", "lag").agg(
        F.count("nav_return").alias("pairs"), F.when(varied, F.corr("flow_rate", "nav_return")).alias("correlation"),
        F.avg(F.when(F.col("flow_rate") > 0, F.col("nav_return"))).alias("after_inflow"),
        F.avg(F.when(F.col("flow_rate") < 0, F.col("nav_return"))).alias("after_outflow"))


def flow_alerts(view: DataFrame, rows: int = 20, min_flow: float = 100_000_000.0) -> DataFrame:
    """Flows larger than all of the fund's last ``rows`` ones in the same direction.

    Market values come in whole eok, so flows up to ``min_flow`` may be rounding
    and raise no alert. ``last_as_large`` is the last earlier date with a flow at
    least as large. Later observations never change earlier alerts.
    """
    flows = view.where("net_fund_flow IS NOT NULL").select("date", "ticker", "name", "net_fund_flow")
    in_order = Window.partitionBy("ticker").orderBy("date")
    last, flow = in_order.rowsBetween(-rows, -1), F.col("net_fund_flow")
    alerts = (flows.withColumns({"earlier": F.count("date").over(last), "most": F.max(flow).over(last), "least": F.min(flow).over(last)})
              .where((F.col("earlier") == rows) & (F.abs(flow) > min_flow)
                     & (((flow > 0) & (flow > F.col("most"))) | ((flow < 0) & (flow < F.col("least"))))))
    # A fund has one row a day at most, so its alerts meet no more rows than the calendar has days.
    before = flows.select("ticker", F.col("date").alias("seen"), flow.alias("seen_flow"))
    as_large = F.when(flow > 0, F.col("seen_flow") >= flow).otherwise(F.col("seen_flow") <= flow)
    found = (alerts.select("ticker", "date", "net_fund_flow").join(before, "ticker").where((F.col("seen") < F.col("date")) & as_large)
             .groupBy("ticker", "date").agg(F.max("seen").alias("last_as_large")))
    return (alerts.join(found, ["ticker", "date"], "left")
            .select("date", "ticker", "name", F.when(flow > 0, "inflow").otherwise("outflow").alias("direction"), "net_fund_flow", "last_as_large"))


def maturity_rollover(view: DataFrame, days: int = 20) -> DataFrame:
    """Flows into the remaining funds in the ``days`` days up to each target date and in those after it, per bucket.

    ``funds`` and ``repaid`` are the maturing funds and their last assets. Target
    dates whose two windows the view does not cover are left out.
    """
    target, date = F.col("target_date"), F.col("date")
    covered = (F.date_sub("due", days - 1) >= view.agg(F.min("date")).scalar()) & (F.date_add("due", days) <= view.agg(F.max("date")).scalar())
    due = (view.where(date <= target).groupBy("ticker").agg(F.max("target_date").alias("due"), F.max_by("aum", "date").alias("aum"))
           .groupBy("due").agg(F.count("ticker").alias("funds"), F.coalesce(F.sum("aum"), F.lit(0)).alias("repaid")).where(covered))
    # A day lies in the windows of the target dates around it; only daily sums are compared with them.
    daily = (view.groupBy("date", "target_date", "duration_bucket").agg(F.coalesce(F.sum("net_fund_flow"), F.lit(0.0)).alias("flow"))
             .withColumn("due", F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days - 1)))).where(target > F.col("due")))
    flow = lambda side: F.sum(F.when(side, F.col("flow")).otherwise(0.0))
    return (daily.join(due, "due").groupBy(F.col("due").alias("target_date"), "duration_bucket")
            .agg(F.first("funds").alias("funds"), F.first("repaid").alias("repaid"),
                 flow(date <= F.col("due")).alias("flow_before"), flow(date > F.col("due")).alias("flow_after")))
