"""Fund and bucket reports over the reporting view (``combined_view``).

Report rows are the view cut to an inclusive date range and, optionally, one
asset class. Scalars that a report needs first, such as the latest date of
the chosen rows or the default range, are scalar subqueries: Spark computes
them once, and the main plan reuses the same shuffle instead of collecting
anything to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import (
    BUCKET_LABELS, bucket_series_no, flow_direction, in_eok, money_text,
)
from ladderflow.operators.common import row_positions
from ladderflow.session import cut

RECENT_DATES = 5
LOOKBACK_DAYS = 20
SORT_KEYS = ("aum_desc", "target_asc", "target_desc")


def _as_date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def _flow_sum(col: str = "net_fund_flow") -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def ordered_history(df: DataFrame, by: str = "date") -> DataFrame:
    """The view in date, ticker order (``by="date"``) or each fund's history in order (``by="fund"``).

    Ordering is applied once, at the output; the global sort range-partitions
    the rows instead of gathering them.
    """
    keys = ["date", "ticker"] if by == "date" else ["ticker", "date"]
    return df.orderBy(*keys)


def report_rows(view: DataFrame, start=None, end=None, asset_class: str | None = None) -> DataFrame:
    """View rows with ``start <= date <= end`` (no date filter unless both are given) and the class."""
    s, e = _as_date(start), _as_date(end)
    rows = view
    if s is not None and e is not None:
        rows = rows.where(F.col("date").between(s, e))
    if asset_class is not None:
        rows = rows.where(F.col("asset_class") == F.lit(asset_class))
    return rows


def asset_class_filter(view: DataFrame, asset_class: str) -> DataFrame:
    """All view rows of one asset class, whole history."""
    return (view.where(F.col("asset_class") == F.lit(asset_class))
            .select("date", "ticker", "asset_class", "duration_bucket", "net_fund_flow"))


def period_total_flow(rows: DataFrame) -> DataFrame:
    """One row: total flow in KRW and eok (0 for no rows)."""
    return rows.agg(_flow_sum().alias("flow_krw")).select("flow_krw", in_eok("flow_krw").alias("flow_eok"))


def latest_date(rows: DataFrame) -> Column:
    """The latest date of the rows, as a scalar subquery."""
    return rows.agg(F.max("date")).scalar()


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """Rows on the latest date of the whole set (funds without a row that day are absent)."""
    return (rows.where(F.col("date") == latest_date(rows))
            .select("date", "ticker", "name", "target_date", "duration", "aum",
                    "shares_outstanding", "net_fund_flow"))


def snapshot_kpis(rows: DataFrame) -> DataFrame:
    """One row: latest date, number of funds on it and their total assets."""
    snap = latest_snapshot(rows)
    return snap.agg(F.max("date").alias("latest_date"),
                    F.count_distinct("ticker").alias("funds"),
                    F.coalesce(F.sum("aum"), F.lit(0)).cast("bigint").alias("total_aum"))


def ticker_period_flow(rows: DataFrame) -> DataFrame:
    """Total flow per fund over the rows."""
    return (rows.groupBy("ticker").agg(_flow_sum().alias("flow_krw"))
            .select("ticker", "flow_krw", in_eok("flow_krw").alias("flow_eok")))


def ticker_summary(rows: DataFrame) -> DataFrame:
    """Funds on the latest date with that day's flow and their period total."""
    snap = latest_snapshot(rows).withColumnRenamed("net_fund_flow", "net_fund_flow_latest")
    totals = ticker_period_flow(rows).select("ticker", F.col("flow_krw").alias("net_fund_flow_total"))
    return snap.join(totals, "ticker").select(
        "date", "ticker", "name", "target_date", "duration", "aum", "shares_outstanding",
        "net_fund_flow_latest", "net_fund_flow_total")


def period_kpis(rows: DataFrame) -> DataFrame:
    """One row: funds seen anywhere in the rows and the latest date."""
    return rows.agg(F.count_distinct("ticker").alias("funds"), F.max("date").alias("latest_date"))


def default_date_range(view: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row: first and last date, and the default range ending at the last date."""
    return (view.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .select("first_date", "last_date",
                    F.greatest("first_date", F.date_sub("last_date", lookback_days)).alias("start_date"),
                    F.col("last_date").alias("end_date")))


def asset_class_values(view: DataFrame) -> DataFrame:
    """Distinct non-null classes in code point order, numbered from 1.

    The numbering window is unpartitioned; its input is the handful of distinct
    classes, not the view.
    """
    classes = view.where(F.col("asset_class").isNotNull()).select("asset_class").distinct()
    return classes.select(F.row_number().over(Window.orderBy("asset_class")).cast("int").alias("pos"),
                          "asset_class")


def ticker_directory(rows: DataFrame) -> DataFrame:
    """Distinct funds with a ``name (ticker)`` label."""
    return (rows.select("ticker", "name").distinct()
            .select("ticker", "name", F.concat(F.col("name"), F.lit(" ("), F.col("ticker"), F.lit(")")).alias("label")))


def _sort_order(sort: str) -> list[Column]:
    if sort == "aum_desc":
        return [F.desc_nulls_last("aum"), F.asc("ticker")]
    if sort == "target_asc":
        return [F.asc_nulls_last("target_date"), F.asc("ticker")]
    if sort == "target_desc":
        return [F.desc_nulls_last("target_date"), F.asc("ticker")]
    raise ValueError(f"unknown sort key {sort!r}; use one of {SORT_KEYS}")


def summary_ranking(rows: DataFrame, sort: str = "aum_desc") -> DataFrame:
    """Fund summary numbered by the chosen order (NULLs last; ties broken by ticker)."""
    ranked = row_positions(ticker_summary(rows), _sort_order(sort), "position")
    return ranked.select("position", "ticker", "aum", "target_date")


def summary_projection(rows: DataFrame) -> DataFrame:
    """The fund table as shown: description, assets, shares and period flow in KRW."""
    return ticker_summary(rows).select("name", "ticker", "target_date", "duration", "aum",
                                       "shares_outstanding", F.col("net_fund_flow_total").alias("period_flow"))


def ticker_series(rows: DataFrame, ticker: str) -> DataFrame:
    """One fund's daily shares, flow in eok and flow direction."""
    return (rows.where(F.col("ticker") == F.lit(ticker))
            .select("date", "shares_outstanding", in_eok("net_fund_flow").alias("flow_eok"),
                    F.when(F.col("net_fund_flow") >= 0, "inflow").otherwise("outflow").alias("direction")))


def bucket_daily_flow(rows: DataFrame) -> DataFrame:
    """Flow per date and duration bucket, in KRW and eok."""
    return (rows.groupBy("date", "duration_bucket").agg(_flow_sum().alias("flow_krw"))
            .select("date", "duration_bucket", "flow_krw", in_eok("flow_krw").alias("flow_eok")))


def class_bucket_daily_flow(rows: DataFrame) -> DataFrame:
    """Flow per date, asset class and bucket, with the number of funds.

    The view holds one row per date and ticker, so rows in a group are distinct funds.
    """
    return (rows.groupBy("date", "asset_class", "duration_bucket")
            .agg(_flow_sum().alias("flow_krw"), F.count(F.lit(1)).alias("funds"))
            .select("date", "asset_class", "duration_bucket", "flow_krw",
                    in_eok("flow_krw").alias("flow_eok"), "funds"))


def market_daily_flow(rows: DataFrame) -> DataFrame:
    """Flow per date across all chosen funds."""
    return (rows.groupBy("date").agg(_flow_sum().alias("flow_krw"))
            .select("date", "flow_krw", in_eok("flow_krw").alias("flow_eok")))


def market_flow_ma3(rows: DataFrame) -> DataFrame:
    """Trailing mean of the market's daily flow in eok over the last 3 dates of the rows.

    The window runs over one row per date, so its single ordered partition is
    bounded by the calendar.
    """
    daily = market_daily_flow(rows)
    w = Window.orderBy("date").rowsBetween(-2, 0)
    return daily.select("date", "flow_eok", F.avg("flow_eok").over(w).alias("ma3_eok"))


def bucket_period_flow(rows: DataFrame) -> DataFrame:
    """Flow per bucket over the rows; a fund counts in the bucket it had each day."""
    return (rows.groupBy("duration_bucket").agg(_flow_sum().alias("flow_krw"))
            .select("duration_bucket", "flow_krw", in_eok("flow_krw").alias("flow_eok")))


def top_bucket(rows: DataFrame) -> DataFrame:
    """One row: the bucket with the largest signed flow (ties: first label), or 'N/A'."""
    per_bucket = bucket_period_flow(rows)
    best = F.min_by(F.struct("duration_bucket", "flow_eok"), F.struct(-F.col("flow_krw"), F.col("duration_bucket")))
    return (per_bucket.agg(best.alias("b"))
            .select(F.coalesce(F.col("b.duration_bucket"), F.lit("N/A")).alias("top_bucket"),
                    F.coalesce(F.col("b.flow_eok"), F.lit(0.0)).alias("flow_eok")))


def bucket_migration(frame: DataFrame) -> DataFrame:
    """Assets moving between duration buckets as funds age across bucket edges, per date.

    ``frame`` is the per-observation flow frame (``flows.flow_frame``). A fund
    whose bucket differs from its previous stored row's bucket moves its assets
    of that day from the old bucket to the new one. The previous bucket comes
    from the same fund-ordered window as the flows, so no extra shuffle is added
    before the per-date aggregate.
    """
    from ladderflow.operators.flows import fund_order
    moved = (frame.withColumn("from_bucket", F.lag("duration_bucket").over(fund_order()))
             .where(F.col("from_bucket") != F.col("duration_bucket")))
    return (moved.groupBy("date", "from_bucket", F.col("duration_bucket").alias("to_bucket"))
            .agg(F.count(F.lit(1)).alias("funds"), F.coalesce(F.sum("aum"), F.lit(0)).cast("bigint").alias("aum"))
            .select("date", "from_bucket", "to_bucket", "funds", "aum", in_eok("aum").alias("aum_eok")))


def bucket_series(rows: DataFrame, labels=BUCKET_LABELS) -> DataFrame:
    """Daily bucket flows numbered by the fixed bucket order (buckets without rows are absent)."""
    return bucket_daily_flow(rows).select(bucket_series_no("duration_bucket", labels).alias("series"),
                                          "duration_bucket", "date", "flow_eok")


def recent_dates(view: DataFrame, n: int = RECENT_DATES) -> DataFrame:
    """The ``n`` latest distinct dates of the view, numbered from the latest."""
    top = view.select("date").distinct().orderBy(F.desc("date")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("date"))).cast("int").alias("recency"), "date")


def recent_rows(view: DataFrame, n: int = RECENT_DATES) -> DataFrame:
    """View rows on the recent dates, whatever the report's filters; with the date's recency."""
    dates = F.broadcast(recent_dates(view, n))
    return view.join(dates, "date").select("date", "ticker", "duration_bucket", "net_fund_flow", "recency")


def recent_bucket_pivot(view: DataFrame, n: int = RECENT_DATES) -> DataFrame:
    """Bucket by recent date matrix of flow in eok, long form, missing cells as 0.

    Sums are pivoted on the date's recency (a fixed set of ``n`` values), then
    unpivoted and matched to the dates that exist, so every bucket with recent
    rows gets every recent date without pairing rows.
    """
    recency = list(range(1, n + 1))
    pivot = (recent_rows(view, n).groupBy("duration_bucket").pivot("recency", recency)
             .agg(_flow_sum()))
    stacked = pivot.select("duration_bucket", F.explode(F.array(*[
        F.struct(F.lit(k).alias("recency"), F.coalesce(F.col(str(k)), F.lit(0.0)).alias("flow_krw"))
        for k in recency])).alias("c")).select("duration_bucket", "c.recency", "c.flow_krw")
    dates = F.broadcast(recent_dates(view, n))
    return (stacked.join(dates, "recency")
            .select("duration_bucket", "date", in_eok("flow_krw").alias("flow_eok")))


def recent_bucket_totals(view: DataFrame, n: int = RECENT_DATES) -> DataFrame:
    """Per bucket, total and mean flow in eok over the recent dates (zero cells count)."""
    return (recent_bucket_pivot(view, n).groupBy("duration_bucket")
            .agg(F.sum("flow_eok").alias("total_eok"), F.count(F.lit(1)).alias("n_dates"))
            .select("duration_bucket", "total_eok", (F.col("total_eok") / F.col("n_dates")).alias("mean_eok")))


def flow_in_eok(flows: DataFrame) -> DataFrame:
    """Every daily flow in eok."""
    return flows.select("date", "ticker", in_eok("net_fund_flow").alias("flow_eok"))


def flow_direction_rows(flows: DataFrame) -> DataFrame:
    """Every daily flow marked inflow (zero included) or outflow."""
    return flows.select("date", "ticker", flow_direction("net_fund_flow").alias("direction"))


def formatted_report(rows: DataFrame) -> DataFrame:
    """Display text of the fund table: duration, assets, shares and period flow."""
    proj = summary_projection(rows)
    duration = F.when(F.col("duration").isNull(), F.lit("-")).otherwise(
        F.concat(F.expr("format_number(duration, '0.00')"), F.lit("년")))
    return proj.select(
        "ticker",
        duration.alias("duration_text"),
        money_text(in_eok("aum"), 0, "억 원", "0").alias("aum_text"),
        money_text("shares_outstanding", 0, "좌", "0").alias("shares_text"),
        money_text(in_eok("period_flow"), 2, "억 원", "0").alias("flow_text"),
    )


def formatted_kpis(rows: DataFrame) -> DataFrame:
    """One row of headline text: total assets and period flow in eok, fund count, latest date."""
    latest = latest_date(rows)
    on_latest = F.col("date") == latest
    kpis = rows.agg(
        F.coalesce(F.sum(F.when(on_latest, F.col("aum"))), F.lit(0)).alias("total_aum"),
        _flow_sum().alias("flow_krw"),
        F.count_distinct(F.when(on_latest, F.col("ticker"))).alias("funds"),
        F.max("date").alias("latest_date"),
    )
    return kpis.select(
        money_text(in_eok("total_aum"), 2, " 억 원", "0 억 원").alias("aum_text"),
        money_text(in_eok("flow_krw"), 2, " 억 원", "0 억 원").alias("flow_text"),
        F.concat(F.col("funds").cast("string"), F.lit(" 개")).alias("funds_text"),
        F.date_format("latest_date", "yyyy-MM-dd").alias("latest_text"),
    )


def _range(view: DataFrame, start, end) -> tuple:
    """The chosen range, or the default one if neither end is given."""
    if start is None and end is None:
        chosen = default_date_range(view)
        return chosen.select("start_date").scalar(), chosen.select("end_date").scalar()
    return start, end


def fund_report(view: DataFrame, start=None, end=None, asset_class: str | None = None,
                sort: str = "aum_desc", ticker: str | None = None) -> dict[str, DataFrame]:
    """The per-fund report: ranked summary, KPI row and, if asked, one fund's series.

    With neither ``start`` nor ``end`` the range is the default one; with only
    one of them, all dates. Only the report's own rows are kept for its parts.
    """
    rows = cut(report_rows(view, *_range(view, start, end), asset_class))
    summary = row_positions(ticker_summary(rows), _sort_order(sort), "rank")
    table = summary.select(
        "rank", "name", "ticker", "target_date", "duration", "aum", "shares_outstanding",
        in_eok("net_fund_flow_latest").alias("flow_latest_eok"),
        in_eok("net_fund_flow_total").alias("flow_total_eok"))
    latest = latest_date(rows)
    on_latest = F.col("date") == latest
    kpis = rows.agg(
        in_eok(_flow_sum()).alias("flow_eok"),
        F.max("date").alias("latest_date"),
        F.count_distinct(F.when(on_latest, F.col("ticker"))).alias("funds"),
        F.coalesce(F.sum(F.when(on_latest, F.col("aum"))), F.lit(0)).cast("bigint").alias("total_aum"))
    out = {"summary": table, "kpis": kpis}
    if ticker is not None:
        out["series"] = ticker_series(rows, ticker)
    return out


def bucket_report(view: DataFrame, start=None, end=None, asset_class: str | None = None,
                  ticker: str | None = None, n_recent: int = RECENT_DATES) -> dict[str, DataFrame]:
    """The bucket report: KPIs, daily bucket flows with the market average, series and matrix.

    The recent-date matrix ignores the range and class filters. Only the rows of
    the report and of these dates are kept for its parts.
    """
    s, e = map(_as_date, _range(view, start, end))
    recent = F.col("date") >= recent_dates(view, n_recent).agg(F.min("date")).scalar()
    ranged = s is not None and e is not None
    kept = cut(view.where(recent | F.col("date").between(s, e)) if ranged else view)
    rows = report_rows(kept, s, e, asset_class)
    kpis = rows.agg(
        in_eok(_flow_sum()).alias("flow_eok"),
        F.count_distinct("ticker").alias("funds"),
        F.max("date").alias("latest_date"))
    daily = bucket_daily_flow(rows).join(
        market_flow_ma3(rows).select("date", F.col("flow_eok").alias("market_flow_eok"),
                                     F.col("ma3_eok").alias("market_ma3_eok")), "date")
    out = {
        "kpis": kpis,
        "top_bucket": top_bucket(rows),
        "daily": daily.select("date", "duration_bucket", "flow_krw", "flow_eok", "market_flow_eok", "market_ma3_eok"),
        "series": bucket_series(rows),
        "matrix": recent_bucket_pivot(kept, n_recent),
        "matrix_totals": recent_bucket_totals(kept, n_recent),
    }
    if ticker is not None:
        out["ticker_series"] = ticker_series(rows, ticker)
    return out
