"""Data-quality checks over stored tables and landed payloads.

Each check is an aggregate with map-side partial aggregation: hot funds and
repeated fetches are combined before anything is shuffled, and payload texts
are parsed where they are read, so only small key columns cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.columns import iso_date, landing_order
from ladderflow.sources.chart import bar_count, chart_rejects, well_formed
from ladderflow.sources.listing import item_list, listing_rejects
from ladderflow.sources.tables import raw_scan

AUDIT_RULES = ("master_duplicate_ticker", "master_null_name", "master_null_target_date",
               "master_null_asset_class", "master_bad_target_date", "raw_duplicate_key",
               "raw_null_key", "raw_bad_date", "raw_orphan_ticker")


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    """One (rule, violations) row per column of a one-row frame of counts."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
        for r in rules])).alias("r")).select("r.rule", "r.violations")


def constraint_audit(master: DataFrame, raw: DataFrame) -> DataFrame:
    """Violations of the stored tables' keys, required columns and ticker references, per rule."""
    # Each table is read once: violations are counted per key, then per ticker, where the two tables meet.
    bad_target = F.col("target_date").isNotNull() & iso_date("target_date").isNull()
    masters = master.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("funds"), (F.count(F.lit(1)) > 1).cast("long").alias("master_duplicate_ticker"),
        *[F.count_if(F.col(c).isNull()).alias(f"master_null_{c}") for c in ("name", "target_date", "asset_class")],
        F.count_if(bad_target).alias("master_bad_target_date"))
    bad_date, null_key = F.col("date").isNotNull() & iso_date("date").isNull(), F.col("date").isNull() | F.col("ticker").isNull()
    keys = raw.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("rows"))
    rows = keys.groupBy("ticker").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 1).alias("raw_duplicate_key"),
        F.sum(F.when(null_key, F.col("rows"))).alias("raw_null_key"), F.sum(F.when(bad_date, F.col("rows"))).alias("raw_bad_date"))
    orphan = F.col("ticker").isNotNull() & (F.sum("rows") > 0) & F.sum("funds").isNull()
    counted = [rule for rule in AUDIT_RULES if rule != "raw_orphan_ticker"]
    tickers = (masters.unionByName(rows, allowMissingColumns=True).groupBy("ticker")
               .agg(*[F.sum(rule).alias(rule) for rule in counted], orphan.cast("long").alias("raw_orphan_ticker")))
    return _rule_rows(tickers.agg(*[F.sum(rule).alias(rule) for rule in AUDIT_RULES]), list(AUDIT_RULES))


def orphan_observations(master: DataFrame, raw: DataFrame) -> DataFrame:
    """Funds with stored observations but no master row: row count and span of real dates."""
    d = iso_date("date")
    per_fund = raw.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"),
                                         F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    return per_fund.join(master.select("ticker"), "ticker", "left_anti")


def matured_active_funds(joined: DataFrame) -> DataFrame:
    """Active funds whose target date has passed by their latest observation.

    ``joined`` is ``raw_master_join`` output (active funds with a real target date).
    """
    per_fund = joined.groupBy("ticker").agg(
        F.first("target_date").alias("target_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date") > F.col("target_date")).alias("rows_after"))
    return (per_fund.where(F.col("last_date") > F.col("target_date"))
            .select("ticker", "target_date", "last_date",
                    F.datediff("last_date", "target_date").alias("days_past"), "rows_after"))


def weekend_observations(raw: DataFrame) -> DataFrame:
    """Stored observations dated on a Saturday or Sunday."""
    rows = raw_scan(raw)
    dow = F.dayofweek("date")
    return (rows.where(dow.isin(1, 7))
            .select("date", "ticker", F.when(dow == 7, "Sat").otherwise("Sun").alias("weekday"),
                    "shares_outstanding", "nav", "aum"))


def payload_rejects(listing_payloads: DataFrame, chart_payloads: DataFrame) -> DataFrame:
    """Every rejected page, item, history and bar record, with the reason."""
    return listing_rejects(listing_payloads).unionByName(chart_rejects(chart_payloads))


def _landing_counts(landed: DataFrame, source: str, key: str, bad) -> DataFrame:
    per_copy = landed.select("as_of", "run_id", key, "landed_at", bad.cast("int").alias("bad"))
    distinct_rows = (per_copy.groupBy("as_of", "run_id", key)
                     .agg(F.count(F.lit(1)).alias("copies"), F.first("landed_at").alias("landed_at"),
                          F.max("bad").alias("bad")))
    late = (F.to_date("landed_at") > F.col("as_of")).cast("int")
    return (distinct_rows.groupBy("as_of")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(late).alias("late"), F.count_distinct("run_id").alias("runs"),
                 F.sum("bad").alias("unparseable"))
            .select(F.lit(source).alias("source"), "as_of", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
                    F.col("late").cast("bigint").alias("late"), F.col("runs").cast("bigint").alias("runs"),
                    F.col("unparseable").cast("bigint").alias("unparseable")))


def landing_audit(listing_payloads: DataFrame, chart_payloads: DataFrame) -> DataFrame:
    """Per source and snapshot date: landed rows, byte-for-byte repeats, late landings, runs, unparseable."""
    return (_landing_counts(listing_payloads, "listing", "page", item_list().isNull())
            .unionByName(_landing_counts(chart_payloads, "chart", "ticker", ~well_formed())))


def chart_latest_fetch(chart_payloads: DataFrame) -> DataFrame:
    """Per snapshot date and fund: the last landed history, how often it was fetched, and its bars.

    The pick and the fetch count run on key columns only, so a fund fetched all
    day long never moves its payloads into one task; only the chosen landings'
    payloads are then read again and parsed.
    """
    keys = chart_payloads.select("as_of", "ticker", "run_id", "landed_at")
    order = landing_order("landed_at", "run_id")
    pick = (keys.groupBy("as_of", "ticker")
            .agg(F.max_by("run_id", order).alias("run_id"), F.max_by("landed_at", order).alias("landed_at"),
                 F.count_distinct("run_id").alias("fetches")))
    chosen = pick.select("run_id", "ticker")
    bars = (chart_payloads.join(chosen, ["run_id", "ticker"], "left_semi")
            .select("run_id", "ticker", bar_count().alias("bars"))
            .groupBy("run_id", "ticker").agg(F.max("bars").cast("bigint").alias("bars")))
    return (pick.join(bars, ["run_id", "ticker"], "left")
            .select("as_of", "ticker", "run_id", "landed_at", "fetches",
                    F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars")))
