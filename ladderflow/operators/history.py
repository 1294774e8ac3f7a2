"""Observation history from listing runs and price histories.

For each run, every fund's bars get the live values the same run saw in the
listing: past NAVs are the live NAV scaled by close / anchor close, and the
live share count and assets are stamped on every bar. A fund whose history
lacks a bar on the snapshot date gets one extra row from the live values.
Per run, date and fund the first row in payload order is kept.

Replaying many snapshots, a date reported by several of them takes the
values of the latest snapshot (``restate``, as the collector overwrites) or
of the earliest one (``preserve``, so live share counts are not back-stamped
onto earlier days).

All per-run work is keyed by (``run_id``, ``ticker``): the price histories are
shuffled once on that key and the anchor window, the join with the listing
and the de-duplication reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.operators.common import latest_run_per_snapshot
from ladderflow.operators.universe import discover_universe, listing_snapshot, top_funds_by_aum
from ladderflow.session import cut
from ladderflow.sources.chart import chart_ingest
from ladderflow.sources.tables import raw_scan

OBSERVATION_COLUMNS = ["date", "ticker", "shares_outstanding", "nav", "aum"]
# Price histories whose bars one task sorts and groups.
HISTORIES = 2000
# Wanted runs or (run, fund) pairs up to which they are sent to every task (about 100 bytes each).
MOST_WANTED = 500_000


def _run_fund():
    return Window.partitionBy("run_id", "ticker")


def chart_snapshot_join(bars: DataFrame, listing: DataFrame) -> DataFrame:
    """Bars with the live NAV, implied shares and assets of the same run's listing row.

    Both sides meet on (run, fund), the key that the windows over a history
    need; adaptive execution ships the listing whole when it is small.
    """
    live = listing.select("run_id", "ticker", F.col("nav").alias("live_nav"),
                          F.col("shares_outstanding").alias("live_shares"), F.col("aum").alias("live_aum"))
    # Dealt out here, the listing fits the bars as they are partitioned; otherwise adaptive execution may move the bars twice.
    return bars.join(live.repartition("run_id", "ticker"), ["run_id", "ticker"])


def _anchor(last_close):
    return F.when(last_close > 0, last_close)


def latest_close_anchor(joined: DataFrame) -> DataFrame:
    """Per fetched history, the close of its last bar and the anchor (live NAV if not positive)."""
    return (joined.groupBy("run_id", "ticker")
            .agg(F.max_by("close", "pos").alias("last_close"), F.first("live_nav").alias("live_nav"))
            .select("run_id", "ticker", "last_close",
                    F.coalesce(_anchor(F.col("last_close")), F.col("live_nav")).alias("anchor")))


def rebased_nav(close="close", anchor="anchor", live_nav="live_nav"):
    """``close / anchor * live_nav`` in that order; NULL when the anchor is 0."""
    return F.try_divide(F.col(close), F.col(anchor)) * F.col(live_nav)


def with_anchor(joined: DataFrame) -> DataFrame:
    """Adds ``anchor`` (per run and fund) and the rebased ``nav`` to every joined bar."""
    last_close = F.max_by("close", "pos").over(_run_fund())
    return (joined.withColumn("anchor", F.coalesce(_anchor(last_close), F.col("live_nav")))
                  .withColumn("nav", rebased_nav()))


def snapshot_stamp(joined: DataFrame) -> DataFrame:
    """Candidate observations of each run: one per bar plus a today row where needed.

    ``joined`` are bars with live values (``chart_snapshot_join``) restricted to
    the funds wanted; it must carry ``as_of``. A fund whose bars include none
    on ``as_of`` gets an extra row dated ``as_of`` with the live NAV, placed
    after its last bar. Nothing is de-duplicated here.
    """
    x = (with_anchor(joined)
         .withColumn("max_pos", F.max("pos").over(_run_fund()))
         .withColumn("has_today", F.max((F.col("date") == F.col("as_of")).cast("int")).over(_run_fund())))
    bar = F.struct(F.col("pos"), F.col("date"), F.col("nav"), F.lit("bar").alias("origin"))
    today = F.struct((F.col("max_pos") + 1).alias("pos"), F.col("as_of").alias("date"),
                     F.col("live_nav").alias("nav"), F.lit("today").alias("origin"))
    rows = F.when((F.col("pos") == F.col("max_pos")) & (F.col("has_today") == 0), F.array(bar, today)) \
            .otherwise(F.array(bar))
    return (x.select("run_id", "as_of", "ticker", "live_shares", "live_aum", F.explode(rows).alias("r"))
             .select("run_id", "as_of", "ticker", "r.pos", "r.date",
                     F.col("live_shares").alias("shares_outstanding"), "r.nav",
                     F.col("live_aum").alias("aum"), "r.origin"))


def missing_today_rows(stamped: DataFrame) -> DataFrame:
    """The added rows of ``snapshot_stamp``: funds with bars but none on the snapshot date."""
    return (stamped.where(F.col("origin") == "today")
            .select("run_id", "ticker", "date", "shares_outstanding", "nav", "aum"))


def observation_dedupe(stamped: DataFrame) -> DataFrame:
    """One candidate observation per run, date and fund: the first in payload order."""
    first = [F.min_by(c, "pos").alias(c) for c in ("shares_outstanding", "nav", "aum")]
    return (stamped.groupBy("run_id", "ticker", "date")
            .agg(F.min("as_of").alias("as_of"), *first)
            .select("run_id", "as_of", "date", "ticker", "shares_outstanding", "nav", "aum"))


def wanted_histories(chart_payloads: DataFrame, wanted: DataFrame) -> DataFrame:
    """Landed histories of the ``wanted`` runs or, if it has a ``ticker``, (run, fund) pairs."""
    cols = ["run_id", "ticker"] if "ticker" in wanted.columns else ["run_id"]
    keys = cut(wanted.select(*cols).distinct())
    # Payloads stay where they are read unless the keys are too many to send to every task.
    return chart_payloads.join(F.broadcast(keys) if keys.count() <= MOST_WANTED else keys, cols, "left_semi")


def run_bars(chart_payloads: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Accepted bars of the landed histories, optionally only of ``wanted`` runs or (run, fund) pairs.

    ``wanted`` holds ``run_id`` and, optionally, ``ticker``. Restricting happens
    before the histories are parsed; histories of monitor runs, which land no
    listing, drop here. The bars of many histories are partitioned by (run, fund)
    into as many parts as their number asks for.
    """
    if wanted is not None:
        chart_payloads = wanted_histories(chart_payloads, wanted)
    bars, parts = chart_ingest(chart_payloads), 1 + chart_payloads.count() // HISTORIES
    # Adaptive execution merges small compressed partitions, whose bars take many times that space; few it may merge.
    few = parts <= chart_payloads.sparkSession.sparkContext.defaultParallelism
    return bars if few else bars.repartition(parts, "run_id", "ticker")


def snapshot_selection(listing_payloads: DataFrame, top_n: int | None = 10,
                       as_of=None) -> DataFrame:
    """The selected funds of each snapshot's chosen run, with their live listing values.

    Per ``as_of`` the chosen run is the one that landed last; its discovered
    funds are ranked by assets and the ``top_n`` largest kept (all when None).
    Rows carry ``run_id, as_of, ticker, name, target_date, asset_class, aum,
    pos, nav, shares_outstanding, rank``.
    """
    if as_of is not None:
        listing_payloads = listing_payloads.where(F.col("as_of") == F.lit(as_of).cast("date"))
    # One chosen run per snapshot date: at most one row per calendar day of
    # landings, so it is broadcast as it is. Pages of other runs are never parsed.
    runs = F.broadcast(latest_run_per_snapshot(listing_payloads))
    chosen = listing_payloads.join(runs, ["as_of", "run_id"], "left_semi")
    return top_funds_by_aum(discover_universe(listing_snapshot(chosen), keep_live=True), top_n)


def collected_rows(listing_payloads: DataFrame, chart_payloads: DataFrame, top_n: int | None = 10,
                   as_of=None, selected: DataFrame | None = None) -> DataFrame:
    """Observations each snapshot's collector run builds: ``as_of`` plus observation columns.

    ``selected`` may pass a ``snapshot_selection`` result computed once for
    several uses; otherwise it is computed and cut into the shared checkpoint
    folder, since both the history filter and the live values read it.
    """
    if selected is None:
        selected = cut(snapshot_selection(listing_payloads, top_n, as_of))
    if as_of is not None:
        chart_payloads = chart_payloads.where(F.col("as_of") == F.lit(as_of).cast("date"))
    stamped = snapshot_stamp(chart_snapshot_join(run_bars(chart_payloads, selected), selected))
    return observation_dedupe(stamped)


def collect_snapshot(listing_payloads: DataFrame, chart_payloads: DataFrame, as_of,
                     top_n: int | None = 10) -> DataFrame:
    """Observations the collector builds for one snapshot date."""
    return collected_rows(listing_payloads, chart_payloads, top_n, as_of).select(*OBSERVATION_COLUMNS)


def replay_history(collected: DataFrame, mode: str = "restate") -> DataFrame:
    """One observation per date and fund across snapshots.

    ``restate``: the latest snapshot reporting a date wins; ``preserve``: the
    earliest. The result does not depend on landing order.
    """
    if mode not in ("restate", "preserve"):
        raise ValueError(f"unknown history mode: {mode}")
    pick = F.max_by if mode == "restate" else F.min_by
    return (collected.groupBy("date", "ticker")
            .agg(*[pick(c, "as_of").alias(c) for c in ("shares_outstanding", "nav", "aum")]))


def selected_master(selected: DataFrame) -> DataFrame:
    """Master rows for every selected fund: description from its latest selecting snapshot, active."""
    latest = F.max_by(F.struct("name", "target_date", "asset_class"), "as_of")
    return (selected.groupBy("ticker").agg(latest.alias("v"))
            .select("ticker", "v.name", F.date_format("v.target_date", "yyyy-MM-dd").alias("target_date"),
                    "v.asset_class", F.lit(1).cast("bigint").alias("is_active")))


def restate_drift(collected: DataFrame) -> DataFrame:
    """Per date and fund, how the latest snapshot's values differ from the first report.

    ``collected`` are the snapshots' rows (``collected_rows``). The collector
    back-stamps live share counts on earlier dates; this measures by how much,
    using one hash aggregate over (date, ticker).
    """
    first = {c: F.min_by(c, "as_of") for c in ("shares_outstanding", "nav")}
    last = {c: F.max_by(c, "as_of") for c in ("shares_outstanding", "nav")}
    return (collected.groupBy("date", "ticker")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.min("as_of").alias("first_as_of"),
                 F.max("as_of").alias("last_as_of"),
                 first["shares_outstanding"].alias("first_shares"), last["shares_outstanding"].alias("last_shares"),
                 first["nav"].alias("first_nav"), last["nav"].alias("last_nav"))
            .select("date", "ticker", "snapshots", "first_as_of", "last_as_of", "first_shares", "last_shares",
                    (F.col("last_shares") - F.col("first_shares")).alias("shares_drift"),
                    "first_nav", "last_nav", (F.col("last_nav") - F.col("first_nav")).alias("nav_drift")))


def repaired_history(raw: DataFrame, listing_payloads: DataFrame) -> DataFrame:
    """Stored observations with the shares, NAV and assets that the listing of their own day reported.

    ``status`` is 'agrees' or 'corrected', or 'unchecked' where that day's
    listing has no positive NAV and assets for the fund.
    """
    chosen = listing_payloads.join(latest_run_per_snapshot(listing_payloads), ["as_of", "run_id"], "left_semi")
    values = ("shares_outstanding", "nav", "aum")
    seen = (listing_snapshot(chosen).where("nav > 0 AND aum > 0")
            .select(F.col("as_of").alias("date"), "ticker", F.struct(*values).alias("seen")))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"seen.{c}"))
    status = F.when(F.col("seen").isNull(), "unchecked").when(same, "agrees").otherwise("corrected")
    return (raw_scan(raw).join(seen, ["date", "ticker"], "left")
            .select("date", "ticker", *[F.when(F.col("seen").isNull(), F.col(c)).otherwise(F.col(f"seen.{c}")).alias(c) for c in values],
                    status.alias("status")))
