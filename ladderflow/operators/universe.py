"""Fund discovery from listing runs: de-duplication, maturity funds, classes and selection.

A maturity fund carries ``YY-MM`` (two ASCII digits, a hyphen-minus, two
ASCII digits) in its name; the first such run gives the target date, the
15th of that month in 20YY. Its class comes from ordered keyword rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import asset_class, iso_date
from ladderflow.operators.common import latest_run_per_snapshot
from ladderflow.sources.listing import implied_shares, listing_ingest

MATURITY_PATTERN = r"([0-9]{2})-([0-9]{2})"


def listing_dedupe(items: DataFrame) -> DataFrame:
    """One row per run and ticker: values of the last occurrence, position of the first.

    ``items`` are listing rows with implied shares (``implied_shares(listing_ingest(...))``).
    """
    last = F.max_by(F.struct("name", "nav", "aum", "shares_outstanding"), "pos")
    return (items.groupBy("run_id", "ticker")
            .agg(F.first("as_of").alias("as_of"), F.min("pos").alias("pos"), last.alias("v"))
            .select("run_id", "as_of", "ticker", "pos", "v.name", "v.nav", "v.aum", "v.shares_outstanding"))


def listing_snapshot(payloads: DataFrame) -> DataFrame:
    """Landed listing pages to one row per run and ticker with NAV, assets and implied shares."""
    return listing_dedupe(implied_shares(listing_ingest(payloads)))


def maturity_match(name: str = "name"):
    """The first ``YY-MM`` run in the name, or NULL."""
    n = F.col(name)
    return F.when(n.rlike(MATURITY_PATTERN), F.regexp_extract(n, MATURITY_PATTERN, 0))


def target_text(name: str = "name"):
    """``20YY-MM-15`` from the first ``YY-MM`` run in the name, or NULL."""
    n = F.col(name)
    return F.when(n.rlike(MATURITY_PATTERN), F.concat(
        F.lit("20"), F.regexp_extract(n, MATURITY_PATTERN, 1), F.lit("-"),
        F.regexp_extract(n, MATURITY_PATTERN, 2), F.lit("-15")))


def maturity_filter(listing: DataFrame) -> DataFrame:
    """Listing rows whose name carries a ``YY-MM`` maturity, with the matched text."""
    return (listing.withColumn("matched", maturity_match())
            .where(F.col("matched").isNotNull()))


def target_date_extract(names: DataFrame) -> DataFrame:
    """Per name, the target text and date (NULL when not a real date, such as month 30)."""
    return names.select("name", target_text().alias("target_text"), iso_date(target_text()).alias("target_date"))


def discover_universe(listing: DataFrame, keep_live: bool = False) -> DataFrame:
    """Maturity funds of each run with a real target date, class, assets and list position.

    With ``keep_live`` the listing's NAV and implied share count are kept too.
    """
    live = ["nav", "shares_outstanding"] if keep_live else []
    return (maturity_filter(listing)
            .withColumn("target_date", iso_date(target_text()))
            .where(F.col("target_date").isNotNull())
            .select("run_id", "as_of", "ticker", "name", "target_date",
                    asset_class("name").alias("asset_class"), "aum", "pos", *live))


def snapshot_universe(listing_payloads: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Discovered funds of each snapshot's chosen run (the one that landed last per ``as_of``)."""
    listing = listing if listing is not None else listing_snapshot(listing_payloads)
    runs = latest_run_per_snapshot(listing_payloads)
    return discover_universe(listing).join(runs, ["as_of", "run_id"], "left_semi")


def top_funds_by_aum(universe: DataFrame, n: int | None = 10) -> DataFrame:
    """Per ``as_of``, funds ranked by assets (descending, ties by list position); the first ``n``.

    ``universe`` holds one run per ``as_of`` (see ``snapshot_universe``). The
    per-date limit is applied inside each task before the shuffle. With ``n``
    None every fund is kept and no rank is computed (``rank`` is NULL), so no
    date's whole listing has to be ordered in one task.
    """
    if n is None:
        return universe.withColumn("rank", F.lit(None).cast("int"))
    w = Window.partitionBy("as_of").orderBy(F.desc("aum"), F.asc("pos"))
    return universe.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def universe_history(universe: DataFrame) -> DataFrame:
    """Per ticker, first and last snapshot in the universe, snapshot count and latest description.

    ``universe`` holds one run per ``as_of``, so rows per ticker count snapshots.
    """
    latest = F.max_by(F.struct("name", "target_date", "asset_class"), "as_of")
    return (universe.groupBy("ticker")
            .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
                 F.count(F.lit(1)).alias("snapshots"), latest.alias("v"))
            .select("ticker", "first_as_of", "last_as_of", "snapshots",
                    "v.name", "v.target_date", "v.asset_class"))


def selection_turnover(selected: DataFrame) -> DataFrame:
    """Funds entering or leaving the selection from one snapshot date to the next.

    ``selected`` holds the ranked selection of each snapshot date
    (``top_funds_by_aum``). Each date is compared with the previous snapshot
    date that has a selection; on the first date every fund enters. The
    date-to-previous-date map has one row per snapshot date, so its ordered
    window is bounded by the calendar.
    """
    dates = selected.select("as_of").distinct()
    prev = dates.select("as_of", F.lag("as_of").over(Window.orderBy("as_of")).alias("prev_as_of"))
    now = selected.select("as_of", "ticker", "name", "aum", "rank")
    entered = (now.join(prev, "as_of")
               .join(now.select(F.col("as_of").alias("prev_as_of"), "ticker"), ["prev_as_of", "ticker"], "left_anti")
               .select("as_of", "prev_as_of", "ticker", F.lit("entered").alias("change"), "name", "aum", "rank"))
    left = (now.withColumnRenamed("as_of", "prev_as_of")
            .join(prev.where(F.col("prev_as_of").isNotNull()), "prev_as_of")
            .join(now.select("as_of", "ticker"), ["as_of", "ticker"], "left_anti")
            .select("as_of", "prev_as_of", "ticker", F.lit("left").alias("change"), "name", "aum", "rank"))
    return entered.unionByName(left)
