"""Market prices of funds from landed histories: what is missing, and how prices compare with net asset values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.operators.history import snapshot_selection
from ladderflow.operators.trading_days import listed_days
from ladderflow.operators.universe import snapshot_universe, universe_history
from ladderflow.sources.chart import price_history


def refetch_plan(listing_payloads: DataFrame, chart_payloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """Funds that lack prices on trading days since they were first listed, and the bars to request to reach them.

    A fund's days run from its first to its last snapshot. The source gives the
    latest bars only, so ``count`` holds all days from the first missing one on;
    ``requests`` is how often the fund was fetched so far.
    """
    funds = universe_history(snapshot_universe(listing_payloads))
    days = (funds.select("ticker", F.explode(F.sequence("first_as_of", "last_as_of")).alias("date"))
            .join(listed_days(calendar).where("open").select("date"), "date"))
    known = price_history(chart_payloads).select("ticker", "date", F.lit(True).alias("known"))
    missing = F.when(F.col("known").isNull(), F.col("date"))
    since = F.min(missing).over(Window.partitionBy("ticker"))
    gaps = (days.join(known, ["ticker", "date"], "left").withColumn("missing", missing).withColumn("since", since)
            .where(F.col("date") >= F.col("since")).groupBy("ticker")
            .agg(F.min("missing").alias("first_missing"), F.max("missing").alias("last_missing"),
                 F.count("missing").alias("missing_days"), F.count("date").alias("count")))
    fetched = chart_payloads.groupBy("ticker").agg(F.count_distinct("run_id").alias("requests"))
    return gaps.join(fetched, "ticker", "left").withColumn("requests", F.coalesce("requests", F.lit(0)))


def price_premium(listing_payloads: DataFrame, chart_payloads: DataFrame) -> DataFrame:
    """Per snapshot date and maturity fund, how far its closing price stood from the NAV reported that day.

    ``premium`` is a share of the NAV, negative for a discount; ``traded`` is the
    value traded. Days without a price or a positive NAV have no row.
    """
    reported = snapshot_selection(listing_payloads, None).where("nav > 0").select(F.col("as_of").alias("date"), "ticker", "nav")
    return (reported.join(price_history(chart_payloads), ["date", "ticker"])
            .select("date", "ticker", "nav", "close", (F.col("close") / F.col("nav") - 1).alias("premium"),
                    (F.col("close") * F.col("volume")).alias("traded")))
