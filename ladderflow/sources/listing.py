"""Landed listing pages: the market-wide ETF listing as JSON text.

One landed page holds ``{"result": {"etfItemList": [item, ...]}}``. A run's
pages, in page order, form the listing in order; ``pos`` numbers the items of
a run across its parseable pages. Copies of a page (same ``run_id`` and
``page``) count once. Pages that are not JSON or carry no item list, and
items without a code or with a NAV or market value that is no number or gives
assets or shares beyond a bigint, are set aside
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow.functions.columns import is_number_text
from ladderflow.session import split_rejects

# Every leaf is read as text so that numbers, numeric strings and bad values
# can be told apart after parsing.
_ENVELOPE = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("etfItemList", T.ArrayType(T.StringType())),
    ])),
])
_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in ("itemcode", "itemname", "nav", "marketSum")])


# Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def item_list(payload: str = "payload") -> Column:
    """The items of a landed page as texts; NULL if it is not JSON or has no item list."""
    # In brackets, text after the page's JSON makes the whole invalid or a longer list.
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(_ENVELOPE), _STRICT)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))).getField("result").getField("etfItemList")


def listing_pages(payloads: DataFrame) -> DataFrame:
    """Every landed page with its item list (NULL when unparseable); copies are not removed here."""
    return payloads.select("run_id", "as_of", "page", "landed_at", item_list().alias("items"))


# KRW in an eok, and the bound of a bigint.
EOK, MOST = 100_000_000.0, 2.0 ** 63

# Pages per block of the two-level running count of items.
PAGE_BLOCK = 4096


def _item_offsets(pages: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Number of items on the run's earlier parseable pages, per page.

    A running sum in two levels on (run, page, count) rows: within blocks of
    ``block`` consecutive page numbers, and over the per-block totals of a run.
    No task holds more than one block of pages or one run's block totals, and
    payloads never move.
    """
    counts = (pages.select("run_id", "page", F.coalesce(F.size("items"), F.lit(0)).alias("n")).distinct()
              .withColumn("block", F.floor(F.col("page") / block)))
    before = Window.unboundedPreceding
    in_block = Window.partitionBy("run_id", "block").orderBy("page").rowsBetween(before, -1)
    totals = counts.groupBy("run_id", "block").agg(F.sum("n").alias("block_n"))
    block_offset = totals.select(
        "run_id", "block",
        F.coalesce(F.sum("block_n").over(Window.partitionBy("run_id").orderBy("block").rowsBetween(before, -1)),
                   F.lit(0)).alias("block_offset"))
    return (counts.withColumn("in_block", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
            .join(block_offset, ["run_id", "block"])
            .select("run_id", "page", (F.col("block_offset") + F.col("in_block")).cast("int").alias("offset")))


def _countable(nav: str, market_sum: str) -> Column:
    """Whether assets and implied shares are whole numbers that a bigint holds."""
    nav, assets = (F.coalesce(F.trim(c).try_cast("double"), F.lit(0.0)) for c in (nav, market_sum))
    assets = F.abs(assets) * EOK
    return (assets < MOST) & ((nav <= 0) | (assets < MOST * nav))


def listing_items(payloads: DataFrame) -> DataFrame:
    """Every item of every page, with its run position and reject reason (NULL if kept).

    An unparseable page has one row without a position. Pages are parsed where
    they are read; copies of a page give identical item rows, removed with a hash
    aggregate that combines copies inside each scan task before anything moves.
    """
    pages = listing_pages(payloads)
    items = pages.select("run_id", "as_of", "page", F.col("items").isNotNull().alias("parsed"),
                         F.posexplode_outer("items").alias("page_pos", "item_text")).where("page_pos IS NOT NULL OR NOT parsed")
    item = F.from_json("item_text", _ITEM, _STRICT)
    parsed = items.select(
        "run_id", "as_of", "page", "parsed", F.col("page_pos").cast("int").alias("page_pos"),
        item.getField("itemcode").alias("code"),
        item.getField("itemname").alias("itemname"),
        item.getField("nav").alias("nav_text"),
        item.getField("marketSum").alias("sum_text"),
    ).distinct()
    bad_number = ((F.col("nav_text").isNotNull() & ~is_number_text("nav_text"))
                  | (F.col("sum_text").isNotNull() & ~is_number_text("sum_text")) | ~_countable("nav_text", "sum_text"))
    reason = (F.when(~F.col("parsed"), "listing_unparseable")
               .when(F.col("code").isNull() | (F.col("code") == ""), "item_no_code")
               .when(bad_number, "item_bad_number"))
    return (parsed.join(_item_offsets(pages), ["run_id", "page"])
            .withColumn("pos", F.col("offset") + F.col("page_pos"))
            .withColumn("reason", reason).drop("parsed", "offset"))


def _accepted(items: DataFrame) -> DataFrame:
    return items.where(F.col("reason").isNull()).select(
        "run_id", "as_of", "page", "pos",
        F.col("code").alias("ticker"),
        F.coalesce("itemname", F.lit("")).alias("name"),
        F.coalesce(F.trim("nav_text").try_cast("double"), F.lit(0.0)).alias("nav"),
        F.coalesce(F.trim("sum_text").try_cast("double"), F.lit(0.0)).alias("market_sum"),
    )


def _rejected(items: DataFrame) -> DataFrame:
    return items.where(F.col("reason").isNotNull()).select(
        F.lit("listing").alias("source"), "run_id", "page", F.when(F.col("code") != "", F.col("code")).alias("ticker"),
        F.col("page_pos").alias("pos"), "reason")


def listing_ingest(payloads: DataFrame) -> DataFrame:
    """One typed row per accepted listing item, in run order (``pos``)."""
    return _accepted(listing_items(payloads))


def listing_rejects(payloads: DataFrame) -> DataFrame:
    """Unparseable pages and rejected items, with the reason."""
    return _rejected(listing_items(payloads))


def listing_split(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``listing_ingest`` and ``listing_rejects`` of landed pages that are parsed once for both."""
    good, bad = split_rejects(listing_items(payloads), "listings")
    return _accepted(good), _rejected(bad)


def implied_shares(items: DataFrame) -> DataFrame:
    """Assets in KRW from the market value in eok, and shares implied by the NAV.

    Both truncate toward zero; shares are 0 when the NAV is not positive.
    """
    aum = (F.col("market_sum") * F.lit(EOK)).cast("bigint")
    return items.withColumn("aum", aum).withColumn(
        "shares_outstanding",
        F.when(F.col("nav") > 0, (F.col("aum") / F.col("nav")).cast("bigint")).otherwise(F.lit(0).cast("bigint")),
    )
