"""Landed price histories: one XML document per fetched fund and run.

Each ``<item data="YYYYMMDD|open|high|low|close|volume"/>`` element, at any
depth and in document order, is one bar record; ``pos`` is its 0-based index.
The fund comes from the request (the row's ``ticker``), never from the
payload. Copies (same ``run_id`` and ``ticker``) count once. Documents that
are not well-formed XML and records that are short or carry a bad date are
set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.columns import compact_date, is_number_text
from ladderflow.session import cut, split_rejects

# Histories landed more than once up to which their keys are sent to every task (about 100 bytes each).
MOST_REPEATED = 500_000

# A byte order mark, the XML declaration and a plain document type may stand only at the start of a document.
_HEAD = (r"""^\x{FEFF}?(<\?xml\s+version\s*=\s*(["'])1\.[0-9]+\2(\s+encoding\s*=\s*(["'])[A-Za-z][A-Za-z0-9._-]*\4)?"""
         r"""(\s+standalone\s*=\s*(["'])(yes|no)\6)?\s*\?>)?(\s*<!DOCTYPE\s+[A-Za-z_][\w.-]*\s*>)?""")
# Put around a payload, so that what stands beside its root element can be seen.
_OUTER = "landed-payload"
_ONE_ROOT = f"/{_OUTER}[count(*) = 1 and not(text()[normalize-space()])]"


# The form that the source sends: two elements around items whose data is printable ASCII. Anything else goes through the XML functions.
_VALUE = r'"[\x20-\x7E&&[^"<&]]*"'
_PLAIN = (r'^(<\?xml version="1\.0"( encoding="[A-Za-z][A-Za-z0-9._-]*")? \?>[ \t\r\n]*)?<protocol>[ \t\r\n]*<chartdata'
          + "".join(f"( {name}={_VALUE})?" for name in ("symbol", "count", "timeframe", "precision", "origintime"))
          + rf">[ \t\r\n]*(<item data={_VALUE} ?/>[ \t\r\n]*)*+</chartdata>[ \t\r\n]*</protocol>[ \t\r\n]*\z")


def _reason(fields: Column) -> Column:
    """Why a record is skipped: short, bad date or bad close; NULL for a good one."""
    return (F.when(F.size(fields) < 6, "bar_short")
             .when(compact_date(F.get(fields, 0)).isNull(), "bar_bad_date")
             .when(~is_number_text(F.get(fields, 4)), "bar_bad_close"))


def item_data(payload: str = "payload") -> Column:
    """The data attributes of all elements named item, in document order; NULL if the text is not well-formed XML.

    Spark's XML functions ignore what follows the root element, and XPath fails
    on broken markup. So the payload is wrapped in an outer element, checked,
    and only then searched; the outer element's own attribute comes first in
    the result if the payload has a single root and no text beside it. Document
    types that define entities are not accepted; white space beside the root may
    also be written as CDATA or character references.

    Nearly all payloads have the form that ``_PLAIN`` recognises in one pass; they skip all this.
    """
    wrapped = F.concat(F.lit(f'<{_OUTER} one-root="">'), F.regexp_replace(payload, _HEAD, ""), F.lit(f"</{_OUTER}>"))
    # The check lets pass what XPath fails on: noncharacters, names with characters beyond U+FFFF (a reference
    # in their place is an error in names only), and payloads that close the outer element themselves.
    checked = F.regexp_replace(wrapped, r"[\x{10000}-\x{10FFFF}]", "&#x10000;")
    parsed = F.from_xml(checked, "broken string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    safe = ~F.col(payload).rlike(rf"[\x{{FFFE}}\x{{FFFF}}]|</{_OUTER}") & parsed["broken"].isNull()
    found = F.xpath(wrapped, F.lit(f"{_ONE_ROOT}/@one-root | {_ONE_ROOT}//*[name() = 'item']/@*[name() = 'data']"))
    found = F.when(safe, found)
    found = F.when(F.size(found) > 0, F.slice(found, F.lit(2), F.size(found)))
    return F.when(F.col(payload).rlike(_PLAIN), F.regexp_extract_all(payload, F.lit('<item data="([^"]*)"'))).otherwise(found)


def well_formed(payload: str = "payload") -> Column:
    """True when the payload parses as an XML document."""
    return item_data(payload).isNotNull()


def bar_count(payload: str = "payload") -> Column:
    """Number of accepted bar records of a payload (0 when it is not well-formed XML)."""
    return F.coalesce(F.size(F.filter(item_data(payload), lambda d: _reason(F.split(d, r"\|", -1)).isNull())), F.lit(0))


def chart_records(payloads: DataFrame, count: int | None = None) -> DataFrame:
    """Every bar record of every landed history with its fields, date and reject reason (NULL if kept).

    A history that is not well-formed has one row without a position. With
    ``count`` only the last records of each history are given. Payloads are parsed
    once, where they are read; copies of a landing yield the same records and are
    removed afterwards on the much smaller record rows. ``repeats_day`` tells
    whether records of the same history may share a date.
    """
    # In a projection of its own a payload is parsed once; the outer form keeps the planner from adding a filter that parses it again.
    # What is known of a whole history is found before it is split up; otherwise each record would carry all the others along.
    days = F.array_distinct(F.transform("items", lambda data: F.substring(data, 1, 8)))
    items = payloads.withColumn("items", item_data()).withColumns({
        "parsed": F.col("items").isNotNull(), "n": F.size("items"), "repeats_day": F.size(days) < F.size("items")})
    # Split before the filters below, each of which would otherwise split the record again.
    fields = F.transform("items", lambda data: F.split(data, r"\|", -1))
    recs = (items.select("run_id", "as_of", "ticker", "landed_at", "parsed", "n", "repeats_day", F.posexplode_outer(fields).alias("pos", "fields"))
            .where("pos IS NOT NULL OR NOT parsed"))
    if count is not None:
        recs = recs.where(F.coalesce(F.col("pos") >= F.col("n") - count, F.lit(True)))
    return recs.select("run_id", "as_of", "ticker", "landed_at", "repeats_day", F.col("pos").cast("int").alias("pos"), "fields",
                       compact_date(F.get("fields", F.lit(0))).alias("date"),
                       F.when(~F.col("parsed"), "chart_unparseable").otherwise(_reason(F.col("fields"))).alias("reason"))


def number(fields: str, at: int) -> Column:
    """One field of a record as a number, NULL if it is none."""
    text = F.get(fields, F.lit(at))
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))


def _landed_again(payloads: DataFrame) -> DataFrame | None:
    """Keys of the histories that landed more than once, or None if they are too many to send to every task."""
    repeated = cut(payloads.groupBy(F.col("run_id").alias("again_run"), F.col("ticker").alias("again_ticker"))
                   .agg(F.count(F.lit(1)).alias("landings")).where("landings > 1"))
    return F.broadcast(repeated) if repeated.count() <= MOST_REPEATED else None


def _same_history() -> Column:
    return F.col("run_id").eqNullSafe(F.col("again_run")) & F.col("ticker").eqNullSafe(F.col("again_ticker"))


def _all_closes(payloads: DataFrame, count: int | None) -> DataFrame:
    """All records with their close; those of copies repeat."""
    return chart_records(payloads, count).select("run_id", "as_of", "ticker", "pos", "date", number("fields", 4).alias("close"), "reason")


def _closes(payloads: DataFrame, count: int | None) -> DataFrame:
    """All records with their close, copies removed.

    Only histories that landed more than once can have copies. Their records go
    through a hash aggregate that first combines them inside each scan task, so
    even a landing copied many times never lands in one task. The records of all
    other histories are neither moved nor held in memory.
    """
    repeated = _landed_again(payloads)
    if repeated is None:
        return _all_closes(payloads, count).distinct()
    once, again = (payloads.join(repeated, _same_history(), how) for how in ("left_anti", "left_semi"))
    return _all_closes(once, count).unionByName(_all_closes(again, count).distinct())


def _accepted(closes: DataFrame) -> DataFrame:
    return closes.where(F.col("reason").isNull()).drop("reason")


def _rejected(closes: DataFrame) -> DataFrame:
    return (closes.where(F.col("reason").isNotNull())
            .select(F.lit("chart").alias("source"), "run_id", F.lit(None).cast("int").alias("page"), "ticker", "pos", "reason"))


def chart_ingest(payloads: DataFrame, count: int | None = None) -> DataFrame:
    """Accepted bars: ``run_id, as_of, ticker, pos, date, close``; with ``count`` from the last records of each history only."""
    return _accepted(_closes(payloads, count))


def chart_rejects(payloads: DataFrame) -> DataFrame:
    """Histories that are not well-formed XML and bar records that were skipped, with the reason."""
    # Few records are rejected, so copies are removed among them alone and the payloads are read once.
    return _rejected(_all_closes(payloads, None).where(F.col("reason").isNotNull()).distinct())


def chart_split(payloads: DataFrame, count: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``chart_ingest`` and ``chart_rejects`` of landed histories that are parsed once for both."""
    good, bad = split_rejects(_closes(payloads, count), "charts")
    return _accepted(good), _rejected(bad)


def price_history(payloads: DataFrame, count: int | None = None) -> DataFrame:
    """One bar per fund and date out of all its fetched histories, with prices and volume.

    The bar of the latest snapshot, landing and run wins, and of several in one
    history the first; ``fetches`` is the number of runs that report the date, and
    ``revised`` tells whether their closes differ. Bars without a positive close
    do not count. ``count`` keeps the latest dates of each fund only.
    """
    values = {name: number("fields", at) for name, at in (("open", 1), ("high", 2), ("low", 3), ("close", 4), ("volume", 5))}
    bars = chart_records(payloads).where(F.col("reason").isNull()).withColumns(values).where("close > 0")
    latest = F.struct("as_of", "landed_at", "run_id", -F.col("pos"))
    # A history that landed once and has each date once counts as one fetch; only the runs of others have to be told apart.
    # So each scan task combines the fetches of a much-watched fund before anything moves.
    repeated = _landed_again(payloads)
    if repeated is None:
        bars = bars.withColumn("other_run", F.col("run_id"))
    else:
        bars = (bars.join(repeated, _same_history(), "left")
                .withColumn("other_run", F.when(F.col("landings").isNotNull() | F.col("repeats_day"), F.col("run_id"))))
    fetches = F.count("run_id") - F.count("other_run") + F.count_distinct("other_run")
    history = bars.groupBy("date", "ticker").agg(
        F.max(F.struct(latest.alias("at"), *values)).alias("bar"), fetches.alias("fetches"),
        (F.min("close") < F.max("close")).alias("revised")).select("date", "ticker", *[f"bar.{name}" for name in values], "fetches", "revised")
    if count is None:
        return history
    newest = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return history.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= count).drop("place")
