"""Column-level building blocks: parsing, maturity maths, labels and display text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "EOK", "DAY_COUNT", "BUCKET_LABELS", "BUCKET_EDGES", "ASSET_CLASS_RULES", "OTHER_CLASS",
    "iso_date", "compact_date", "is_number_text", "residual_duration", "duration_bucket",
    "bucket_series_no", "asset_class", "in_eok", "flow_direction", "grouped_number",
    "money_text",
]

# One eok (억) is a hundred million won.
EOK = 100_000_000.0

# Residual duration counts calendar days over a 365.25-day year.
DAY_COUNT = 365.25

# Duration bucket labels, shortest first, and their upper edges in years
# (each edge is inclusive; anything above the last edge takes the last label).
BUCKET_LABELS = ("0.5Y 이하", "1.0Y 구간", "1.5Y 구간", "2.0Y 이상")
BUCKET_EDGES = (0.5, 1.0, 1.5)

# Bond-type keywords in rule order; the first keyword contained in a fund
# name gives its class (회사채 corporate, 은행채 bank, 국고채 treasury,
# 특수채 agency). Names matching none are 기타채권 (other bonds).
ASSET_CLASS_RULES = (
    ("회사채", "회사채"),
    ("은행채", "은행채"),
    ("국고채", "국고채"),
    ("특수채", "특수채"),
)
OTHER_CLASS = "기타채권"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: str | Column) -> Column:
    """Date from text in exactly ``YYYY-MM-DD`` form with ASCII digits; NULL otherwise (such as 2024-02-30)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def compact_date(text: str | Column) -> Column:
    """Date from text in exactly ``YYYYMMDD`` form; NULL otherwise (such as 20240230)."""
    t = _col(text)
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))


def is_number_text(text: str | Column) -> Column:
    """True when the text reads as a finite decimal number."""
    t = F.trim(_col(text))
    return t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


_EPOCH = "1970-01-01 00:00:00"
_RUN_SPAN = "100000000000000000000"   # 10^20 > every shifted 64-bit run id
_RUN_SHIFT = "9223372036854775808"    # 2^63 makes every 64-bit run id non-negative


def landing_order(landed_at: str | Column, run_id: str | Column) -> Column:
    """A decimal ordering landings by time, then by run id.

    ``max_by(x, landing_order(...))`` picks the last landing (ties: the larger
    run id). Packing both into one fixed-width decimal lets Spark pick it with a
    hash aggregate instead of sorting every row as a struct ordering would.
    Wall-clock times without a zone are compared as they are.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                              _col(landed_at).cast("timestamp_ntz"))
    dec = "decimal(38,0)"
    return (micros.cast(dec) * F.lit(_RUN_SPAN).cast(dec)
            + (_col(run_id).cast(dec) + F.lit(_RUN_SHIFT).cast(dec)))


def residual_duration(date: str | Column, target_date: str | Column,
                      day_count: float = DAY_COUNT) -> Column:
    """Years from ``date`` to ``target_date``, rounded to 4 places and floored at 0."""
    days = F.datediff(_col(target_date), _col(date))
    return F.greatest(F.lit(0.0), F.round(days / F.lit(float(day_count)), 4))


def duration_bucket(duration: str | Column, edges=BUCKET_EDGES, labels=BUCKET_LABELS) -> Column:
    """Bucket label for a duration in years; edges close on the upper side."""
    d = _col(duration)
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(d <= edge, label) if expr is None else expr.when(d <= edge, label))
    return expr.when(d.isNotNull(), labels[len(edges)])


def bucket_series_no(bucket: str | Column, labels=BUCKET_LABELS) -> Column:
    """1-based position of a bucket label in the fixed bucket order."""
    b = _col(bucket)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(b == label, i) if expr is None else expr.when(b == label, i)
    return expr


def asset_class(name: str | Column, rules=ASSET_CLASS_RULES, other: str = OTHER_CLASS) -> Column:
    """Class of the first rule whose keyword the name contains (exact code points)."""
    n = _col(name)
    expr = None
    for keyword, label in rules:
        cond = n.contains(keyword)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def in_eok(krw: str | Column) -> Column:
    """KRW amount in eok; the division is the last step."""
    return _col(krw) / F.lit(EOK)


def flow_direction(flow: str | Column) -> Column:
    """'inflow' for a flow of zero or more, 'outflow' below zero, NULL for NULL."""
    f = _col(flow)
    return F.when(f >= 0, "inflow").when(f < 0, "outflow")


def grouped_number(x: str | Column, decimals: int) -> Column:
    """Digits grouped by ',' with ``decimals`` places, rounding half to even on the double."""
    return F.format_number(_col(x).cast("double"), decimals)


def money_text(x: str | Column, decimals: int, suffix: str, when_null: str) -> Column:
    """Grouped number with a unit suffix, or a fixed text when the value is NULL."""
    v = _col(x)
    return F.when(v.isNull(), F.lit(when_null)).otherwise(F.concat(grouped_number(v, decimals), F.lit(suffix)))
