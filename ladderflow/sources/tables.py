"""Stored tables: the fund master and the daily observations.

``master_scan`` and ``raw_scan`` give typed views of the stored text columns;
rows whose text is not a real date are set aside with a reason instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.functions.columns import iso_date
from ladderflow.session import split_rejects

MASTER_COLUMNS = ["ticker", "name", "target_date", "asset_class", "is_active"]
RAW_COLUMNS = ["date", "ticker", "shares_outstanding", "nav", "aum"]

# Declared schemas of the stored tables, used when a table is not yet written.
MASTER_DDL = "ticker string, name string, target_date string, asset_class string, is_active bigint"
RAW_DDL = "date string, ticker string, shares_outstanding bigint, nav double, aum bigint"
FLOW_DDL = ("date date, ticker string, duration double, duration_bucket string, "
            "net_shares_change bigint, net_fund_flow double, flow_ma3 double, flow_ma5 double")


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder of Parquet tables (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a stored table, or an empty one with its declared schema if none was written yet."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)


def master_scan(master: DataFrame, active_only: bool = True) -> DataFrame:
    """The fund master with a typed target date and a boolean active flag.

    ``target_date`` is NULL when its text is not a real ``YYYY-MM-DD`` date;
    with ``active_only`` only rows flagged 1 are kept (0 and NULL are not).
    """
    out = master.select(
        "ticker", "name",
        iso_date("target_date").alias("target_date"),
        "asset_class",
        F.when(F.col("is_active").isNull(), F.lit(None).cast("boolean"))
         .otherwise(F.col("is_active") == 1).alias("is_active"),
    )
    if active_only:
        out = out.where(F.col("is_active"))
    return out


def raw_scan(raw: DataFrame) -> DataFrame:
    """Observations whose date text is a real ``YYYY-MM-DD`` date, with a typed date."""
    return (raw.select(iso_date("date").alias("date"), "ticker", "shares_outstanding", "nav", "aum")
               .where(F.col("date").isNotNull()))


def raw_rejects(raw: DataFrame) -> DataFrame:
    """Observations set aside by ``raw_scan``, with the reason."""
    return (raw.where(iso_date("date").isNull())
               .select(*RAW_COLUMNS, F.lit("raw_bad_date").alias("reason")))


def raw_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``raw_scan`` and ``raw_rejects`` of a table in one pass over it."""
    day = iso_date("date")
    good, bad = split_rejects(raw.select(*RAW_COLUMNS, day.alias("day"), F.when(day.isNull(), "raw_bad_date").alias("reason")), "observations")
    return good.select(F.col("day").alias("date"), *RAW_COLUMNS[1:]), bad.select(*RAW_COLUMNS, "reason")
