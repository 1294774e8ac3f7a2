"""Daily refresh as a Structured Streaming job over the landing folders.

Listing pages and price histories are read as file streams and handled per
micro-batch (``foreachBatch``):

1. the batch's rows are written to the landed store under the batch id, so a
   replayed batch overwrites itself instead of adding copies;
2. the snapshot dates (``as_of``) the batch touches are collected again from
   everything landed for those dates, whatever order it arrived in, and
   their collected rows and selected funds replace those dates' partitions;
3. observations of the affected months are rebuilt as the stored base
   overridden by the replayed history, where the latest ``as_of`` wins per
   date and fund, so late and out-of-order snapshots apply by ``as_of``;
4. the master is the stored base with every selected fund described as in
   its latest selecting snapshot and active;
5. flows are recomputed from a fund's first changed date to five rows after
   its last, or over its whole history if its master row changed;
6. before a new batch, data that earlier ones superseded is removed.

The stream keeps its progress in a checkpoint inside the store, so a restart
neither skips nor repeats landed rows, and rerunning over the same rows
changes no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators.audit import payload_rejects
from ladderflow.operators.flows import changed_spans, flows_of_spans, process_flows
from ladderflow.operators.history import collected_rows, selected_master, snapshot_selection, wanted_histories
from ladderflow.operators.store import (
    merge_master, read_flows, read_master, read_observations, read_rows, remove_superseded, replace_flows,
    versions, write_flows, write_master, write_observations, write_parts,
)
from ladderflow.session import cut
from ladderflow.sources.tables import read_or_empty

LANDED_DDL = ("source string, run_id bigint, as_of date, page int, ticker string, "
              "landed_at timestamp_ntz, bar_count int, payload string")
LISTING_DDL = "run_id bigint, as_of date, page int, landed_at timestamp_ntz, payload string"
CHART_DDL = "run_id bigint, as_of date, ticker string, landed_at timestamp_ntz, bar_count int, payload string"
SNAPSHOT_DDL = ("as_of date, run_id bigint, date date, ticker string, shares_outstanding bigint, "
                "nav double, aum bigint")
SELECTION_DDL = "as_of date, ticker string, name string, target_date date, asset_class string"


class SyncStore:
    """Paths of one sync store."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def _landed(spark: SparkSession, store: SyncStore, source: str, dates: list) -> DataFrame:
    """Everything landed for some snapshot dates; the folder layout prunes to those dates."""
    rows = read_or_empty(spark, store.landed, LANDED_DDL + ", batch_id bigint")
    rows = rows.where((F.col("source") == source) & F.col("as_of").isin(dates))
    if source == "listing":
        return rows.select("run_id", "as_of", "page", "landed_at", "payload")
    return rows.select("run_id", "as_of", "ticker", "landed_at", "bar_count", "payload")


def initialise(spark: SparkSession, store: SyncStore, master: DataFrame, raw: DataFrame) -> None:
    """Seed a new store with the stored master and observations and their flows (once)."""
    if read_or_empty(spark, store.ready, "ok int").limit(1).count():
        return
    write_master(master, store.base_master)
    write_observations(raw, store.base_raw)
    write_master(master, store.etf_master)
    write_observations(raw, store.daily_etf_raw)
    write_flows(process_flows(read_observations(spark, store.daily_etf_raw), read_master(spark, store.etf_master)),
                store.duration_flow_daily)
    spark.createDataFrame([(1,)], "ok int").write.mode("overwrite").parquet(store.ready)


def _month_text(date_col):
    return F.date_format(date_col, "yyyy-MM")


def apply_batch(spark: SparkSession, store: SyncStore, batch: DataFrame, batch_id: int,
                top_n: int | None = 10) -> None:
    """Process one micro-batch of landed rows (see the module description)."""
    # Landed rows are kept by source, snapshot date and batch; a replayed batch
    # overwrites exactly its own partitions.
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "as_of", "batch_id").parquet(store.landed))
    # Snapshot dates touched by the batch; bounded by the calendar span it covers.
    dates = [r[0] for r in batch.select("as_of").distinct().collect()]
    if not dates:
        return
    lp = _landed(spark, store, "listing", dates)
    cp = _landed(spark, store, "chart", dates)
    # Quarantine what this batch landed; earlier batches quarantined their own rows.
    mine = spark.read.schema(LANDED_DDL + ", batch_id bigint").parquet(store.landed) \
        .where(F.col("as_of").isin(dates) & (F.col("batch_id") == batch_id))
    batch_lp = mine.where(F.col("source") == "listing").select("run_id", "as_of", "page", "landed_at", "payload")
    batch_cp = mine.where(F.col("source") == "chart").select("run_id", "as_of", "ticker", "landed_at",
                                                              "bar_count", "payload")
    (payload_rejects(batch_lp, batch_cp).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.rejects))

    # What a batch changes is told from the state before it, also when it is
    # replayed after a crash: its own versions carry its label and are left out.
    mark = f"batch{batch_id}"
    if not any(version.endswith(f"-{mark}") for version in versions(spark, store.snapshots)):
        for table in (store.snapshots, store.selections, store.etf_master, store.daily_etf_raw, store.duration_flow_daily):
            remove_superseded(spark, table)
    old_rows = read_rows(spark, store.snapshots, SNAPSHOT_DDL, without=mark).where(F.col("as_of").isin(dates))
    old_keys = cut(old_rows.select("date", "ticker"))
    selected = cut(snapshot_selection(lp, top_n))
    # The steps below read the histories several times; those of the selected funds are taken from the landed rows once.
    cp = cut(wanted_histories(cp, selected))
    rows = collected_rows(lp, cp, top_n, selected=selected)
    # A date whose chosen run has nothing to report any more loses its earlier rows.
    write_parts(rows.select(*[c.split()[0] for c in SNAPSHOT_DDL.split(", ")]), store.snapshots, "as_of", dates, mark)
    write_parts(selected.select("as_of", "ticker", "name", "target_date", "asset_class"),
                store.selections, "as_of", dates, mark)

    new_keys = read_rows(spark, store.snapshots, SNAPSHOT_DDL).where(F.col("as_of").isin(dates)).select("date", "ticker")
    keys = cut(old_keys.unionByName(new_keys).distinct())
    months = [r[0] for r in keys.select(_month_text("date")).distinct().collect()]

    # Master: base rows overridden by every selected fund's latest description.
    selections = read_rows(spark, store.selections, SELECTION_DDL)
    master = merge_master(read_master(spark, store.base_master),
                          selected_master(selections))
    old_master = read_master(spark, store.etf_master, without=mark)
    write_master(master, store.etf_master, mark)
    master = read_master(spark, store.etf_master)
    changed = master.select("ticker", "target_date", "is_active") \
        .exceptAll(old_master.select("ticker", "target_date", "is_active")) \
        .select("ticker")

    # Observations of affected months: base overridden by the replayed history.
    snaps = read_rows(spark, store.snapshots, SNAPSHOT_DDL).where(_month_text("date").isin(months))
    replayed = (snaps.groupBy("date", "ticker")
                .agg(F.max_by(F.struct("shares_outstanding", "nav", "aum"), "as_of").alias("v"))
                .select(F.date_format("date", "yyyy-MM-dd").alias("date"), "ticker",
                        "v.shares_outstanding", "v.nav", "v.aum"))
    base = read_rows(spark, store.base_raw, "date string, ticker string, shares_outstanding bigint, "
                         "nav double, aum bigint, month string").where(F.col("month").isin(months)).drop("month")
    merged = base.join(replayed.select("date", "ticker"), ["date", "ticker"], "left_anti").unionByName(replayed)
    write_parts(merged.withColumn("month", F.substring("date", 1, 7)), store.daily_etf_raw, "month", months)

    observations = read_observations(spark, store.daily_etf_raw)
    replace_flows(spark, store.duration_flow_daily, *flows_of_spans(observations, master, cut(changed_spans(keys, changed))))


def _file_stream(spark: SparkSession, path: str, ddl: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one landed file by its name."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def landed_stream(spark: SparkSession, listing_path: str, chart_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of tagged rows."""
    lp = _file_stream(spark, listing_path, LISTING_DDL, max_files_per_trigger)
    cp = _file_stream(spark, chart_path, CHART_DDL, max_files_per_trigger)
    lp = lp.select(F.lit("listing").alias("source"), "run_id", "as_of", "page",
                   F.lit(None).cast("string").alias("ticker"), "landed_at",
                   F.lit(None).cast("int").alias("bar_count"), "payload")
    cp = cp.select(F.lit("chart").alias("source"), "run_id", "as_of", F.lit(None).cast("int").alias("page"),
                   "ticker", "landed_at", "bar_count", "payload")
    return lp.unionByName(cp)


def start_daily_sync(spark: SparkSession, listing_path: str, chart_path: str, store_dir: str,
                     master: DataFrame, raw: DataFrame, top_n: int | None = 10,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the refresh stream and return the running query."""
    store = SyncStore(store_dir)
    initialise(spark, store, master, raw)
    stream = landed_stream(spark, listing_path, chart_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, store, df, bid, top_n))
              .option("checkpointLocation", store.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_sync(spark: SparkSession, listing_path: str, chart_path: str, store_dir: str,
                   master: DataFrame, raw: DataFrame, top_n: int | None = 10,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the stored flow table."""
    query = start_daily_sync(spark, listing_path, chart_path, store_dir, master, raw, top_n,
                             max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_flows(spark, SyncStore(store_dir).duration_flow_daily)
