"""Session defaults and the shared folder used for staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits
# skewed join partitions; wall-clock timestamps in the data carry no zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ladderflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with this package's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged tables and lineage cuts go there so that any executor can read
    them after another one is lost. When the setting is missing, a session
    running in local mode gets a new folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ladderflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/ladderflow-{label}-{uuid.uuid4().hex}"


def split_rejects(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Rows without and with a ``reason``, computed once and kept in the shared checkpoint folder.

    Both stand in the same files: a folder for each would have every task sort its rows before it writes them.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return kept.where("reason IS NULL"), kept.where("reason IS NOT NULL")
