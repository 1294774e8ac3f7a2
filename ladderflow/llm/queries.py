"""The text operators applied to a folder of tables.

Each function takes a session and the folder holding ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet tables, covers the whole table, and
returns one row per input row (or per query and rank) with digests of what its
operator found. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm import (
    byte_pairs, filter_audit, main_text, manifest, mixing, multi_index, near_duplicates, personal_data, quality, secrets,
    token_counts, top_k,
)
from ladderflow.llm import toxicity as tox
from ladderflow.llm.tables import table

# Every fifth document by a checksum of its id is held out of training.
FOLDS = 5
TOKEN_LIMIT = 512


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    return (mixing.repetitions(table(spark, folder, "documents"))
            .select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """A toxicity model from the labelled documents that are not held out."""
    return tox.train(docs, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and where its offending sentences are."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), tox.toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    F.array_join(F.transform("found.offending", lambda s: F.concat_ws(":", s["start"], s["end"])), ",").alias("offending")))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict findings and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *[_of_kind("base", k).alias(f"n_{k}") for k in personal_data.KINDS],
                        _digest(_listed(F.col("base"))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 percent alike."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return (table(spark, folder, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and all spans; tokens known by their checksum are not in the digest."""
    base = F.filter("found", lambda s: s["kind"] != "signed")
    return (table(spark, folder, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
            .select("doc_id", *[_of_kind("found", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                    _digest(_listed(base)).alias("base_sha256"), _listed(F.col("found")).alias("spans")))


def tokens(docs: DataFrame) -> DataFrame:
    """Token ids of every document with their count, and digests of the ids and of the text decoded from them."""
    return (byte_pairs.round_trip(docs.select("doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                    _digest(F.col("decoded")).alias("decoded_sha256"), "ids"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    return tokens(table(spark, folder, "documents")).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality(table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    return (table(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector by inner product."""
    return top_k.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return multi_index.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def altered(docs: DataFrame) -> DataFrame:
    """Documents as a careless copy would hand them on: half of them, by a checksum of the id, have lost their line breaks."""
    loses = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    return docs.withColumn("text", F.when(loses, F.translate("text", "\n", "")).otherwise(F.col("text")))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the hash tree of its source and of the table, and whether an altered copy is told apart."""
    docs = table(spark, folder, "documents")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    changed = altered(docs.withColumn("leaf", manifest.row_digest(*map(F.col, columns))))
    return manifest.prove(changed.select(F.col("source").alias("group"), "doc_id", "leaf", manifest.row_digest(*map(F.col, columns)).alias("claimed")))
