"""From raw documents to training tokens.

Each stage takes what the one before it kept, written as Parquet in between:
toxic documents go, one document of each group of near-duplicates stays, secrets
are masked, documents are repeated so that sources reach their target weights,
and the result is encoded to tokens. All stages but the last return documents
with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm import mixing, near_duplicates, queries, secrets, toxicity
from ladderflow.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    model = queries.toxicity_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles; documents without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(stored(groups.where("NOT kept").select("doc_id"), "duplicates"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and the number of characters brought up to date."""
    return (docs.withColumn("text", secrets.masked(F.col("text")))
            .withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the words of each source reach its target weight."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by digests of the ids and of the decoded text."""
    return queries.tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
