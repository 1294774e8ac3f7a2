import os

from pyspark.sql import functions as F

import corpus_pipeline
from ladderflow.llm.tables import stored
from tests.conftest import folder


def test_stages_hand_documents_on(spark):
    docs = spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder("sf0.01")), "test")
        seen[name] = before, docs
        if name != "tokens":
            assert docs.columns == columns
    before, after = seen["near_duplicates"]
    assert 0 < after.count() < before.count() and after.exceptAll(before).isEmpty()
    before, after = seen["secrets"]
    assert before.count() == after.count() and not after.where("text LIKE '%[secret]%'").isEmpty()
    before, after = seen["mixing"]
    assert after.distinct().exceptAll(before).isEmpty()
    before, after = seen["tokens"]
    assert after.count() == before.count()
    whole = before.select("doc_id", F.sha2("text", 256).alias("decoded_sha256"))
    assert whole.exceptAll(after.select("doc_id", "decoded_sha256")).isEmpty()
