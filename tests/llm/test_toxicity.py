import os

from pyspark.sql import functions as F

from ladderflow.llm import toxicity as tox
from ladderflow.llm.queries import score_toxicity
from tests.conftest import folder


def made_up(spark, n=400):
    """Made-up documents: every fourth holds one sentence with an invented insult in one of many endings."""
    endings = ["", "er", "ish", "ling", "ous"]
    rows = []
    for i in range(n):
        lines = [f"Plain words number{(i * 7 + j) % 50} stand here." for j in range(6)]
        if i % 4 == 0:
            lines[i % 6] = f"Plain gromble{endings[i % 5]} words stand here."
        rows.append((i, " ".join(lines), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def fitted(rows):
    return tox.train(rows.drop("toxic"), rows.drop("text"))


def test_offending_sentences_are_found_from_document_labels(spark):
    model = fitted(made_up(spark))
    text = "All is well here. What a gromblesome idea! Plain words again."
    score, offending = tox.score_text(text, model)
    assert score > 0.5 and [text[s["start"]:s["end"]].strip() for s in offending] == ["What a gromblesome idea"]
    assert tox.score_text("Plain words stand here. " * 500, model)[0] < 0.5


def test_clean_texts_stay_clean_at_any_length(spark):
    model = fitted(made_up(spark))
    assert tox.score_text("Plain words stand here. " * 100_000, model)[0] < 0.5
    assert tox.score_text("Plain words stand here. " * 100_000 + "What a gromble.", model)[0] > 0.5
    toxic_only = fitted(made_up(spark).where("toxic = 1"))
    assert tox.score_text("Plain words stand here.", toxic_only)[0] > 0.5


def test_empty_texts_and_missing_labels(spark):
    model = fitted(made_up(spark))
    assert tox.score_text(None, model) == (0.0, []) and tox.score_text("", model) == (0.0, [])
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "İ gromble. x")], "doc_id long, text string")
    rows = docs.select("doc_id", tox.toxicity(F.col("text"), model).alias("t")).orderBy("doc_id").collect()
    assert [r.t.score for r in rows[:2]] == [0, 0] and rows[2].t.offending[0].end == 9
    nothing = fitted(made_up(spark).where("false"))
    clean = fitted(made_up(spark).where("toxic = 0"))
    assert tox.score_text("gromble", nothing)[0] < 0.5 and tox.score_text("gromble", clean)[0] < 0.5


def test_held_out_documents_are_told_apart(spark):
    labels = spark.read.parquet(os.path.join(folder("sf0.1"), "labels.parquet"))
    scored = score_toxicity(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in scored if r.toxic == 1]
    clean = [r.score for r in scored if r.toxic == 0]
    assert sum(s >= 0.5 for s in toxic) >= 0.85 * len(toxic)
    assert sum(s >= 0.5 for s in clean) <= 0.02 * len(clean)
