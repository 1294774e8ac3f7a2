"""Toxicity from document labels: a noisy-or over the sentences of a document.

Labels say only that a document is toxic, not where. Each sentence gets a
probability from its words, and a document is toxic unless every sentence is
clean: p = 1 - prod(1 - p_sentence). Training that on document labels leaves
the weight on the sentences that explain them, which then can be located.

In training, the bias takes up what no known word explains. That is no evidence
about a text and would add up with its length, so a text is scored only by what
the words of its sentences add to the bias.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.tables import text_slices
from ladderflow.session import cut

SENTENCE = re.compile(r"[^.!?。！？\n]+")
TOKEN = re.compile(r"\w+")
# A word also counts through its stems of these lengths, so that unseen endings are known.
STEMS = (4, 5, 6)
# Bounds of the training sample and of the model, whatever the corpus size.
SAMPLE_DOCUMENTS = 20_000
MOST_FEATURES = 50_000
LEAST_DOCUMENTS = 4


def features(word: str) -> list[str]:
    """A word, marked by a final space, and its stems."""
    return [word + " ", *(word[:n] for n in STEMS if len(word) >= n)]


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found = [sorted({f for w in set(TOKEN.findall((t or "").lower())) for f in features(w)})
                 for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("label")],
                                         ["features", "label"])


def _bags(known: dict[str, int]):
    """Per document: the known features of each sentence that has any, and the number of other sentences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            bags, plain = [], []
            for text in batch.column("text").to_pylist():
                sentences = [sorted({known[f] for w in TOKEN.findall(s) for f in features(w) if f in known})
                             for s in SENTENCE.findall((text or "").lower())]
                bags.append([s for s in sentences if s])
                plain.append(sum(not s for s in sentences))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bags, pa.list_(pa.list_(pa.int32()))), pa.array(plain, pa.int32()), batch.column("label")],
                ["bags", "plain", "label"])
    return run


def _fit(rows: pa.Table, n: int, steps: int = 300, rate: float = 0.1, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the noisy-or likelihood of the labels (Adam on the whole sample)."""
    bags, plain, label = (rows.column(c).combine_chunks() for c in ("bags", "plain", "label"))
    plain, label = plain.to_numpy().astype(float), label.to_numpy()
    sentences = bags.flatten()
    doc_of = np.repeat(np.arange(len(bags)), pc.list_value_length(bags).to_numpy())
    sentence_of = np.repeat(np.arange(len(sentences)), pc.list_value_length(sentences).to_numpy())
    feature = sentences.flatten().to_numpy().astype(np.int64)
    theta, m, v = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    theta[-1] = -4.0
    for step in range(1, steps + 1):
        logit = np.bincount(sentence_of, theta[feature], len(sentences)) + theta[-1]
        p, p_plain = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(-theta[-1]))
        # The log of "every sentence is clean"; its derivative by a sentence's logit is -p.
        clean = -np.bincount(doc_of, np.logaddexp(0, logit), len(bags)) - plain * np.logaddexp(0, theta[-1])
        clean = np.minimum(clean, -1e-9)
        pull = np.where(label > 0, np.exp(clean) / -np.expm1(clean), -1.0) / max(1, len(bags))
        per_sentence = pull[doc_of] * p
        gradient = np.append(np.bincount(feature, per_sentence[sentence_of], n),
                             per_sentence.sum() + (pull * plain).sum() * p_plain) - penalty * np.append(theta[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        theta += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = SAMPLE_DOCUMENTS) -> dict[str, float]:
    """Sentence weights by feature, the bias under the empty key.

    Fits on the documents of at most ``sample`` rows of ``labels``, picked by a
    hash of the id; only their ids are sent to the documents. Rows without a
    label are left out; null texts count as empty. The model holds the features
    of at least ``LEAST_DOCUMENTS`` documents whose share of toxic documents
    stands out, ``MOST_FEATURES`` at most. Without any label, or with labels of
    one kind, every text gets the score that the bias gives.
    """
    marks = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))
             .orderBy(F.xxhash64("id", F.lit(5)), "id").limit(sample))
    picked = cut(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .join(F.broadcast(marks), "id").select("text", "label"))
    total, toxic = picked.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return {"": 8.0 if toxic else -20.0}
    share = toxic / total
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = (picked.mapInArrow(_document_features, "features array<string>, label int")
              .select(F.explode("features").alias("feature"), "label")
              .groupBy("feature").agg(F.count("label").alias("n"), F.sum("label").alias("toxic"))
              .where((F.col("n") >= LEAST_DOCUMENTS) & (surprise > 3))
              .orderBy(surprise.desc(), "feature").limit(MOST_FEATURES).select("feature").toArrow())
    names = chosen.column("feature").to_pylist()
    rows = picked.mapInArrow(_bags({f: i for i, f in enumerate(names)}),
                             "bags array<array<int>>, plain int, label int").toArrow()
    weights, bias = _fit(rows, len(names))
    return {"": bias, **{f: float(w) for f, w in zip(names, weights)}}


def score_text(text: str | None, model: dict[str, float]) -> tuple[float, list[dict[str, int]]]:
    """Score of a whole text and the start and end (code points) of its offending sentences.

    Sentences whose words do not speak for toxicity add nothing, however many
    there are, unless the bias alone does. A text without sentences scores 0.
    """
    clean, offending = 0.0, []
    known, bias = model.get, model[""]
    unexplained = math.log1p(math.exp(bias)) if bias < 0 else 0.0
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case, which would shift the positions
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for sentence in SENTENCE.finditer(lower):
        found = {}
        for word in TOKEN.findall(sentence[0]):
            for f in features(word):
                weight = known(f)
                if weight is not None:
                    found[f] = weight
        logit = bias + sum(found.values())
        clean -= max(0.0, (math.log1p(math.exp(logit)) if logit < 30 else logit) - unexplained)
        if logit >= 0:
            offending.append({"start": sentence.start(), "end": sentence.end()})
    return -math.expm1(clean), offending


def toxicity(text: Column, model: dict[str, float]) -> Column:
    """Struct of ``score`` (0 to 1) and ``offending`` sentences for a text column; null counts as empty."""
    @F.arrow_udf("score double, offending array<struct<start: int, end: int>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for one in texts:
            p, offending = score_text(one.as_py(), model)
            scores.append(p)
            spans.append(offending)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, span)], ["score", "offending"])
    return score(text)
