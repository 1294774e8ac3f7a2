"""Quality rules from lines that many documents of a host share.

Every document's lines are normalised and hashed; a line that a large share of
the different documents of one host hold is boilerplate. Such lines are removed,
and a document that loses most of its words is rejected, as is one that is short
or repeats itself. Lines are counted as hashes, combined before each shuffle, and
each host's boilerplate is sent to its texts, which stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.tables import WORD, stored

LEAST_WORDS = 50
# Percentage of words in repeated three-word windows from which a text repeats itself.
MOST_REPEATED = 50
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\f\r"
# Percentage of a host's different documents that may hold a line before it is boilerplate,
# and the number of them that may in any case, so that chance does not decide on small hosts.
MOST_SHARE = 5
MOST_DOCUMENTS = 5
# Percentage of words that must remain without boilerplate.
LEAST_LEFT = 20


def _line_hash(line: Column) -> Column:
    """Hash of a line without differences in case, digits and spacing."""
    normal = F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE))), "[0-9]+", "0")
    return F.xxhash64(F.regexp_replace(normal, r"[\x20\x09-\x0D]+", " "))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of its ``text``."""
    text = F.col("text")
    split = docs.select(
        *docs.columns, F.length(F.translate(text, SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("rows"))
    # Each window of three words with its place; equal windows are neighbours once sorted.
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.col("words")[i + 1], F.col("words")[i + 2]))
    seen = split.withColumn("n_words", F.size("words")).withColumn("windows", windows)
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    seen = seen.withColumn("sorted", F.when(repeated, F.array_sort(
        F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twice = F.filter("sorted", lambda x, i: (x["w"] == F.get("sorted", i - 1)["w"]) | (x["w"] == F.get("sorted", i + 1)["w"]))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, i: F.struct((i + 3).alias("end"), (done["words"] + i + 3 - F.greatest(done["end"], i)).alias("words")),
        lambda done: done["words"])
    return seen.select(
        *docs.columns, *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        (F.size("rows") - F.size(F.array_distinct("rows"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def boilerplate(docs: DataFrame, most: int = MOST_DOCUMENTS, share: float = MOST_SHARE) -> DataFrame:
    """(of_host, common): hashes of the lines that more than ``share`` percent of a host's different texts hold.

    More than ``most`` texts must hold a line; exact copies of a text count once.
    A host has at most 100 / ``share`` times as many such lines as its texts have on average.
    """
    rows = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    texts = stored(docs.select("host", F.xxhash64("text").alias("text_hash"),
                               F.array_distinct(F.transform(rows, _line_hash)).alias("lines"))
                   .groupBy("host", "text_hash").agg(F.first("lines").alias("lines")), "lines")
    sizes = texts.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("size"))
    return (texts.select("host", F.explode("lines").alias("line"))
            .groupBy("host", "line").agg(F.count("line").alias("texts")).where(F.col("texts") > most)
            .join(sizes, F.col("host").eqNullSafe(F.col("of_host")))
            .where(100 * F.col("texts") > share * F.col("size"))
            .groupBy("of_host").agg(F.collect_list("line").alias("common")))


def without_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``clean``: its ``text`` without the lines whose hashes are in ``common``, which is dropped."""
    hashed = (docs.withColumn("rows", F.when(F.col("common").isNotNull(), F.split("text", "\n", -1)))
              .withColumn("hashes", F.transform("rows", _line_hash))
              .withColumn("found", F.array_intersect("hashes", "common")))
    left = F.filter("rows", lambda line, i: ~F.array_contains("found", F.get("hashes", i)))
    return (hashed.withColumn("clean", F.when(F.size("found") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
            .drop("common", "rows", "hashes", "found"))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
            most: int = MOST_DOCUMENTS, share: float = MOST_SHARE, least_left: int = LEAST_LEFT) -> DataFrame:
    """Per row of ``docs``: its measures, n_boilerplate_words, base_failed, kept and the text without boilerplate.

    The measures are those of the whole text. A null text counts as empty and
    fails; documents without a host share one. Repeated rows are judged alike.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = stored(boilerplate(read, most, share), "boilerplate")
    cleaned = without_lines(read.join(common, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("host", "of_host"))
    words_left = F.when(F.col("clean") == F.col("text"), F.col("n_words")).otherwise(
        F.size(F.regexp_extract_all("clean", F.lit(WORD), F.lit(0))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (text_measures(cleaned).withColumn("n_boilerplate_words", F.col("n_words") - words_left)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * (F.col("n_words") - F.col("n_boilerplate_words")) >= least_left * F.col("n_words")))
            .drop("text").withColumnRenamed("clean", "text")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words",
                    "base_failed", "kept", "text"))
