"""Mixing sources to target weights by repeating documents.

Words are summed per source, the targets give each source a repetition rate,
and every document is emitted floor(rate) times plus one more copy with the
probability of the remaining fraction, drawn from a hash of its id. Only the
per-source totals are shuffled or joined; texts stay where they were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import WORD, stored

# Shares of the mix, given in turn to the sources in code-point order.
WEIGHTS = (1, 2, 3)
# No source, and so no document, is repeated more often than this.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Targets for ``totals`` (source, source_size), which together keep the size of the whole.

    Every source gets its weight's share, but at most ``most`` times its own
    size; what is cut off goes to the others by weight until none is above.
    That ends at one level L with target = min(most * size, L * weight). With
    the sources sorted by size per weight, the level that follows from cutting
    off the first k sources is highest at the right k, so L is the maximum.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    before = F.coalesce(F.sum("source_size").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (totals.withColumn("weight", weight)
            .withColumn("level", (F.sum("source_size").over(everywhere) - most * before) / rest)
            .withColumn("target", F.least(most * F.col("source_size").cast("double"),
                                          F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_size", "target"))


def repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Per row of ``docs``: the row itself as struct ``doc``, size, source_size, target and copies.

    A null text has size 0; documents without a source form a source of their
    own. A source without words is not taken at all. Rows with the same id
    (or none) draw the same number, so repeated rows are repeated alike and
    reruns agree. An empty table gives an empty result.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, most), "targets").withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) * F.lit(2.0 ** -53)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
            .select("doc", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``repetitions`` says, with its own columns."""
    return (repetitions(docs, **options)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))
