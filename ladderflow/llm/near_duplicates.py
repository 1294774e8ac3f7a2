"""Near-duplicate documents by an inverted join on bands of min-hash coordinates.

Texts are sets of word shingles. Each coordinate is a minimum over the set, and
two sets of similarity s agree in it with probability s. Coordinates are taken
together in bands, and each band with its values is a token under which
documents are posted:

1. Documents with equal sets are one class from the start.
2. There are so many bands that similar sets agree in one of them, and the bands
   are so wide that sets with little in common, of which a large table has very
   many pairs, hardly ever do. Tokens of a single class are skipped.
3. Per token, classes outside the largest group so far are paired with one picked
   member of it; each keeps the partner it collides with most. A few such rounds
   join large groups of copies at a cost linear in their size.
4. Tokens whose classes are all joined are skipped. The classes under the others
   are gathered around the largest group of each token. Those that agree with all
   others there in too few coordinates are left out, the rest are described by the
   shingles in which they differ from the centre. Classes near the centre are
   linked by that alone; others are paired only with those that differ alike.
   Where only a few classes are gathered, each is paired with those of other groups.
5. Pairs with enough equal coordinates are confirmed on their full shingle sets.

No pair within a group of joined copies is needed after step 3, and no similar
pair between groups is left out in step 4, so the groups are those of all links.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored
from ladderflow.session import cut

# Coordinates that are kept to estimate a similarity, and most of them that are cut into bands.
COORDINATES, BANDED = 48, 256
# Most rounds in which classes are paired with one member of a large group, before all that is left is compared.
TURNS = 2
# Around a group, up to this many classes are compared pair by pair, more through their centre.
FEW = 16
# Most texts from which the centre of a group is taken; any centre gives the same links, a good one fewer pairs.
PICKED = 31
# Log of the size of the table that tells rows apart before they are moved.
SIFTED = 18
# Chance that a pair at exactly the wanted similarity has no equal band, and that it has too few equal coordinates.
MISS = 5e-6

_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2 ** 31, BANDED, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2 ** 32, BANDED, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio as a 64-bit fraction


def fewest_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The largest m for which fewer than m of ``coordinates`` agree with a chance of at most ``miss``."""
    total = 0.0
    for m in range(coordinates + 1):
        total += math.comb(coordinates, m) * similarity ** m * (1 - similarity) ** (coordinates - m)
        if total > miss:
            return max(1, m)
    return coordinates


def band_shape(similarity: float, coordinates: int = BANDED, miss: float = MISS) -> tuple[int, int]:
    """Number and width of the widest bands of which one at least is equal, but for a chance of at most ``miss``.

    All bands together have at most ``coordinates`` coordinates. Where bands of one would need more, there are as many as that.
    """
    shape = coordinates, 1
    for width in range(1, coordinates + 1):
        unequal = 1 - similarity ** width
        if unequal == 0:
            count = 1
        else:
            count = math.ceil(math.log(miss) / math.log(unequal)) if unequal < 1 else coordinates + 1
        if count * width > coordinates:
            break
        shape = count, width
    return shape


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words of a text.

    Words are what stands between ASCII white space, A-Z in lower case. A text
    with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(each))
    run = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        run = (run ^ (run >> np.uint64(31))) * _MIX + each[i:len(each) - width + 1 + i]
    run ^= run >> np.uint64(29)
    return np.unique(run * _MIX)


def minima(found: np.ndarray, coordinates: int) -> np.ndarray:
    """The minimum per coordinate of a set that is not empty."""
    found = (found >> np.uint64(32)).astype(np.uint32)
    factors, shifts = _FACTORS[:coordinates, None], _SHIFTS[:coordinates, None]
    least = np.full(coordinates, 2 ** 32 - 1, np.uint32)
    for start in range(0, len(found), 1 << 11):
        hashed = found[None, start:start + (1 << 11)] * factors
        hashed += shifts
        least = np.minimum(least, hashed.min(axis=1))
    return least


def _banded(least: np.ndarray, count: int, width: int) -> np.ndarray:
    """One 32-bit hash per band of ``width`` minima."""
    band = np.zeros(count, np.uint64)
    for column in least[:count * width].reshape(count, width).T:
        band = (band ^ (band >> np.uint64(31))) * _MIX + column
    band ^= band >> np.uint64(29)
    return ((band * _MIX) >> np.uint64(32)).astype(np.uint32)


def _signed(text: Column, words: int, similarity: float) -> Column:
    """Struct of set size, digest of the set, signature and bands (both empty for an empty set)."""
    count, width = band_shape(similarity)

    @F.arrow_udf("n int, digest binary, signature array<int>, bands array<int>")
    def sign(texts: pa.Array) -> pa.Array:
        hashes, sizes, digests, signatures, bands = _WordHashes(), [], [], [], []
        for one in texts:
            found = shingles(one.as_py(), words, hashes)
            least = minima(found, max(COORDINATES, count * width)) if len(found) else None
            sizes.append(len(found))
            digests.append(xxhash.xxh128_digest(found.tobytes()))
            signatures.append(np.zeros(0, np.int32) if least is None else least[:COORDINATES].view(np.int32))
            bands.append(np.zeros(0, np.int32) if least is None else _banded(least, count, width).view(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(signatures, pa.list_(pa.int32())),
             pa.array(bands, pa.list_(pa.int32()))], ["n", "digest", "signature", "bands"])
    return sign(text)


def _similar(left: Column, right: Column, words: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts reach the similarity."""
    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        hashes, out = _WordHashes(), []
        last, last_set = None, None
        for a, b in zip(ones, others):
            b = b.as_py()
            if b != last:  # partners come in runs of the same text
                last, last_set = b, shingles(b, words, hashes)
            found = shingles(a.as_py(), words, hashes)
            common = len(np.intersect1d(found, last_set, assume_unique=True))
            out.append(100 * common >= percent * (len(found) + len(last_set) - common))
        return pa.array(out, pa.bool_())
    return similar(left, right)


def groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is connected with.

    Every node hooks onto its smallest neighbour, chains of hooks are halved
    until they end, and links between different roots go on. Each step is a
    grouping or join of narrow rows, kept in the shared checkpoint folder.
    """
    labels, edges = None, cut(links.where("a <> b").select("a", "b"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = cut(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
        while True:
            above = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            followed = cut(hooks.join(above, "root").select("node", F.col("next").alias("root"),
                                                            (F.col("next") != F.col("root")).alias("moved")))
            hooks = followed.select("node", "root")
            if followed.where("moved").isEmpty():
                break
        if labels is None:
            labels = hooks
        else:
            step = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = cut(labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        ends = edges
        for end in ("a", "b"):
            ends = (ends.join(hooks.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
                    .drop(end).withColumnRenamed(f"{end}_root", end))
        edges = cut(ends.where("a <> b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)


def _joined(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups after further links."""
    if labels is None:
        return groups(links)
    return groups(labels.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def _postings(sets: DataFrame) -> DataFrame:
    """(node, n, token): the bands of each set that it shares with others."""
    tokens = sets.select("node", "n", F.posexplode("bands").alias("at", "value")).select(
        "node", "n", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long") + 2 ** 31).alias("token"))
    common = tokens.groupBy("token").agg(F.count("node").alias("frequency")).where("frequency > 1").select("token")
    return tokens.join(common, "token").select("node", "n", "token")


def _sifted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id may be among those of ``wanted``: all that are, and few of the others.

    A join by id would move every row to tell them apart. The ids are marked
    as hashed bits instead, in at most 2 ** ``SIFTED`` numbers of 64 bits, which every task can hold.
    """
    place, bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - SIFTED), F.xxhash64("doc_id").bitwiseAND(63).cast("int")
    marks = (wanted.select(place.alias("place"), bit.alias("bit"))
             .groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (rows.withColumn("place", place).join(F.broadcast(marks), "place")
            .where(F.getbit("bits", bit) == 1).select(rows.columns))


def _close_in_size(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _mixed(postings: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The postings under tokens with classes of several groups, with their group (root) and the token's largest group."""
    if labels is None:
        placed = postings.withColumn("root", F.col("node"))
    else:
        placed = postings.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = placed.groupBy("token", "root").agg(F.count("node").alias("members"))
    largest = (members.groupBy("token").agg(F.max(F.struct("members", (-F.col("root")).alias("root"))).alias("largest"),
                                            F.count("root").alias("groups"))
               .where("groups > 1").select("token", (-F.col("largest.root")).alias("largest")))
    return cut(placed.join(largest, "token").select("token", "node", "n", "root", "largest"))


def _likely_partners(mixed: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): each class outside a largest group with the one of its picked members that it collides with most."""
    picked = (mixed.where("root = largest").groupBy("token")
              .agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("b"), F.col("n").alias("b_n"))).alias("p"))
              .select("token", "p.b", "p.b_n"))
    return (mixed.where("root <> largest").join(picked, "token").where(_close_in_size("n", "b_n", percent))
            .groupBy(F.col("node").alias("a"), "b").agg(F.count("token").alias("collisions"))
            .groupBy("a").agg(F.max(F.struct("collisions", "b")).alias("best")).select("a", "best.b"))


def _by_size(mixed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The postings around largest groups with at most ``FEW`` classes in all, and those around others."""
    sizes = mixed.groupBy("largest").agg(F.countDistinct("node").alias("classes"))
    sized = stored(mixed.join(sizes, "largest"), "sized")
    return sized.where(F.col("classes") <= FEW).drop("classes"), sized.where(F.col("classes") > FEW).drop("classes")


def _agreeing(mixed: DataFrame, sets: DataFrame, matches: int) -> DataFrame:
    """The postings of classes that agree with other groups around the same largest group in ``matches`` coordinates.

    The coordinates are counted over all those groups together, so a class
    left out here has too few with any single one of them.
    """
    places = mixed.select("largest", "node", "root").distinct()
    values = (places.join(sets.select("node", "signature"), "node")
              .select("largest", "node", "root", F.posexplode("signature").alias("at", "value"))
              .repartition("largest", "at", "value"))
    shared = (values.groupBy("largest", "at", "value").agg(F.min("root").alias("first"), F.max("root").alias("last"))
              .where("first <> last").select("largest", "at", "value"))
    enough = (values.join(shared, ["largest", "at", "value"]).groupBy("largest", "node").agg(F.count("at").alias("agreeing"))
              .where(F.col("agreeing") >= matches).select("largest", "node"))
    return mixed.join(enough, ["largest", "node"], "left_semi")


def _other_partners(mixed: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs of classes under a common token that are not in the same group."""
    outside = mixed.where("root <> largest").select("token", F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("root").alias("a_root"))
    return (outside.join(mixed, "token")
            .where((F.col("a_root") != F.col("root")) & ((F.col("root") == F.col("largest")) | (F.col("a") < F.col("node")))
                   & _close_in_size("a_n", "n", percent))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())


def _centres(places: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(hub, centre, common) from up to ``PICKED`` texts in and as many outside the largest group of a hub.

    ``centre`` has the shingles of more than half of the inner texts; ``common``
    the others that stand in several outer texts, the most frequent last.
    """
    def describe(members: pa.Table) -> pa.Table:
        hashes = _WordHashes()
        inner, outer = [], []
        for text, inside in zip(members["text"], members["inside"]):
            (inner if inside.as_py() else outer).append(shingles(text.as_py(), words, hashes))
        middle = inner or outer  # the members of the group itself may all be left out by now
        found, counts = np.unique(np.concatenate(middle), return_counts=True)
        centre = found[2 * counts > len(middle)]
        found, counts = np.unique(np.concatenate([*outer, centre[:0]]), return_counts=True)
        common = found[np.argsort(counts, kind="stable")][np.count_nonzero(counts == 1):]
        common = common[~np.isin(common, centre)]
        return pa.table({"hub": members["hub"][:1], "centre": pa.array([centre.view(np.int64)], pa.list_(pa.int64())),
                         "common": pa.array([common.view(np.int64)], pa.list_(pa.int64()))})
    inside = F.col("root") == F.col("hub")
    drawn = F.row_number().over(Window.partitionBy("hub", "inside").orderBy(F.xxhash64("node"), "node"))
    picked = places.withColumn("inside", inside).select("hub", "inside", "node", drawn.alias("draw")).where(F.col("draw") <= PICKED)
    return (picked.join(texts, "node").select("hub", "inside", "text")
            .groupBy("hub").applyInArrow(describe, "hub long, centre array<long>, common array<long>"))


def _apart(text: Column, centre: Column, common: Column, words: int, percent: int) -> Column:
    """How many shingles stand in only one of a text and a centre, and the first of them.

    The text's own come first, the common ones among them last, then those of
    the centre. A similar text lacks fewer of them than the returned ones are.
    """
    @F.arrow_udf("size int, first array<long>")
    def apart(texts: pa.Array, centres: pa.Array, commons: pa.Array) -> pa.Array:
        hashes, sizes, firsts = _WordHashes(), [], []
        for one, other, frequent in zip(texts, centres, commons):
            found = shingles(one.as_py(), words, hashes)
            middle, frequent = (x.values.to_numpy().view(np.uint64) for x in (other, frequent))
            own = np.setdiff1d(found, middle, assume_unique=True)
            lacking = np.setdiff1d(middle, found, assume_unique=True)
            ordered = np.concatenate([own[~np.isin(own, frequent)], frequent[np.isin(frequent, own)], lacking])
            sizes.append(len(ordered))
            firsts.append(ordered[:(100 - percent) * len(found) // percent + 1].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(firsts, pa.list_(pa.int64()))], ["size", "first"])
    return apart(text, centre, common)


def _around_centres(mixed: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that need no comparison, and the pairs (a, b) of different groups that do.

    With D the shingles in only one of a set and the centre, two sets of n1 and
    n2 shingles are similar if and only if

        2 * (100 + percent) * |D1 and D2 in common| >= excess1 + excess2,
        excess = (100 + percent) * |D| - (100 - percent) * n.

    So all sets whose excess is made up for by that of the set nearest to the
    centre are linked with it. Any other set must share what the right side asks
    for with a partner, hence one of the first |D| - shared + 1 of each.
    """
    places = stored(mixed.select("node", "n", "root", F.col("largest").alias("hub")).distinct(), "places")
    apart = _apart(F.col("text"), F.col("centre"), F.col("common"), words, percent)
    placed = stored(places.join(texts, "node").join(stored(_centres(places, texts, words), "centres"), "hub")
                    .select("hub", "node", "n", "root", apart.alias("apart")).select("hub", "node", "n", "root", "apart.*")
                    .withColumn("excess", (100 + percent) * F.col("size").cast("long") - (100 - percent) * F.col("n")), "placed")
    nearest = placed.groupBy("hub").agg(F.min(F.struct("excess", "node")).alias("nearest"))
    placed = placed.join(nearest, "hub").withColumn("inside", F.col("excess") + F.col("nearest.excess") <= 0)
    links = placed.where("inside AND node <> nearest.node").select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))

    def needed(other: str) -> Column:  # how many of the first are enough beside a partner of at least this excess
        return F.col("size") + 1 - F.ceil((F.col("excess") + F.col(other)) / (2 * (100 + percent)))
    outermost = placed.where("NOT inside").groupBy("hub").agg(F.min("excess").alias("outside"))
    tokens = stored(placed.join(outermost, "hub").withColumn("few", needed("outside"))
                    .withColumn("many", F.when(F.col("inside"), F.col("few")).otherwise(needed("nearest.excess")))
                    .select("hub", "node", "n", "root", "inside", "few",
                            F.posexplode(F.slice("first", F.lit(1), F.greatest("many", F.lit(0)).cast("int"))).alias("at", "token"))
                    .select("hub", "token", "node", "n", "root", "inside", (F.col("at") < F.col("few")).alias("early")), "apart")
    outside = tokens.where("NOT inside").select("hub", "token", F.col("node").alias("a"), F.col("n").alias("a_n"),
                                                F.col("root").alias("a_root"), F.col("early").alias("a_early"))
    pairs = (outside.join(tokens.where("early"), ["hub", "token"])
             .where((F.col("a_root") != F.col("root")) & (F.col("inside") | (F.col("a_early") & (F.col("a") < F.col("node"))))
                    & _close_in_size("a_n", "n", percent))
             .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
    return links, pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of
    their sets of ``words``-word shingles. component_id is the smallest id
    reachable over links; ``kept`` marks the row with that id. Texts that are
    null, empty or without words have size 0 and no links. Ids are whole
    numbers and identify a document: rows that repeat an id share its group. A
    row without an id is in no group (component_id null) and kept.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    matches = fewest_matches(percent / 100)
    signed = stored(texts.select("doc_id", _signed(F.col("text"), words, percent / 100).alias("set")).select("doc_id", "set.*"), "signed")
    sets = stored(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest")
                  .agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("signature").alias("signature"),
                       F.first("bands").alias("bands")), "sets")
    postings = stored(_postings(sets), "postings")
    signatures = sets.select("node", "signature")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "wanted")
        return stored(_sifted(texts, wanted).join(wanted, "doc_id", "left_semi")
                      .groupBy(F.col("doc_id").alias("node")).agg(F.min("text").alias("text")), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (signatures.select(F.col("node").alias(end), F.col("signature").alias(f"{end}_signature")) for end in ("a", "b"))
        equal = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
        near = stored(pairs.join(a, "a").join(b, "b").where(equal >= matches).select("a", "b"), "pairs")
        # Only texts of pairs with enough equal coordinates are moved.
        compared = texts_of(near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))))
        a, b = (compared.select(F.col("node").alias(end), F.col("text").alias(f"{end}_text")) for end in ("a", "b"))
        return cut(near.join(a, "a").join(b, "b")
                   .where(_similar(F.col("a_text"), F.col("b_text"), words, percent)).select("a", "b"))

    labels, mixed = None, _mixed(postings, None)
    for turn in range(TURNS):
        links = confirmed(_likely_partners(mixed, turn, percent))
        labels = _joined(labels, links)
        outside = mixed.where("root <> largest").select("node").distinct().count()
        mixed = _mixed(postings, labels)
        if 10 * links.count() < outside:  # what is left outside is hardly near its group
            break
    small, large = _by_size(mixed)
    thinned, large = _by_size(_agreeing(large, sets, matches))
    links, pairs = _around_centres(large, texts_of(large), words, percent)
    pairs = pairs.unionByName(_other_partners(small, percent)).unionByName(_other_partners(thinned, percent))
    labels = _joined(labels, links.unionByName(confirmed(pairs.distinct())))

    classes = (sets.select("digest", "node").join(labels, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("root")))
    return (signed.drop("signature", "bands").join(classes, "digest", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
