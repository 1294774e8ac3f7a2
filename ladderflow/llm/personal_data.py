"""Personal data in text by weak supervision, in built-in expressions only.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers. Looser patterns propose further candidates (spelled-out addresses,
local phone numbers, mistyped cards). Three labelers vote on every candidate:
its strict form (which has no vote on the spelled-out ones), a gazetteer of
endings and prefixes, and cue words before it.
Expectation-maximisation estimates how reliable each labeler is without any
labelled data, and a classifier trained on the resulting probabilities decides
which loose candidates are added. Strict findings always stay.

Texts are read once: what they hold of candidates is kept in a narrow table,
and the model is fitted on counts of the few distinct vote patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

# A match can begin only where its run of characters begins or the last match ended; that finds
# the same matches as without the condition and keeps long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)++",
    "card": r"(?<![0-9.+-])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9-])",
    "phone": r"(?<![0-9.+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
}
# A text without this character or pattern has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}

# Endings and prefixes that real values have.
GAZETTEER = {
    "email": r"(?i)(com|net|org|edu|gov|info|io|de|fr|es|uk|eu|kr|jp|cn|in|br|us|ca|au|ch|at|it|nl|se|pl)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(\+[1-9]|\(?[2-9])",
}
CUES = {
    "email": r"(?i)((e-?)?mail|mailto|contact|write to|correo|courriel)\W*$",
    "ip": r"(?i)(\bip|address|host|server|adresse|direcci.n)\W*$",
    "card": r"(?i)(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\W*(no|number|nr)?\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|cell|fax|telefon|t.l.phone|tel.fono)\W*(no|number|nr)?\W*$",
}
# Probability from which a loose candidate is added.
ACCEPTED = 0.9
ROUNDS = 12
# What is believed of a labeler before any data: how often it votes yes on real and on other candidates,
# and how many candidates that belief weighs.
BELIEF, BELIEF_WEIGHT = (0.8, 0.2), 10

_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Matches of a pattern, left to right without overlap, with positions in code points and the text before."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(done: Column, piece: Column) -> Column:
        start = done["end"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value"),
                        F.substring(piece["gap"], -30, 30).alias("before"))
        return F.when(piece["hit"].isNull(), done).otherwise(
            F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans")))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The checks that a strict match must pass."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _strict(text: Column, kind: str) -> Column:
    present = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike(r"[0-9.\x20-]{7}")
    return F.when(present, F.filter(_located(text, STRICT[kind]), lambda s: _valid(kind, s["value"]))).otherwise(
        F.array().cast(_SPAN))


def _loose(text: Column, kind: str) -> Column:
    return F.when(text.rlike(LOOSE[kind]), _located(text, LOOSE[kind])).otherwise(F.array().cast(_SPAN))


def _votes(spans: str | Column, kind: str, strict: Column) -> Column:
    """Spans with their three votes and their shape, by which the classifier tells them apart."""
    return F.transform(spans, lambda span: _voted(span, kind, strict))


def _voted(span: Column, kind: str, strict: Column) -> Column:
    value = span["value"]
    shape = F.concat(F.when(value.contains(" "), "s").otherwise(""), F.when(value.rlike("[.-]"), "p").otherwise(""),
                     F.when(value.rlike(r"[(\[]"), "b").otherwise(""))
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    strict.cast("int").alias("strict"), value.rlike(GAZETTEER[kind]).cast("int").alias("listed"),
                    span["before"].rlike(CUES[kind]).cast("int").alias("cued"), shape.alias("shape"))


def fit(candidates: DataFrame) -> DataFrame:
    """Probability of being personal data for each distinct (kind, strict, listed, cued, shape).

    ``candidates`` has a row per span. The windows run over the distinct
    patterns, of which there are fewer than 70 a kind.
    """
    labelers = ("strict", "listed", "cued")
    of_kind, of_shape = Window.partitionBy("kind"), Window.partitionBy("kind", "shape")
    n, p = F.col("n"), F.col("p")
    votes = (candidates.groupBy("kind", *labelers, "shape").agg(F.count("start").alias("n"))
             .withColumn("p", 0.1 + 0.8 * F.coalesce(F.col("strict"), (F.col("listed") + F.col("cued")) / 2)))

    def bernoulli(vote: str, weight: Column, belief: float) -> Column:
        voters = F.coalesce(F.sum(F.when(F.col(vote).isNotNull(), weight)).over(of_kind), F.lit(0))
        chance = (F.coalesce(F.sum(weight * F.col(vote)).over(of_kind), F.lit(0)) + BELIEF_WEIGHT * belief) / (voters + BELIEF_WEIGHT)
        return F.when(F.col(vote).isNull(), 1.0).when(F.col(vote) == 1, chance).otherwise(1 - chance)

    def posterior(yes: list[Column], no: list[Column]) -> Column:
        a, b = reduce(Column.__mul__, yes), reduce(Column.__mul__, no)
        return a / (a + b)

    prior = (F.sum(n * p).over(of_kind) + 1) / (F.sum(n).over(of_kind) + 2)
    evidence = ([prior, *(bernoulli(v, n * p, BELIEF[0]) for v in labelers)],
                [1 - prior, *(bernoulli(v, n * (1 - p), BELIEF[1]) for v in labelers)])
    for _ in range(ROUNDS):
        votes = votes.withColumn("p", posterior(*evidence))
    shaped = [(F.sum(w).over(of_shape) + 1) / (F.sum(w).over(of_kind) + 8) for w in (n * p, n * (1 - p))]
    return votes.withColumn("probability", posterior([*evidence[0], shaped[0]], [*evidence[1], shaped[1]]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``base`` (strict findings) and ``spans`` (with those added).

    Both are arrays of (order, start, end, kind), sorted by kind as listed in
    ``KINDS`` and then by start; positions are code points, ends exclusive. A
    null or empty text has none; repeated rows are answered alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), *[_strict(text, k).alias(k) for k in KINDS],
                        *[_loose(text, k).alias(f"loose_{k}") for k in LOOSE])

    def free(span: Column) -> Column:
        return reduce(Column.__and__, [~F.exists(k, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
                                       for k in KINDS])

    found = stored(found.select(
        "doc_id", F.concat(*[_votes(k, k, F.lit(1)) for k in KINDS]).alias("base"),
        F.concat(*[_votes(F.filter(f"loose_{k}", free), k, F.lit(0 if k == "card" else None)) for k in LOOSE]).alias("loose")),
        "candidates")
    candidates = found.select(F.explode(F.concat("base", "loose")).alias("s")).select("s.*")
    key = ("kind", "listed", "cued", "shape")
    # At most a few dozen vote patterns, however many documents there are.
    added = [row.key for row in fit(candidates).where((F.coalesce("strict", F.lit(0)) == 0) & (F.col("probability") >= ACCEPTED))
             .select(F.concat_ws("|", *key).alias("key")).collect()]

    def listed(spans: Column) -> Column:
        order = F.array(*[F.lit(k) for k in KINDS])
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
            s["kind"].alias("kind"))))

    accepted = F.filter("loose", lambda s: F.concat_ws("|", *[s[k] for k in key]).isin(added))
    return found.select("doc_id", listed(F.col("base")).alias("base"), listed(F.concat("base", accepted)).alias("spans"))
