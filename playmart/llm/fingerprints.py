"""Document fingerprints by consistent weighted sampling.

The terms of a text are its different words, each weighing as much as it has characters
in the whole text: its length times its count. Every term draws gamma variates from its own hash and turns its weight into a sample value,
such that the term with the least value is chosen with a probability proportional to
its weight, and alike in every text that gives it that weight. Terms are dealt into
bins by hash and each bin keeps its least sample, so one pass over the terms fills the
whole signature. Two texts agree in a share of bins that estimates their generalised
Jaccard similarity: the weight of what they share over the weight of what either has.

Rules: equal texts have equal fingerprints; a null text counts as empty; an empty text
has one term, the empty word, and is like other empty texts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.scan import sequence_id

BINS = 64
HALF = 1 << 31


def _uniform(bits: Column, shift: int) -> Column:
    """24 of the bits as a number between 0 and 1, both excluded."""
    return (F.shiftright(bits, shift).bitwiseAND(0xFFFFFF) + F.lit(0.5)) / F.lit(float(1 << 24))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def weighted_samples(terms: Column) -> Column:
    """The least sample of each bin, as sorted numbers: ``terms`` is an array of (term, weight), weight over 0."""
    drawn = F.transform(terms, lambda x: F.struct(
        F.xxhash64(x["term"]).alias("h"), F.xxhash64(x["term"], F.lit(1)).alias("g"),
        F.log(x["weight"]).alias("w")))
    drawn = F.transform(drawn, lambda x: F.struct(
        x["h"], x["w"], _uniform(x["g"], 40).alias("beta"),
        (-F.log(_uniform(x["h"], 0) * _uniform(x["h"], 24))).alias("r"),
        F.log(-F.log(_uniform(x["g"], 0) * _uniform(x["g"], 16))).alias("c")))
    drawn = F.transform(drawn, lambda x: F.struct(
        x["h"], x["beta"], x["r"], x["c"], F.floor(x["w"] / x["r"] + x["beta"]).alias("t")))

    def packed(x: Column) -> Column:
        """Bin, sample value and identity of (term, t) in one number, so that the least in a bin comes first."""
        value = x["c"] - x["r"] * (x["t"] - x["beta"] + 1)
        level = F.greatest(F.lit(0), F.least(F.lit((1 << 29) - 1), F.floor((value + 128) * F.lit(1 << 21))))
        kept = (F.shiftright(x["h"], 8) + x["t"] * F.lit(0x9E3779B)).bitwiseAND((1 << 26) - 1)
        return (F.shiftleft(F.shiftrightunsigned(x["h"], 58), 57).bitwiseAND((1 << 63) - 1)
                .bitwiseOR(F.shiftleft(level.cast("long"), 26)).bitwiseOR(kept))

    least = _bind(F.sort_array(F.transform(drawn, packed)), lambda s: F.filter(
        s, lambda v, i: (i == 0) | (F.shiftright(v, 57) != F.shiftright(F.get(s, i - 1), 57))))
    return F.transform(least, lambda v: F.shiftleft(F.shiftright(v, 57), 26).bitwiseOR(v.bitwiseAND((1 << 26) - 1)))


def counted(words: Column) -> Column:
    """The different words of an array that isn't empty, with their counts: an array of (term, n)."""
    def count(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return _bind(starts, lambda p: F.transform(p, lambda at, k: F.struct(
            F.get(s, at).alias("term"), (F.coalesce(F.get(p, k + 1), F.size(s)) - at).alias("n"))))
    return _bind(F.sort_array(words), count)


def signature(text: Column) -> Column:
    """The signature of a text: one number for each bin that has a term."""
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return weighted_samples(F.transform(counted(words), lambda w: F.struct(
        w["term"].alias("term"), (w["n"] * F.greatest(F.length(w["term"]), F.lit(1))).alias("weight"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins that agree, among those that either signature fills."""
    bins = F.array_union(F.transform(a, lambda v: F.shiftright(v, 26)), F.transform(b, lambda v: F.shiftright(v, 26)))
    return F.size(F.array_intersect(a, b)) / F.size(bins)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text, eight digits for each bin."""
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def _follows(ids: DataFrame) -> DataFrame:
    """For each different id the one ``before`` it, and its ``part``; before the first comes the last, nulls come first."""
    placed = sequence_id(ids, "place", [F.col("id").asc_nulls_first()])
    before = placed.select((F.col("place") % F.lit(max(1, placed.count())) + 1).alias("place"),
                           F.col("id").alias("before"), "part")
    return placed.select("id", "place").join(before, "place").select(F.col("id").alias("after"), "before", "part")


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, and compare: the method's own quality report.

    In the edited copy the last quarter of the characters is replaced by as many from the
    start of the document with the next id (of several with that id, the one whose start
    sorts first). Returns (id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next).

    Which document follows is found from ids and lengths alone. The texts are then
    shuffled once, and of each following document only the characters that the edit needs
    are sent, with its signature.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n, part = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    follows = _follows(texts.groupBy("id").agg(F.max(part).alias("part")))
    # Half the size of the signature's own numbers, and as good for comparing.
    rows = texts.withColumn("own", F.transform(signature(F.col("text")), lambda v: (v - HALF).cast("int")))
    # Both joins by id share one shuffle of the texts; a broadcast would work out the signatures twice.
    heads = (rows.join(follows.hint("merge"), F.col("id").eqNullSafe(F.col("after")))
             .groupBy("before").agg(F.min(F.struct(F.expr("substring(text, 1, part)").alias("text"), "own")).alias("next")))
    both = rows.join(heads.hint("merge"), F.col("id").eqNullSafe(F.col("before")))
    edited = F.concat(F.substring("text", 1, n - part), F.substring("next.text", 1, part))
    both = both.select("id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("after"), edited.alias("edited"))
    both = both.withColumn("changed", signature(F.col("edited")))
    own = F.transform("own", lambda v: v.cast("long") + HALF)
    return both.select(
        F.col("id").alias(id_col), "n_chars", "edited", as_text(own).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(own, F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"))
