"""I-Match fingerprints of documents that survive edits.

Very common terms say little about a text and unique ones are often typing
errors, so only terms in a band of inverse document frequency are kept.  Random
subsets of this lexicon each give one hash over the text's terms in them.  The
subsets are so thin that a text has about one term in each; an edit therefore
changes some of the hashes and leaves the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from martlet.llm.storage import Scratch

SUBSETS = 32
MOST_SHARE = 0.02  # terms in more of the texts are too common


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case; none for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def text_key(text: Column) -> Column:
    """Key by which equal texts are counted once; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def outside_lexicon(docs: DataFrame, scratch: Scratch, most_share: float = MOST_SHARE) -> tuple[Column, DataFrame]:
    """The terms of ``docs`` (text) outside the frequency band: common ones and those of one text.

    Document frequencies are exact and cover all of ``docs``, where copies of a
    text count once.  Common terms come as one array that fits any query: at most
    the mean number of terms in a text divided by ``most_share``, however many
    texts there are.  Terms of a single text grow with the input, so they come as
    a table with one row for each text that has any: text_key and ``rare``.  Both
    can be read until ``scratch`` ends.
    """
    texts = docs.select(text_key(F.col("text")).alias("text_key")).distinct().count()
    # Copies are told apart with all terms of a text in one row, which takes half the room of one row each.
    once = (docs.select(text_key(F.col("text")).alias("text_key"), terms(F.col("text")).alias("terms"))
            .groupBy("text_key").agg(F.first("terms").alias("terms")))
    counts = (once.select("text_key", F.explode("terms").alias("term"))
              .groupBy("term").agg(F.count("*").alias("texts"), F.min("text_key").alias("text_key")))
    most = max(texts * most_share, 2)
    outside = scratch.stored(counts.where((F.col("texts") == 1) | (F.col("texts") > most)), "outside-lexicon")
    common = outside.where("texts > 1").agg(F.sort_array(F.collect_list("term"))).scalar()
    return common, outside.where("texts = 1").groupBy("text_key").agg(F.collect_list("term").alias("rare"))


def fingerprint(every: Column, chosen: Column) -> Column:
    """Level and two rows of subset hashes of a text with the terms ``every``.

    ``chosen`` are those of them in the lexicon.  Make it a column of its own first:
    within this expression Spark would look the terms up without compiled code.

    Subsets of level k hold one in 2**k terms of the lexicon.  The level follows
    the number of terms, and the next one is given too, so that texts of
    slightly different lengths can be compared.  A subset without a term of the
    text is null; a text without any terms has level -1.

    Where less than a third of a text's terms are in the lexicon, as in one of
    many near copies, some of its other terms are used too, and all of them from
    a sixth down.  Their share changes gradually and they are chosen by their
    hashes, so a text and its edited copy use much the same ones.
    """
    def sized(kept: Column) -> Column:
        level = F.when(F.size(kept) > 0, F.floor(F.log2(F.size(kept).cast("double"))).cast("int")).otherwise(-1)
        return F.struct(kept.alias("terms"), level.alias("level"), F.pow(F.lit(2.0), level).cast("long").alias("share"))

    def within(kept: Column, seed: Column, share: Column) -> Column:
        return F.filter(kept, lambda t: F.pmod(F.xxhash64(t, seed), share) == 0)

    def subsets(text: Column) -> Column:
        seeds = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        return F.struct(text["level"].alias("level"), (text["share"] * 2).alias("share"),
                        F.transform(seeds, lambda s: within(text["terms"], s, text["share"])).alias("wide"))

    def hashes(text: Column) -> Column:
        def one(kept: Column) -> Column:
            return F.when(F.size(kept) > 0, F.pmod(F.xxhash64(F.sort_array(kept)), F.lit(2 ** 31 - 1)).cast("int"))
        # A thin subset is part of the wide one with the same seed.
        return F.struct(text["level"].alias("level"), F.transform(text["wide"], one).alias("wide"), F.transform(
            text["wide"], lambda kept, seed: one(within(kept, seed, text["share"]))).alias("thin"))

    def with_others(text: Column) -> Column:
        size, chosen = F.size(text["every"]), text["known"]
        others = F.filter(F.array_except(text["every"], text["chosen"]), lambda t: F.pmod(
            F.shiftright(t, 32), F.lit(1024)) * size < (2 * size - 6 * chosen) * 1024)
        return F.when(3 * chosen >= size, text["chosen"]).otherwise(F.concat(text["chosen"], others))

    # A one-element array between two steps keeps the first from being worked out
    # again for every element of the second.
    found = F.array(F.struct(every.alias("every"), chosen.alias("chosen"), F.size(chosen).alias("known")))
    for step in (with_others, sized, subsets, hashes):
        found = F.transform(found, step)
    return F.element_at(found, 1)


def as_text(mark: Column) -> Column:
    """A fingerprint as one string; equal texts have equal strings."""
    def joined(hashes: Column) -> Column:
        return F.array_join(hashes.cast("array<string>"), ",", "-")
    return F.concat_ws(";", mark["level"].cast("string"), joined(mark["wide"]), joined(mark["thin"]))


def likeness(one: Column, two: Column) -> Column:
    """Share of equal subset hashes (0 to 1) at the levels that both have.

    Subsets without terms in both do not count.  Fingerprints more than one level
    apart are unlike; two texts without terms are alike.
    """
    def dice(a: Column, b: Column) -> Column:
        same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
        filled = F.size(F.filter(a, lambda x: x.isNotNull())) + F.size(F.filter(b, lambda x: x.isNotNull()))
        return F.coalesce(2.0 * same / F.nullif(filled, F.lit(0)), F.lit(0.0))

    gap = one["level"] - two["level"]
    return (F.when((one["level"] < 0) & (two["level"] < 0), 1.0)
            .when((one["level"] < 0) | (two["level"] < 0), 0.0)
            .when(gap == 0, dice(F.concat(one["wide"], one["thin"]), F.concat(two["wide"], two["thin"])))
            .when(gap == 1, dice(one["wide"], two["thin"]))
            .when(gap == -1, dice(one["thin"], two["wide"])).otherwise(0.0))
