"""Phrase collocations, counted by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle.  Single words count
from the first scan on.  A longer phrase joins in as soon as both phrases one word
shorter that it contains have been seen often enough, and leaves after one full
cycle, when every shard has been counted once.  So several lengths are counted in
one scan, and phrases with a rare part are never counted at all.

Each task learns which phrases were frequent, and since which scan, from a table of
one byte per slot that phrases are hashed to.  Its size is fixed.  Two phrases in
one slot can only make a phrase join early, which costs time but leaves its count
exact: a cycle may begin at any scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martlet.llm.storage import Scratch, stored, table

LONGEST = 5
SHARDS = 4
SLOTS = 1 << 23  # bytes that each scan sends to every executor
LEAST = 100
BEST = 2000

_NEVER = 255
_CHUNK_BYTES = 4 << 20  # text in which a task counts phrases at once

# Texts are cut into pieces at .,;:!? and line ends, into words at blanks and tabs.
# 0xFF occurs in no UTF-8 text; here it marks the cuts.
_CUT = b"\xff"
_CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         _CUT * 10 + b" abcdefghijklmnopqrstuvwxyz")


def _chunk(lang: str, texts: list[bytes], shard: int) -> pa.RecordBatch:
    """Texts as numbers: their distinct words and each word's place among them (-1: a cut)."""
    said = _CUT.join(texts).replace(_CUT, b" " + _CUT + b" ").split()
    words = pa.array([_CUT, *said], pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy()[1:] - 1
    known = words.dictionary[1:]
    return pa.RecordBatch.from_pydict({
        "lang": [lang], "words": pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), known),
        "codes": [codes.astype(np.int32).tobytes()], "n": [int((codes >= 0).sum())],
        "shard": pa.array([shard], pa.int32())})


def _chunks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The texts of one task in chunks of one language each."""
    shard = TaskContext.get().partitionId()
    waiting: dict[str, tuple[list[bytes], int]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            texts, size = waiting.get(lang, ([], 0))
            texts.append(text.translate(_CLEAN))
            waiting[lang] = texts, size + len(text)
            if waiting[lang][1] >= _CHUNK_BYTES:
                shard += 1
                yield _chunk(lang, waiting.pop(lang)[0], shard % shards)
    for lang, (texts, _) in waiting.items():
        shard += 1
        yield _chunk(lang, texts, shard % shards)


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object)) ^ pd.util.hash_array(np.array([lang.encode()], object))


def _longer_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word."""
    return (phrases * np.uint64(0x9E3779B97F4A7C15)) ^ (phrases >> np.uint64(29)) ^ words


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)


def _phrase_slots(batches: Iterator[pd.DataFrame], slots: int) -> Iterator[pd.DataFrame]:
    """The slots of phrases (lang, phrase, length), hashed as the scans do."""
    for batch in batches:
        for (lang, length), phrases in batch.groupby(["lang", "length"])["phrase"]:
            words = [word for phrase in phrases for word in phrase.encode().split(b" ")]
            hashes = _word_hashes(lang, words).reshape(-1, length)
            whole = hashes[:, 0]
            for at in range(1, length):
                whole = _longer_hashes(whole, hashes[:, at])
            yield pd.DataFrame({"slot": np.unique(_slots(whole, slots))})


def _counts(lang: str, words: pa.Array, codes: np.ndarray, since: np.ndarray, scan: int, shards: int,
            longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in one chunk that take part in this scan.

    ``since`` holds for each slot the scan after which its phrases were frequent.
    """
    single = _word_hashes(lang, words.to_pylist())
    number = codes.astype(np.int64)  # of the phrase that starts at each word, -1: none
    joined = np.zeros(len(words), np.int64)  # the scan at which each phrase joined in
    hashes, text = single, words
    for length in range(1, longest + 1):
        counting = np.flatnonzero((joined <= scan) & (scan < joined + shards))
        if len(counting):
            counts = np.bincount(number[number >= 0], minlength=len(joined))[counting]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(counting)), "phrase": text.take(pa.array(counting)).cast(pa.string()),
                "length": pa.array(np.full(len(counting), length, np.int32)),
                "joined": pa.array(joined[counting].astype(np.int32)), "a": pa.array(counts)})
        frequent = since[_slots(hashes, len(since))].astype(np.int64)
        frequent = np.where(frequent == _NEVER, scan, np.maximum(frequent, joined))
        # A longer phrase starts where this word and the next start frequent ones.
        known = (number >= 0) & (frequent[number] < scan) if len(frequent) else np.zeros(len(number), bool)
        at = np.flatnonzero(known[:-1] & known[1:])
        if not len(at) or length == longest:
            return
        last = codes[at + length]
        _, place, found = np.unique(number[at] * len(words) + last, return_index=True, return_inverse=True)
        shorter, rest, last = number[at[place]], number[at[place] + 1], last[place]
        joined = np.maximum(frequent[shorter], frequent[rest]) + 1
        hashes = _longer_hashes(hashes[shorter], single[last])
        text = pc.binary_join_element_wise(text.take(pa.array(shorter)), words.take(pa.array(last)), b" ")
        number = np.full(len(codes), -1, np.int64)
        number[at] = found


def frequent_phrases(texts: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS,
                     slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences in their language.

    ``texts`` has lang (null: ``und``) and text (null: empty); other columns are
    ignored and repeated rows count each time.  Returns (lang, phrase, length, a),
    where ``a`` counts all occurrences within pieces, overlaps included, and
    (lang, n) with the number of words.  Where millions of phrases are frequent,
    more ``slots`` save work; the result is the same.
    """
    spark = texts.sparkSession
    rows = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with Scratch(spark) as scratch:
        chunks = scratch.stored(rows.mapInArrow(
            lambda batches: _chunks(batches, shards),
            "lang string, words array<binary>, codes binary, n long, shard int"), "chunks", "shard")
        since = np.full(slots, _NEVER, np.uint8)
        waiting, complete = None, []
        scan = last = -1  # ``last``: the last scan after which longer phrases could join in
        while scan < last + shards:
            scan += 1
            sent = spark.sparkContext.broadcast(since)

            def count(batches: Iterator[pa.RecordBatch], sent=sent, scan: int = scan) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for lang, words, codes in zip(batch["lang"], batch["words"], batch["codes"]):
                        yield from _counts(lang.as_py(), words.values, np.frombuffer(codes.as_py(), np.int32),
                                           sent.value, scan, shards, longest)

            found = (chunks.where(F.col("shard") == scan % shards).select("lang", "words", "codes")
                     .mapInArrow(count, "lang string, phrase string, length int, joined int, a long")
                     .withColumn("frequent", F.lit(None).cast("int")))
            if waiting is not None:
                found = found.unionByName(waiting)
            total = found.groupBy("lang", "phrase", "length", "joined").agg(
                F.sum("a").alias("a"), F.coalesce(F.min("frequent"), F.when(F.sum("a") >= least, scan)).alias("frequent"))
            ends = F.col("joined") + shards - 1
            counted = scratch.stored(total.where((ends > scan) | F.col("frequent").isNotNull()), "counts")
            new = counted.where((F.col("frequent") == scan) & (F.col("length") < longest))
            # At most one number per slot reaches the driver.
            filled = new.select("lang", "phrase", "length").mapInPandas(
                lambda batches: _phrase_slots(batches, slots), "slot long").distinct().toPandas()["slot"].to_numpy(int)
            sent.destroy()
            if len(filled):
                last = scan
                since = since.copy()
                since[filled[since[filled] == _NEVER]] = scan
            complete.append(counted.where(ends == scan).select("lang", "phrase", "length", "a"))
            waiting = counted.where(ends > scan)
        whole = complete[0]
        for part in complete[1:]:
            whole = whole.unionByName(part)
        return stored(whole, "phrases"), stored(chunks.groupBy("lang").agg(F.sum("n").alias("n")), "words")


def collocations(texts: DataFrame, least: int = LEAST, best: int = BEST, longest: int = LONGEST,
                 covered: int = 100) -> DataFrame:
    """The ``best`` collocations of each language of ``texts`` (lang, text).

    A phrase scores floor(1000 * a * n / (l * r)), where it is cut in two with
    counts ``l`` and ``r``; of all cuts the lowest score counts (ties: the first).
    Phrases that lie within a longer one with at least ``covered`` percent of their
    occurrences are left out.  Ties in score go to the more frequent phrase, then to
    the first by its bytes.  Rows: lang, rank, phrase, a, l, r, n, score.  A table
    without frequent phrases gives none.  See :func:`frequent_phrases` for nulls.
    """
    phrases, sizes = frequent_phrases(texts, least, longest)
    long_ones = phrases.where("length > 1")
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("found"))
    cuts = (long_ones.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - length)"))
            .join(parts.withColumnsRenamed({"part": "left", "found": "l"}), ["lang", "left"])
            .join(parts.withColumnsRenamed({"part": "right", "found": "r"}), ["lang", "right"])
            .join(sizes, "lang"))
    # Products pass 64 bits, so they are taken as decimals; ``div`` cuts off.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(17, 0)) AS DECIMAL(20, 0)) * CAST(n AS DECIMAL(17, 0))"
                   " div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    inner = F.expr("flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), "
                   "start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    within = (long_ones.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(within, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(table(spark, sf_dir, "documents").select("lang", "text"))
