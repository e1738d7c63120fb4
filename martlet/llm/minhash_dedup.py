"""Near-duplicate documents by DartMinHash signatures.

Hashed darts are thrown at the shingles of a text; each dart has a rank and
hits one coordinate of the signature, which keeps the dart of lowest rank.  Two
texts agree in a coordinate with the probability of their (weighted) Jaccard
similarity, and one pass over the darts fills all coordinates.  Texts that
agree in a whole band of coordinates become candidates; their similarity is
then worked out exactly from the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martlet.llm.components import components
from martlet.llm.membership import LikelyMembers
from martlet.llm.storage import Scratch, stored, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5  # a pair at 0.8 shares a band with probability 0.99995
_FEW = 16  # documents of a band that may be compared pair by pair
_DARTS = 400_000  # thrown at once, which bounds the memory of a task
_BLOCK = 500  # documents of a larger band that one task compares with as many others
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * _MIX1
    x = (x ^ x >> np.uint64(27)) * _MIX2
    return x ^ x >> np.uint64(31)


class _Powers:
    """Powers of the hash base and of its inverse, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, length: int) -> None:
        if length > len(self.up):
            self.up, self.down = np.full((2, 1 << int(length).bit_length()), 1, np.uint64)
            self.up[1:], self.down[1:] = _BASE, _BASE_INVERSE
            self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)


_powers = _Powers()


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` words, in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    tokens = (text or "").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    data = np.frombuffer((" ".join(tokens) + " ").encode("utf-8", "surrogatepass"), np.uint8)
    _powers.reach(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers.up[:len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))
    take = min(words, len(tokens))
    first, last = starts[:len(starts) - take + 1], ends[take - 1:]
    return np.unique(_mixed((sums[last] - sums[first]) * _powers.down[first] + (last - first).astype(np.uint64)))


def dart_signature(keys: np.ndarray, weights: np.ndarray | None = None,
                   coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """DartMinHash signature of a weighted set of 64-bit keys.

    Each unit of an element's weight is a region of its own, the last one cut
    where the weight ends.  A region's darts come in the order of their ranks,
    about one per unit of rank, so only darts below the rank at which all
    coordinates are likely to be hit are thrown; the limit doubles until they
    are.  Without weights every element weighs 1.  An empty set has zeros.
    """
    signature = np.zeros(coordinates, np.uint64)
    if weights is None:
        regions, share = keys, None
    else:
        units = np.ceil(weights).astype(np.int64)
        layer = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        regions = _mixed(np.repeat(_mixed(keys), units) + layer.astype(np.uint64) * _STEP)
        share = np.minimum(np.repeat(weights, units) - layer, 1.0)
    if not len(regions):
        return signature
    total = len(regions) if share is None else float(share.sum())
    limit = coordinates * (np.log(coordinates) + 3) / total
    while True:
        darts = int(limit + 6 * np.sqrt(limit) + 6)
        block = max(1, _DARTS // darts)
        thrown = []
        for at in range(0, len(regions), block):
            seeds = regions[at:at + block, None] + np.arange(1, darts + 1, dtype=np.uint64) * _STEP
            dart = _mixed(seeds)
            ranks = np.cumsum(-np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53), axis=1)
            hit = ranks < limit
            if share is not None:
                height = (_mixed(dart + _STEP) >> np.uint64(11)).astype(float) * 2.0 ** -53
                hit &= height < share[at:at + block, None]
            thrown.append((ranks[hit], _mixed(dart[hit])))
        ranks, marks = (np.concatenate(x) for x in zip(*thrown))
        order = np.argsort(-ranks, kind="stable")
        aim = (marks % np.uint64(coordinates)).astype(np.int64)
        signature[:] = 0
        signature[aim[order]] = marks[order] | np.uint64(1)  # the lowest rank is written last
        if signature.all():
            return signature
        limit *= 2


def _signed(docs: DataFrame, similarity_words: int) -> DataFrame:
    """doc_id, key of the whole text, band keys and number of shingles of every document."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position = np.arange(BANDS * BAND_ROWS, dtype=np.uint64) * _STEP
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                sets = [shingles(text, similarity_words) for text in rows["text"]]
                bands = [_mixed(_mixed(dart_signature(keys) + position).reshape(BANDS, BAND_ROWS)
                                .sum(axis=1)).view(np.int64) for keys in sets]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"],
                    "text_key": [int(_mixed(keys).sum().view(np.int64)) for keys in sets],
                    "bands": bands, "size": [len(keys) for keys in sets]})

    return _numbered(docs).mapInPandas(sign, "doc_id long, text_key long, bands array<long>, size int")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")


def _shingle_sets(docs: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """doc_id, size and shingles of the ``wanted`` documents (doc_id, text_key)."""
    members = LikelyMembers(wanted.select("doc_id"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[members.marked(batch["place"].to_numpy())]
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                sets = [shingles(text, words) for text in rows["text"]]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "text_key": [int(_mixed(keys).sum().view(np.int64)) for keys in sets],
                    "size": [len(keys) for keys in sets],
                    "shingles": [(keys >> np.uint64(32)).astype("<u4").tobytes() for keys in sets]})

    # Texts are read again, but only those that may be wanted are worked on and moved.
    sets = _numbered(docs).withColumn("place", members.place(F.col("doc_id"))).mapInPandas(
        gather, "doc_id long, text_key long, size int, shingles binary")
    return (sets.join(wanted, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
            .select("doc_id", "size", "shingles"))


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have at least that Jaccard similarity."""
    @F.pandas_udf("double")
    def jaccard(one: pd.Series, two: pd.Series) -> pd.Series:
        def of(x: bytes, y: bytes) -> float:
            x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
            both = len(np.intersect1d(x, y, assume_unique=False))
            return both / max(1, len(x) + len(y) - both)
        return pd.Series([of(x, y) for x, y in zip(one, two)], dtype=float)

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"), F.col("size").alias("size_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two"), F.col("size").alias("size_b"))
    sized = (pairs.join(one.drop("one"), "a").join(two.drop("two"), "b")
             .where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")).select("a", "b"))
    return (sized.join(one, "a").join(two, "b")
            .where(jaccard("one", "two") >= similarity).select("a", "b"))


def _alike_in_blocks(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join different components of one band's ``members``.

    A band is cut into blocks, and each pair of blocks is one small task.  Only
    links that join something are returned, never all alike pairs.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        ids, block, apart = (group[name].to_numpy() for name in ("doc_id", "block", "apart"))
        component = group["component"].to_numpy().copy()
        every = [np.frombuffer(x, "<u4") for x in group["shingles"]]
        sizes = np.array([len(x) for x in every])
        codes = np.unique(np.concatenate(every), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        inside, found = np.zeros(int(codes.max()) + 1, bool), []
        for row in np.flatnonzero(apart):
            own = codes[ends[row] - sizes[row]:ends[row]]
            inside[own] = True
            both = np.add.reduceat(inside[codes], ends - sizes, dtype=np.int64)
            inside[own] = False
            alike = ((both >= similarity * (sizes + sizes[row] - both)) & (component != component[row])
                     & ((low == high) | (block != block[row])))
            joined, at = np.unique(component[alike], return_index=True)
            found += [(ids[row], other) for other in ids[alike][at]]
            component[np.isin(component, joined)] = component[row]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    dealt = (members.withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "doc_id", "component", "apart", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    return dealt.join(sets, "doc_id").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY,
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and group_id of every document; near-duplicates share a group.

    A group is a connected set of documents whose sets of ``words``-word shingles
    have at least that Jaccard similarity; its id is its smallest doc_id.  Texts
    without words form one group; rows without a doc_id are left out, rows that
    repeat one count once for each text.

    Equal texts are folded first.  In every band the candidates are compared with
    the one that has most companions, usually the text that the others were
    copied from.  Only candidates still apart from it are then compared with the
    rest of their band, in blocks where the band is large.
    """
    with Scratch(docs.sparkSession) as scratch:
        signed = scratch.stored(_signed(docs, words), "signatures")
        first = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
        distinct = (signed.where("size > 0").select("doc_id", "text_key", "bands")
                    .join(first.select(F.col("first_id").alias("doc_id"), "text_key"), ["doc_id", "text_key"])
                    .dropDuplicates(["doc_id", "text_key"]))

        in_band = distinct.select("doc_id", F.posexplode("bands").alias("band", "value")).select(
            "doc_id", F.xxhash64("band", "value").alias("bucket"))
        crowded = in_band.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        members = scratch.stored(in_band.join(crowded, "bucket"), "bands")
        companions = members.groupBy("doc_id").agg(F.sum("members").alias("companions"))
        centres = (members.join(companions, "doc_id").groupBy("bucket")
                   .agg(F.max_by("doc_id", F.struct("companions", -F.col("doc_id"))).alias("centre")))
        led = scratch.stored(members.join(centres, "bucket").select("bucket", "doc_id", "centre"), "centres")
        # Shingles are as large as the texts: only candidates' are gathered.
        wanted = first.withColumnRenamed("first_id", "doc_id").join(members.select("doc_id").distinct(), "doc_id")
        sets = scratch.stored(_shingle_sets(docs, words, wanted), "candidates")

        pairs = led.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
        links = scratch.stored(_alike(pairs, sets, similarity), "alike")

        found = components(links, scratch)
        own = F.coalesce("component", "doc_id")
        placed = led.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "bucket", "doc_id", "centre", own.alias("component"))
        middle = found.select(F.col("node").alias("centre"), F.col("component").alias("middle"))
        placed = placed.join(middle, "centre", "left").select(
            "bucket", "doc_id", "centre", "component", F.coalesce("middle", "centre").alias("middle"))
        placed = scratch.stored(placed.withColumn("apart", F.col("component") != F.col("middle")), "placed")
        open_bands = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.max("apart").alias("some")).where("some")
        left = scratch.stored(placed.join(open_bands, "bucket").select(
            "bucket", "doc_id", "component", "apart", "members"), "apart")
        few, many = left.where(F.col("members") <= _FEW), left.where(F.col("members") > _FEW)
        rest = (few.select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("one"), "apart")
                .join(few.select("bucket", F.col("doc_id").alias("b"), "component", F.col("apart").alias("too")), "bucket")
                .where("a < b and one != component and (apart or too)").select("a", "b").distinct())
        links = links.union(_alike(rest, sets, similarity)).union(_alike_in_blocks(many, sets, similarity))

        groups = components(links, scratch).select(F.col("node").alias("first_id"), F.col("component").alias("group_id"))
        return stored(signed.select("doc_id", "text_key").join(first, "text_key").join(groups, "first_id", "left")
                      .select("doc_id", F.coalesce("group_id", "first_id").alias("group_id")), "groups")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every group of near-duplicates: that with the smallest doc_id.

    Columns stay as they are.  Every row counts by itself, also where rows share
    a doc_id or have none; one without a doc_id is kept only if its whole group
    has none.  Of rows with the same doc_id and text, any one stays.
    """
    # Rows are told apart by their content, so they need not be stored with a number.
    number = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(number.alias("doc_id"), "text"))
    rows = docs.select(number.alias("number"), "doc_id").groupBy("number").agg(
        F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    placed = rows.join(groups.select(F.col("doc_id").alias("number"), "group_id").distinct(), "number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col("number").alias("number"))
    chosen = placed.groupBy("group_id").agg(F.min(order)["number"].alias("chosen"))
    changed = stored(placed.join(chosen, "group_id").where("number != chosen OR copies > 1")
                     .select("number", (F.col("number") == F.col("chosen")).alias("once")), "dropped")
    # Most rows stay and are not moved; only those that may go or repeat are joined.
    members = LikelyMembers(changed.select("number"))
    marked = docs.select(number.alias("number"), F.struct(*docs.columns).alias("row"))
    marked = marked.withColumn("likely", members.likely(F.col("number")))
    doubtful = marked.where("likely").join(changed, "number", "left")
    repeated = doubtful.where("once").groupBy("number").agg(F.first("row").alias("row"))
    return (marked.where("NOT likely").select("row.*").unionByName(doubtful.where("once IS NULL").select("row.*"))
            .unionByName(repeated.select("row.*")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))
