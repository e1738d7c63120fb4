"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (signs, then a fast Hadamard transform, three
times); its hash is the axis it lies closest to.  Vectors at a small angle
mostly share that axis.  Each vector also enters the bucket of its second
choice, and several independent tables make a miss very unlikely.  Only vectors
that share a bucket are compared, with their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martlet.llm.components import components
from martlet.llm.storage import stored, table

COSINE = 0.9
TABLES = 8
_BUCKET_ROWS = 500  # aimed at when choosing how many rotations make one hash
_BLOCK_ROWS = 1000  # larger buckets are compared block by block


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of rows whose length is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        half *= 2
    return x.reshape(rows, width)


def bucket_codes(vectors: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """Buckets of each row: ``2 ** rotations`` in each table, all distinct."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (tables, rotations, 3, width))
    codes = []
    for number in range(tables):
        choices = []
        for turn in range(rotations):
            x = padded
            for flip in signs[number, turn]:
                x = _hadamard(x * flip)
            both = np.concatenate((x, -x), axis=1)
            choices.append(np.argsort(-both, axis=1, kind="stable")[:, :2])
        for pick in product((0, 1), repeat=rotations):
            code = np.full(len(vectors), number, np.int64)
            for turn, probe in enumerate(pick):
                code = code * 2 * width + choices[turn][:, probe]
            codes.append(code)
    return np.stack(codes, axis=1)


def _unit(values) -> np.ndarray | None:
    """The vector at length 1, or None if it has no direction."""
    if values is None or not len(values):
        return None
    vector = np.array(values, float)
    size = np.linalg.norm(vector / (np.abs(vector).max() or 1.0)) if np.isfinite(vector).all() else 0.0
    return vector / np.abs(vector).max() / size if size > 0 else None


def _compare(left: pd.DataFrame, right: pd.DataFrame | None, cosine: float) -> pd.DataFrame:
    """Links between the rows of two blocks, or within one.

    A pair that shares several buckets counts only in the smallest of them.
    Gives each linked row's number of links and the smallest row it reaches here.
    """
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    units = np.stack([_unit(x) for x in rows["embedding"]])
    codes, bucket = np.stack(rows["codes"].to_numpy()), rows["bucket"].iloc[0]
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    first = len(left) if right is not None else len(rows)
    close = np.triu(units[:first] @ units.T >= cosine, 1) if right is None else units[:first] @ units[first:].T >= cosine
    one, two = np.nonzero(close)
    two = two if right is None else two + first
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    order = np.argsort(ids)
    rank = np.empty(len(rows), np.int64)
    rank[order] = label
    for at in range(0, len(one), 100_000):
        a, b = one[at:at + 100_000], two[at:at + 100_000]
        shared = np.full(len(a), np.iinfo(np.int64).max)
        for column in range(codes.shape[1]):
            code = codes[a, column]
            shared = np.where((codes[b] == code[:, None]).any(axis=1), np.minimum(shared, code), shared)
        mine = shared == bucket
        links += np.bincount(a[mine], copies[b[mine]], len(rows)).astype(np.int64)
        links += np.bincount(b[mine], copies[a[mine]], len(rows)).astype(np.int64)
    while len(one):  # spread the smallest id along the links
        new = rank.copy()
        np.minimum.at(new, one, rank[two])
        np.minimum.at(new, two, rank[one])
        if (new == rank).all():
            break
        rank = new
    linked = np.union1d(one, two)
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "reached": ids[order[rank[linked]]]})


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Rows link if their cosine in double precision is at least ``cosine``.  Vectors
    that are null, empty, zero or hold null or non-finite numbers link with
    nothing; vectors of different lengths do not link.  Equal vectors are compared
    once and counted as often as they occur.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")),
                  "vectors")
    usable = (F.exists("embedding", lambda x: x != 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    distinct = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"),
                                                     F.count("*").alias("copies")), "distinct")
    count = distinct.count()
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    rotations = max(1, round(np.log(max(1, count) / _BUCKET_ROWS) / np.log(2 * max(2, width))))

    @F.pandas_udf("array<long>")
    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for size, part in batch.groupby(batch.map(len)):
                coded = bucket_codes(np.stack([_unit(x) for x in part]), tables, rotations)
                # Vectors of different lengths never meet.
                found.loc[part.index] = pd.Series(list(coded * 4099 + size), index=part.index)
            yield found

    coded = stored(distinct.withColumn("codes", codes("embedding")), "hashed")
    entries = coded.select("vec_id", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / _BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # Every block meets every other and itself once: a row goes to all tasks of its block.
    dealt = (entries.join(sizes, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "bucket", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")).join(coded, "vec_id"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        left = group[group["block"] == low].reset_index(drop=True)
        right = None if low == high else group[group["block"] == high].reset_index(drop=True)
        if right is not None and not (len(left) and len(right)):
            return pd.DataFrame({"vec_id": [], "links": [], "reached": []}).astype("int64")
        return _compare(left, right, cosine)

    found = stored(dealt.groupBy("bucket", "low", "high").applyInPandas(
        compare, "vec_id long, links long, reached long"), "linked")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    folded = (distinct.join(links, "vec_id", "left")
              .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(folded, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_vectors(table(spark, sf_dir, "embeddings"))
