"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of all vectors are dealt into lists of neighbouring components, so
a list knows one part of every score.  First each list names its best entries for
each query; their whole scores give a cutoff that the query's best k surely reach.
A score of at least the cutoff needs a part of at least the cutoff divided by the
number of lists, so second each list offers just the entries that reach this.
Third the scores of these are completed, and those below the cutoff are dropped.

Rows are cut into tiles that hold all lists, and a tile meets a block of queries in
one matrix product for each list.  Entries are offered and completed inside the tile,
which passes on only its best k for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martlet.llm.storage import Scratch, stored, table

LISTS = 2
_TILE_ROWS = 4096
_TILE_QUERIES = 1024
_EVERYTHING = -(1 << 60)  # a cutoff that every score reaches

_TILES_SCHEMA = "tile int, ids binary, parts array<binary>"


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if any is null or not finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _tile(key: str, size: int, count: int) -> Column:
    """Which of the tiles of about ``size`` rows each of ``count`` rows belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(count // size + 1)).cast("int")


def _tiles(rows: DataFrame, size: int, count: int, lists: int) -> DataFrame:
    """Rows (id, numbers) as matrices of about ``size`` rows, each cut into lists."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        widest = max(map(len, group["numbers"]))
        numbers = np.zeros((len(group), widest), np.int64)
        for at, row in enumerate(group["numbers"]):
            numbers[at, :len(row)] = row
        parts = [np.ascontiguousarray(numbers[:, at::lists]) for at in range(lists)]
        return pd.DataFrame({"tile": group["tile"].iloc[0], "ids": group["id"].to_numpy(np.int64).tobytes(),
                             "parts": [[part.tobytes() for part in parts]]})

    return rows.withColumn("tile", _tile("id", size, count)).groupBy("tile").applyInPandas(pack, _TILES_SCHEMA)


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Products of two integer matrices, in floating point where that is exact."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    if largest < 2 ** 53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    return queries @ rows.T


def _matrices(parts: list[bytes], count: int) -> list[np.ndarray]:
    return [np.frombuffer(part, np.int64).reshape(count, len(part) // 8 // count) for part in parts]


def _meet(queries: DataFrame, rows: DataFrame, choose, row_count: int) -> DataFrame:
    """Entries (query, id, score) that ``choose`` takes from each tile's partial scores.

    Each tile of ``rows`` meets one block of ``queries`` after the other.
    """
    left = queries.select(F.col("ids").alias("queries"), F.col("parts").alias("query_parts"), "cutoffs",
                          F.explode(F.sequence(F.lit(0), F.lit(row_count // _TILE_ROWS))).alias("tile"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in batch.itertuples():
                asked, ids = np.frombuffer(at.queries, np.int64), np.frombuffer(at.ids, np.int64)
                parts = [_partial_scores(*pair) for pair in zip(_matrices(at.query_parts, len(asked)),
                                                                _matrices(at.parts, len(ids)))]
                cutoffs = None if at.cutoffs is None else np.frombuffer(at.cutoffs, np.int64)
                one, two, scores = choose(parts, cutoffs, ids)
                yield pd.DataFrame({"query": asked[one], "id": ids[two], "score": scores})

    # Blocks are repeated for every tile, which size estimates miss: never gather them in one place.
    return left.hint("merge").join(rows, "tile").mapInPandas(compare, "query long, id long, score long")


def _best(found: DataFrame, k: int, *keys: str, score: str = "score") -> DataFrame:
    """The ``k`` highest scores of each key, ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_of_tile(one: np.ndarray, two: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` highest scores of each query among entries (query, row), ties to the smaller id."""
    order = np.lexsort((ids[two], -scores, one))
    one, two, scores = one[order], two[order], scores[order]
    place = np.arange(len(one)) - np.searchsorted(one, one)
    return one[place < k], two[place < k], scores[place < k]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, lists: int = LISTS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows that score highest for each query.

    ``vectors`` has vec_id and numbers, an array of longs; ``is_query`` says which
    rows are queries as well.  The score is the inner product, a long; a shorter
    vector counts as if it went on with zeros.  A query never finds its own vec_id;
    ties go to the smaller vec_id.  Rows without vec_id or numbers take no part, and
    of rows with one vec_id the smallest vector does.  Other columns are ignored.

    Of equal vectors only the ``k + 1`` smallest ids can be in a result, and equal
    queries are searched once, so copies cost nothing.
    """
    wanted = k + 1  # the query's own row may be among them
    with Scratch(vectors.sparkSession) as scratch:
        rows = scratch.stored(
            vectors.where("vec_id IS NOT NULL AND numbers IS NOT NULL").withColumn("is_query", is_query)
            .groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.min("numbers").alias("numbers"), F.first("is_query").alias("is_query")), "vectors")
        copies = Window.partitionBy("numbers").orderBy("id")
        candidates = scratch.stored(rows.select("id", "numbers").withColumn("copy", F.row_number().over(copies))
                                    .where(F.col("copy") <= wanted).drop("copy"), "candidates")
        queries = scratch.stored(rows.where("is_query").groupBy("numbers").agg(F.min("id").alias("id")), "queries")
        query_count, row_count = queries.count(), candidates.count()
        tiles = scratch.stored(_tiles(candidates, _TILE_ROWS, row_count, lists), "tiles")
        blocks = scratch.stored(_tiles(queries.select("id", "numbers"), _TILE_QUERIES, query_count, lists), "asked")

        def first_entries(parts: list[np.ndarray], _, ids: np.ndarray):
            named = np.zeros(parts[0].shape, bool)
            count = min(wanted, len(ids))
            for part in parts:
                np.put_along_axis(named, np.argpartition(-part, count - 1, axis=1)[:, :count], True, axis=1)
            one, two = np.nonzero(named)
            return _best_of_tile(one, two, sum(part[one, two] for part in parts), ids, wanted)

        named = _meet(blocks.withColumn("cutoffs", F.lit(None).cast("binary")), tiles, first_entries, row_count)
        cutoffs = _best(named, wanted, "query").groupBy("query").agg(
            F.when(F.count("*") == wanted, F.min("score")).otherwise(_EVERYTHING).alias("cutoff"))

        # Each block of queries takes its own cutoffs along.
        def in_order(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            cutoff = pd.Series(found["cutoff"].to_numpy(), found["query"])
            ids = np.frombuffer(block["ids"].iloc[0], np.int64)
            return block.assign(cutoffs=[cutoff[ids].to_numpy(np.int64).tobytes()])

        sent = scratch.stored(blocks.groupBy("tile").cogroup(
            cutoffs.withColumn("tile", _tile("query", _TILE_QUERIES, query_count)).groupBy("tile")).applyInPandas(
            in_order, _TILES_SCHEMA + ", cutoffs binary"), "sent")

        def sufficient(parts: list[np.ndarray], cutoffs: np.ndarray, ids: np.ndarray):
            share = -(-cutoffs // lists)[:, None]
            one, two = np.nonzero(np.logical_or.reduce([part >= share for part in parts]))
            scores = sum(part[one, two] for part in parts)
            enough = scores >= cutoffs[one]
            return _best_of_tile(one[enough], two[enough], scores[enough], ids, wanted)

        best = _best(_meet(sent, tiles, sufficient, row_count), wanted, "query").select("query", "id", "score")
        asked = rows.where("is_query").select(F.col("id").alias("query_id"), "numbers").join(
            queries.withColumnRenamed("id", "query"), "numbers").select("query_id", "query")
        found = _best(asked.join(best, "query").where("id != query_id"), k, "query_id")
        return stored(found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"),
                                   "score"), "top")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest scores of every fiftieth embedding against all others."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("numbers"))
    return top_scores(vectors, F.col("vec_id") % 50 == 0)
