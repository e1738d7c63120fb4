"""Shards of nearly equal size that keep equal texts together.

Size-weighted samples of the keys give the borders of many small ranges.  The
ranges are laid out one after the other and cut where a shard is full, so a
range that turned out too heavy is divided between shards.  Texts with so many
copies that they would unbalance a shard are placed first, largest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martlet.llm.storage import stored, table

SHARDS = 16
_RANGES_PER_SHARD = 16
_SAMPLES_PER_RANGE = 16
_LARGE = 64  # a group over 1/64 of a shard is placed on its own


def document_keys(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), checksum and key of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))


def _place_large(parts: list, shards: int, total: int) -> tuple[list, list[float]]:
    """Shard of every part of the large groups, and the room left in each shard.

    A group that fits into a shard stays whole; a larger one is spread by parts.
    """
    share, load = total / shards, [0] * shards
    groups: dict[int, list] = {}
    for row in parts:
        groups.setdefault(row.key, []).append(row)
    units = []
    for rows in groups.values():
        whole = sum(row.bytes for row in rows) <= share
        units += [rows] if whole else [[row] for row in rows]
    placed = []
    for unit in sorted(units, key=lambda rows: (-sum(r.bytes for r in rows), rows[0].key, rows[0].part)):
        shard = min(range(shards), key=lambda i: (load[i], i))
        load[shard] += sum(row.bytes for row in unit)
        placed += [(row.key, row.part, shard) for row in unit]
    return placed, [max(0.0, share - x) for x in load]


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (doc_id, size, key and more) with ``shard`` and ``slot``.

    Shards hold nearly equal sums of ``size``; rows of one key share a shard
    unless they exceed it.  Slots number the rows of a shard from 0 without
    gaps.  An empty table gives an empty result; rows that repeat a doc_id count
    one by one.  Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    keys = ["doc_id", "size", "key"]
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    # Other columns travel in a struct, where their names can't clash with those used here.
    others = [name for name in kept if name not in keys]
    rows = stored(rows.select(*keys, F.struct(F.lit(0).alias("key"), *others).alias("others")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    least = max(1, total // (shards * _LARGE))

    # At most shards * 64 groups can be this large, and twice as many parts.
    large = (rows.groupBy("key").agg(F.sum("size").alias("group_size")).where(F.col("group_size") > least)
             .withColumn("parts", F.ceil(F.col("group_size") / least).cast("int")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    marked = stored(rows.join(F.broadcast(large), "key", "left").withColumn("part", part), "groups")
    placed, room = _place_large(
        marked.where("part is not null").groupBy("key", "part").agg(F.sum("size").alias("bytes")).collect(),
        shards, total)
    fixed = spark.createDataFrame(placed, "key long, part int, shard int")
    apart = marked.join(F.broadcast(fixed), ["key", "part"]).withColumn(
        "stretch", F.xxhash64("key", "part"))

    small = marked.where("part is null")
    rest = max(1.0, sum(room))
    wanted = shards * _RANGES_PER_SHARD * _SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = [row.key for row in small.where(chance < F.col("size") * F.lit(wanted / rest))
              .select("key").orderBy("key").collect()]
    borders = sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))
    border = F.array(*map(F.lit, borders)) if borders else F.array().cast("array<long>")
    ranged = small.withColumn("stretch", F.size(F.filter(border, lambda b: b <= F.col("key"))).cast("long"))

    sizes = sorted((row.stretch, row.bytes) for row in
                   ranged.groupBy("stretch").agg(F.sum("size").alias("bytes")).collect())
    starts, at = [], 0
    for stretch, size in sizes:
        starts.append((stretch, at))
        at += size
    ends, end = [], 0.0
    for space in room[:-1]:
        end += space * at / rest
        ends.append(end)
    in_order = Window.partitionBy("stretch").orderBy("key", "doc_id")
    ends = F.array(*map(F.lit, ends)) if ends else F.array().cast("array<double>")
    before = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    cut = (ranged.join(F.broadcast(spark.createDataFrame(starts, "stretch long, first long")), "stretch")
           .withColumn("before", F.col("first") + before)
           .withColumn("group_start", F.min("before").over(Window.partitionBy("stretch", "key")))
           .withColumn("shard", F.size(F.filter(ends, lambda e: e <= F.col("group_start"))).cast("int")))

    names = [*rows.columns, "stretch", "shard"]
    ready = stored(apart.select(names).union(cut.select(names)), "sharded")
    # One row per stretch and shard: bounded by the numbers above.
    counts = ready.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "stretch", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("stretch")) - F.col("n")).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("key", "doc_id"))
    return (ready.withColumn("number", number).join(F.broadcast(offsets), ["shard", "stretch"])
            .select(*[name if name in keys else F.col("others")[name].alias(name) for name in kept],
                    "shard", (F.col("offset") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    return balanced_shards(document_keys(table(spark, sf_dir, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
