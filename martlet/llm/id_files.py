"""Token ids of documents in compressed, independently readable blocks.

Documents are sorted by id, tokenized and written as blocks of about a million
ids.  A block holds an index of its documents and their ids coded by
:mod:`martlet.llm.id_codec`; it can be read without any other block.  Spark's
writer commits the blocks, so a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martlet.llm.id_codec import decode_ids, encode_ids
from martlet.llm.storage import fresh_folder, table
from martlet.llm.token_ids import shared_tokenizer, tokenizer_file

END_ID = 2
BLOCK_IDS = 1 << 20
_NO_DOC = -(1 << 63)  # stands for a null doc_id in a block's index


def pack_block(doc_ids: list[int], lengths: list[int], ids: np.ndarray, vocabulary: int) -> bytes:
    """One block: size and checksum of the index, the index, the coded ids."""
    index = zlib.compress(np.array([doc_ids, lengths], "<i8").tobytes())
    return struct.pack("<II", len(index), zlib.crc32(index)) + index + encode_ids(ids, vocabulary)


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a block."""
    size, checksum = struct.unpack_from("<II", block)
    index = block[8:8 + size]
    if zlib.crc32(index) != checksum:
        raise ValueError("the index of a block fails its checksum")
    doc_ids, lengths = np.frombuffer(zlib.decompress(index), "<i8").reshape(2, -1)
    return doc_ids, lengths, decode_ids(block[8 + size:])


def write_id_files(docs: DataFrame, path: str, vocabulary_file: str, vocabulary: int,
                   end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids to ``path`` in doc_id order.

    ``end_id`` closes every document.  A null or empty text has that id only; a
    null doc_id sorts first; rows that repeat a doc_id are written one by one.
    An empty table writes no block.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = shared_tokenizer(vocabulary_file), struct.pack("<I", end_id)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, parts, held = [], [], [], 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"part": [part], "number": [number], "start": [start],
                                 "n_ids": [len(ids)],
                                 "block": [pack_block(doc_ids, lengths, ids, vocabulary)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                parts += (tokenizer.encode(text), end)
                lengths.append(len(parts[-2]) // 4 + 1)
                doc_ids.append(doc_id)
                held += lengths[-1]
                if held >= block_ids:
                    yield block()
                    number, start = number + 1, start + held
                    doc_ids, lengths, parts, held = [], [], [], 0
        if held:
            yield block()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_DOC)).alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, "part int, number int, start long, n_ids long, block binary")
     .write.option("compression", "uncompressed").parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, start, block in zip(batch["part"], batch["start"], batch["block"]):
                doc_ids, lengths, ids = unpack_block(block)
                ends = np.cumsum(lengths)
                raw, begins = ids.tobytes(), ends - lengths
                yield pd.DataFrame({
                    "part": np.full(len(ends), part, np.int32), "doc_id": doc_ids,
                    "start": start + begins, "n_tokens": lengths,
                    "ids": [raw[4 * a:4 * b] for a, b in zip(begins, ends)]})

    files = spark.read.schema("part int, number int, start long, n_ids long, block binary").parquet(path)
    # One row per written partition, so one task can add them up.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    offsets = (files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
               .select("part", before.alias("before")))
    found = files.select("part", "start", "block").mapInPandas(
        documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "part").select(
        F.nullif("doc_id", F.lit(_NO_DOC)).alias("doc_id"),
        (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back and describe
    each document's ids: position, number and checksum."""
    path = fresh_folder(spark, "token-ids")
    write_id_files(table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 50_257)
    return read_id_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
