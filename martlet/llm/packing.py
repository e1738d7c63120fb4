"""Packing documents into training sequences along a space-filling curve.

Each document becomes a hashed vector of its token ids, projected to a few
dimensions; the Hilbert curve through that space puts alike documents next to
each other.  Documents are range-sorted by their place on the curve and laid
end to end into sequences, so a sequence mixes related texts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from martlet.llm.storage import stored, table
from martlet.llm.token_ids import shared_tokenizer, tokenizer_file

END_ID = 2
SEQUENCE_IDS = 4096
_HASHED, _DIMENSIONS, _BITS = 256, 4, 12
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer ``points`` (rows) below ``2 ** bits``.

    Cells are turned into the curve's frame from the highest bit down, then
    Gray-decoded and interleaved; bits times dimensions must not exceed 63.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            inside = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(inside, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(inside, lower, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> bit & 1
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as arrays of token ids."""
    random = np.random.default_rng(7)
    directions = random.standard_normal((_HASHED, _DIMENSIONS))
    vectors = np.zeros((len(documents), _HASHED))
    for row, ids in zip(vectors, documents):
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        row += np.sqrt(np.bincount((mixed % _HASHED).astype(np.int64), minlength=_HASHED))
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    # A projection is roughly standard normal; this spreads it over 0 to 1.
    spread = 1 / (1 + np.exp(-1.702 * (vectors @ directions)))
    return hilbert_key(np.minimum(spread * (1 << _BITS), (1 << _BITS) - 1), _BITS)


def _in_two_bytes(ids: np.ndarray) -> bytes:
    if len(ids) and ids.max() > 0xFFFF:
        raise ValueError(f"token id {ids.max()} does not fit in 16 bits; use a smaller vocabulary")
    return ids.astype("<u2").tobytes()


def tokenized(docs: DataFrame, vocabulary_file: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, place on the curve and token ids (unsigned 16-bit) of each document."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = shared_tokenizer(vocabulary_file), struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                ids = [np.frombuffer(tokenizer.encode(text) + end, "<u4") for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "place": curve_keys(ids),
                                    "ids": [_in_two_bytes(x) for x in ids]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        tokens, "doc_id long, place long, ids binary")


def _closing_cuts(length: int) -> list[int]:
    """Powers of two, largest first, that add up to ``length``."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int = END_ID,
                   sequence_ids: int = SEQUENCE_IDS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``sequence_ids`` ids.

    One row per piece of a document: doc_id, start and length in the document's
    ids, doc_tokens, sequence_id, offset in the sequence, and the ids.  Every
    sequence is full except the last ones of a partition, whose lengths are
    powers of two, so no sequence needs padding.  Null and empty texts consist of
    ``end_id``; rows that repeat a doc_id are packed one by one; an empty table
    gives no piece.  An id above 65,535 is an error.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, waiting, filled = TaskContext.get().partitionId() << 40, [], 0

        def close(cuts: list[int]) -> list[tuple]:
            """Lay the waiting pieces into sequences of the given lengths."""
            nonlocal sequence
            rows, queue = [], iter(waiting)
            piece = next(queue, None)
            for cut in cuts:
                offset = 0
                while offset < cut:
                    doc_id, start, ids, total = piece
                    taken = ids[:cut - offset]
                    rows.append((doc_id, start, len(taken), total, sequence, offset,
                                 taken.astype("<u4").tobytes()))
                    offset += len(taken)
                    rest = ids[len(taken):]
                    piece = (doc_id, start + len(taken), rest, total) if len(rest) else next(queue, None)
                sequence += 1
            waiting.clear()
            return rows

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch["doc_id"].astype(object), batch["ids"]):
                ids, start = np.frombuffer(raw, "<u2"), 0
                doc_id = None if pd.isna(doc_id) else doc_id
                while start < len(ids):
                    part = ids[start:start + sequence_ids - filled]
                    waiting.append((doc_id, start, part, len(ids)))
                    start, filled = start + len(part), filled + len(part)
                    if filled == sequence_ids:
                        rows += close([sequence_ids])
                        filled = 0
            if rows:
                yield pd.DataFrame(rows, columns=names)
        if filled:
            yield pd.DataFrame(close(_closing_cuts(filled)), columns=names)

    ready = stored(tokenized(docs, vocabulary_file, end_id), "tokenized")
    return (ready.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .mapInPandas(pieces, _PIECES))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids, one row per piece."""
    return with_checksums(pack_documents(
        table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
