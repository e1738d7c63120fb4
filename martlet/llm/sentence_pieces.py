"""SentencePiece encoding and decoding as Spark work that moves no text.

Every task encodes the words of its own documents, each distinct word once, so
nothing is shuffled however often words occur.  All substrings of a word up to the
longest piece are looked up in the table of pieces; the matches are the edges of the
word's lattice.  A fold over the edges then picks the pieces.  For the byte-pair
vocabularies supported here it repeats the merges of their training order (highest
score first, leftmost on ties), as the library does; a best path through the lattice
would give other pieces.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from martlet.llm.storage import stored, table
from martlet.llm.token_ids import tokenizer_file

SPACE = "▁"

# A word has the marked spaces before it; spaces at a text's end are a word of their own.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


_ONLY_BEGINS = float("inf")  # the turn of text that begins a piece but is none


def _processor(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


class WordLattices(dict):
    """Piece ids of words, as little-endian 32-bit integers; a word is encoded when first asked for.

    At most ``remembered`` words of up to 100 characters are kept, so memory stays bounded.
    """

    def __init__(self, model_file: str, remembered: int = 400_000):
        super().__init__()
        model = _processor(model_file)
        self._remembered = remembered
        self._first_byte = model.piece_to_id("<0x00>")
        # Pieces that can match text, and their turns to be merged.
        self._ids = {model.id_to_piece(i): i for i in range(len(model))
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self._turns = {piece[:end]: _ONLY_BEGINS for piece in self._ids for end in range(2, len(piece))}
        self._turns |= {piece: -model.get_score(i) for piece, i in self._ids.items()}

    def __missing__(self, word: str) -> bytes:
        ids = self._fold(word, self._edges(word))
        ids = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) < self._remembered and len(word) <= 100:
            self[word] = ids
        return ids

    def _edges(self, word: str) -> list[tuple[float, int, int]]:
        """(turn, start, end) of every piece of several characters that matches in ``word``."""
        find, last, edges = self._turns.get, len(word) + 1, []
        for start in range(last - 2):
            for end in range(start + 2, last):
                turn = find(word[start:end])
                if turn is None:  # no piece begins like this
                    break
                if turn != _ONLY_BEGINS:
                    edges.append((turn, start, end))
        return edges

    def _fold(self, word: str, edges: list[tuple[float, int, int]]) -> list[int]:
        """Ids of the parts that are left when each edge in turn has joined the two parts that it spans.

        A piece was trained from two pieces of higher scores, so that one pass by
        falling score finds every merge when its turn comes.  A character without a
        piece becomes its UTF-8 bytes.
        """
        size = len(word)
        part_end = [*range(1, size + 1), 0]  # of the part that starts here; 0 inside a part
        edges.sort()
        for _, start, end in edges:
            middle = part_end[start]
            if middle and middle < end and part_end[middle] == end:
                part_end[start], part_end[middle] = end, 0
        ids, start = [], 0
        while start < size:
            end = part_end[start]
            piece = word[start:end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._first_byte + code for code in piece.encode("utf-8")]
            start = end
        return ids


@functools.cache
def _shared_lattices(model_file: str) -> WordLattices:
    """The words of ``model_file``, kept for all tasks of a process."""
    return WordLattices(model_file)


def _without_repeats(texts: DataFrame) -> DataFrame:
    """Rows (doc_id, text), repeated ones once; only texts that repeat are shuffled."""
    keyed = texts.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = stored(keyed.groupBy("_row").count().where("count > 1").select("_row"), "repeated")
    return keyed.join(repeated, "_row", "left_anti").unionByName(
        keyed.join(repeated, "_row", "left_semi").dropDuplicates(["doc_id", "text"])).drop("_row")


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, text_hash and ``ids`` of every text of ``docs`` (doc_id, text).

    Null and empty texts have no ids; fully repeated rows give one row.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _shared_lattices(model_file)
        for batch in batches:
            found = [b"".join(map(words.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else b""
                     for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), ids],
                                             ["doc_id", "text_hash", "ids"])

    texts = _without_repeats(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    hashed = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(encoded, hashed.drop("text").schema.add("ids", ArrayType(IntegerType())))


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of ids.  A mark for a space in the original text becomes a space."""
    model = _processor(model_file)

    def code(i: int) -> str:
        if model.is_byte(i):
            return model.id_to_piece(i)[3:5]
        if model.is_control(i):
            return ""
        return model.id_to_piece(i).replace(SPACE, " ").encode("utf-8").hex()

    codes = F.split(F.lit(",".join(map(code, range(len(model))))), ",")  # folded to one constant array
    whole = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(codes, i)), "")), "UTF-8")
    return F.substring(whole, 2, 2 ** 31 - 1)  # without the space put before every text


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    return encode(table(spark, sf_dir, "documents"), model_file).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids",
        (F.xxhash64(decoded(F.col("ids"), model_file)) == F.col("text_hash")).alias("decodes"))
