"""Finds secrets in texts: known forms by pattern, others by how random they look.

Three patterns find assigned passwords, access keys and hexadecimal digests.
Every other long run of key characters is judged by two character Markov
models, one of random strings and one of ordinary words and identifiers: where
the first explains the run much better, it is reported as kind ``random``.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martlet.llm.storage import table

KINDS = ("assign", "access", "hex", "random")
SAMPLE_ROWS = 2000  # documents whose words teach the model of ordinary strings
COMMON_WORDS = 20_000  # that the model of ordinary strings learns from
MASK = "[secret removed]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9+/_=-]{8,}")  # of a candidate, beside what a pattern found in it

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_START = len(_ALPHABET)
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))


def _codes(text: str) -> np.ndarray:
    return np.concatenate(([_START], _CODES[np.frombuffer(text.encode("ascii"), np.uint8)]))


def _transitions(samples: list[str]) -> np.ndarray:
    """Log probability of each character after the one before it.

    Rare pairs lean on how common the second character is by itself.
    """
    counts = np.zeros((_START + 1, _START))
    for sample in samples:
        codes = _codes(sample)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    alone = counts.sum(axis=0) + 0.1
    counts += 2 * alone / alone.sum()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


class RandomnessModel:
    """Log-likelihood ratio of random against ordinary, per character."""

    def __init__(self, random_strings: list[str], ordinary: list[str]):
        self.ratio = _transitions(random_strings) - _transitions(ordinary)

    def score(self, text: str) -> float:
        codes = _codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def random_samples(count: int = 3000) -> list[str]:
    """Labelled examples of random strings: uniform draws over usual key alphabets."""
    draw = random.Random(11)
    alphabets = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits,
                 _ALPHABET[:64])
    return ["".join(draw.choices(alphabets[i % 3], k=32)) for i in range(count)]


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, common: int = COMMON_WORDS,
          longest: int = 40) -> RandomnessModel:
    """Teach the model: random draws against the words of a sample of documents.

    The sample is the ``sample_rows`` documents with the smallest hashes of
    doc_id.  Their ``common`` most frequent words of up to ``longest`` letters, and
    pairs joined as in identifiers, are the ordinary strings; anything with a digit in
    it is left out, as it may be a secret.
    """
    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most sample_rows ids are sent to where the texts are; no text moves as a whole.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    plain = F.regexp_replace(F.regexp_replace("text", r"\S*[0-9]\S*", " "), "[^A-Za-z]+", " ")
    words = [row.word for row in rows.select(F.explode(F.split(plain, " ")).alias("word"))
             .where(F.length("word").between(2, longest)).groupBy("word").count()
             .orderBy(F.desc("count"), "word").limit(common).collect()]
    joined = [f"{a}{mark}{b}" for a, b, mark in zip(words, words[1:], "_-/=" * len(words))]
    return RandomnessModel(random_samples(), words + joined + ["0123456789", "2024-01-01", "====", "----"])


def find_secrets(text: str | None, model: RandomnessModel, least: float = 1.0) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in the whole text, in code points.

    ``kind`` is a place in ``KINDS``.  Matches of one pattern never overlap.  The
    other kinds' spans are cut out of a run of key characters, and each part that
    is left is judged by itself.
    """
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    at, pieces = 0, []
    for start, _, end in sorted(found):
        if end > at:
            pieces += (text[at:start], " " * (end - max(at, start)))
            at = end
    rest = "".join([*pieces, text[at:]])
    found += [(part.start(), 3, part.end()) for run in _CANDIDATE.finditer(text)
              for part in _PART.finditer(rest, run.start(), run.end()) if model.score(part[0]) >= least]
    return sorted(found)


def scan(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """doc_id and ``secrets`` (array of start, kind, end) of every document.

    Null and empty texts have none; rows that repeat a doc_id are scanned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<start: int, kind: string, end: int>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": start, "kind": KINDS[kind], "end": end}
                              for start, kind, end in find_secrets(text, shared.value)] for text in texts],
                            dtype=object)

    return docs.select("doc_id", secrets(F.col("text")).alias("secrets"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask.

    All rows and columns stay; ``n_chars``, if there, follows the new text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def masked(text: str | None) -> str | None:
        at, parts = 0, []
        for start, _, end in find_secrets(text, shared.value):
            if end > at:
                parts += (text[at:start], MASK)
                at = end
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(masked, na_action="ignore").astype(object)

    clean = docs.withColumn("text", mask(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans as text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(docs, train(docs)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
