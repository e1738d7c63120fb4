"""Atomic table publishing.

A table lives in a folder ``<root>/<name>/``.  Each write goes to a fresh
version folder ``<root>/<name>/v-<stamp>-<id>/`` (parquet, plus header CSV
when asked) and only then is the small pointer file ``_CURRENT`` replaced by
an atomic rename.  Readers resolve the pointer, so they see either the old or
the new version, never a half-written one; re-running a job publishes an
equal version instead of appending twice.  Tables that belong together are
published by one small file ``<root>/_VERSIONS/<number>`` that names the version
of each; the highest number is the current state, and earlier ones stay readable.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"
VERSIONS = "_VERSIONS"

# CSV copies keep timestamps to the microsecond (Spark's default CSV format
# stops at milliseconds), with an explicit UTC offset, and keep blanks around
# text values (the writer would trim them by default).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS = {"header": "true", "escape": "\"", "timestampFormat": CSV_TIMESTAMP_FORMAT,
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(hconf), hconf


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def _read_pointer(spark: SparkSession, folder: str, name: str = POINTER) -> str | None:
    jvm, fs, _ = _jvm_fs(spark, folder)
    pointer = jvm.org.apache.hadoop.fs.Path(_join(folder, name))
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8").strip()
    finally:
        stream.close()


def set_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all sets of tables published under ``root``, ascending."""
    jvm, fs, _ = _jvm_fs(spark, root)
    folder = jvm.org.apache.hadoop.fs.Path(_join(root, VERSIONS))
    names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name) for name in names if name.isdigit())


def published_together(spark: SparkSession, root: str, number: int | None = None) -> dict[str, str]:
    """Version of every table in the newest set, or in set ``number``; empty if there is none."""
    if number is None:
        number = max(set_numbers(spark, root), default=0)
    text = _read_pointer(spark, _join(root, VERSIONS), str(number))
    return dict(line.split("=", 1) for line in (text or "").splitlines())


def publish_together(spark: SparkSession, root: str, versions: dict[str, str]) -> int:
    """Make the given version of every table visible in one step; returns the set's number.

    A set that another load publishes meanwhile keeps its number; this one gets the next.
    """
    text = "\n".join(f"{name}={version}" for name, version in sorted(versions.items()))
    number = max(set_numbers(spark, root), default=0) + 1
    while not _write_pointer(spark, _join(root, VERSIONS), text, str(number), replace=False):
        number += 1
    return number


def current_version(spark: SparkSession, root: str, name: str,
                    versions: dict[str, str] | None = None) -> str | None:
    """Folder of the published version of table ``name``, or None.

    ``versions`` is a set resolved earlier, for reading several tables of one state.
    """
    versions = published_together(spark, root) if versions is None else versions
    version = versions.get(name) or _read_pointer(spark, _join(root, name))
    return _join(root, name, version) if version else None


def _write_pointer(spark: SparkSession, folder: str, text: str, name: str = POINTER, replace: bool = True) -> bool:
    """Write a small file in one step; False if it exists and must not be replaced."""
    jvm, fs, hconf = _jvm_fs(spark, folder)
    tmp = jvm.org.apache.hadoop.fs.Path(_join(folder, f".{name}.{uuid.uuid4().hex}"))
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(_join(folder, name))
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), hconf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how = jvm.org.apache.hadoop.fs.Options.Rename
    options[0] = how.OVERWRITE if replace else how.NONE
    try:
        fc.rename(tmp, final, options)
    except Py4JJavaError:
        if replace or not fs.exists(final):
            raise
        fs.delete(tmp, False)
        return False
    return True


def write_table(df: DataFrame, root: str, name: str, csv: bool = False,
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` and publish it; returns its folder."""
    spark = df.sparkSession
    version = write_version(df, root, name, csv, partition_by)
    together = published_together(spark, root)
    if name in together:
        publish_together(spark, root, {**together, name: version})
    else:
        _write_pointer(spark, _join(root, name), version)
    return _join(root, name, version)


def write_version(df: DataFrame, root: str, name: str, csv: bool = False,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` that no reader sees yet.

    Returns the version.  The parquet copy is under ``parquet/``; with
    ``csv=True`` a header CSV copy is written under ``csv/`` as well.
    """
    spark = df.sparkSession
    version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    folder = _join(root, name, version)
    # Ids are long hex strings, which zstd halves.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_join(folder, "parquet"))
    if csv:
        spark.read.parquet(_join(folder, "parquet")).write.mode("errorifexists") \
            .options(**CSV_WRITE_OPTIONS).csv(_join(folder, "csv"))
    return version


def read_published(spark: SparkSession, root: str, name: str,
                   versions: dict[str, str] | None = None) -> DataFrame | None:
    """The published version of table ``name`` (parquet), or None if absent."""
    folder = current_version(spark, root, name, versions)
    if folder is None:
        return None
    return spark.read.parquet(_join(folder, "parquet"))
