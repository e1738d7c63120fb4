"""Session helpers: recommended settings and the reliable checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job here relies on.  UTC because the raw timestamps are UTC
# and calendar days are UTC days; AQE so joins and shuffles re-plan from
# runtime sizes (broadcast conversion, partition coalescing, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "martlet",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    Master and shuffle partitions come from the cluster's own settings unless
    they are given.  On a session that the platform created, call
    :func:`apply_recommended_conf` instead.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key in ("spark.ui.enabled", "spark.ui.showConsoleProgress"):
            continue
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring the context if needed.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    context) is used as is.  Only a local-mode session without any setting
    gets a fresh temporary folder; a cluster session without a shared folder
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so checkpoints survive executor loss")
        configured = tempfile.mkdtemp(prefix="martlet-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, source: str, job: str) -> str:
    """Output/work folder of ``job`` run over ``source`` when the caller names none.

    Under ``spark.martlet.output.dir`` if set, else under the shared
    checkpoint location; one stable folder per (source, job), so running a
    job again resumes or replaces its own earlier output.
    """
    import hashlib

    base = spark.conf.get("spark.martlet.output.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = base.rstrip("/") + "/martlet"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{base.rstrip('/')}/{job}/{digest}"


def store_table(df, label: str):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the stored copy is an
    ordinary table: reads prune columns, carry real size statistics (so
    joins can be planned from measured sizes) and get fresh column
    identities.  The folder is new for every call.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one job, deleted as soon as its results are written.

    Use it in a ``with`` block and store what the caller gets before the block ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df, label: str, *partition_by: str):
        """Write ``df`` to a new folder that goes with this job and read it back."""
        import uuid

        path = f"{checkpoint_dir(self.spark).rstrip('/')}/scratch/{label}-{uuid.uuid4().hex}"
        self.folders.append(path)
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *failure) -> None:
        context = self.spark.sparkContext
        for folder in self.folders:  # each was made by this object
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
