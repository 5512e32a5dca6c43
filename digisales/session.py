"""Spark session settings for the jobs, and the shared scratch location.

Jobs write intermediate tables under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage, so a lost
executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins at run
# time (broadcast conversion, partition coalescing, skew splitting).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams keep state for every key seen; RocksDB keeps it off the JVM heap
    # and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "digisales",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the job settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a session with a local master (a laptop or a test) that names none
    gets a new temporary folder; on a cluster a missing setting is an error,
    because intermediate tables must not go to a machine-local folder there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        root = tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Where this process stored each intermediate table, and its catalog name if it has one.
_stored: WeakKeyDictionary[DataFrame, tuple[str, str | None]] = WeakKeyDictionary()


def written(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """The table, stored under the checkpoint directory and read back.

    This cuts the lineage of steps that are used more than once: a lost
    executor costs a new read, not the whole computation.  With ``bucket_by``,
    joins on that column read the table without shuffling it.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    if bucket_by:
        entry = f"stored_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, bucket_by).option("path", path).format("parquet").saveAsTable(entry)
        table = spark.table(entry)
    else:
        entry = None
        df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
    _stored[table] = path, entry
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``written`` returned and that nothing reads any more, the result included."""
    for table in tables:
        spark = table.sparkSession
        location, entry = _stored.pop(table)
        if entry:
            spark.sql(f"DROP TABLE {entry}")
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
