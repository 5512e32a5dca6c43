"""Named tables kept as Parquet folders under one shared location.

A ``TableStore`` is a database whose tables live in version folders.  A write
goes to a new folder that nobody reads yet (``stage``); ``commit`` then makes any
number of staged versions current together, by one small manifest file beside the
tables.  A run that stops before its commit changes nothing, however many tables
it had written, and a later session finds the current versions in the newest
manifest.  The catalog entries ``<database>.<table>`` follow each commit, so SQL
and dashboards read the tables under fixed names.

Two write paths mirror how a warehouse job treats its tables:

* ``create_table_as`` takes the columns of the query (first run or a schema change);
* ``insert_overwrite`` replaces all rows of an existing table, matching the query's
  columns to the table's by position, as ``INSERT OVERWRITE`` does.

Tables can be bucketed by a column, which lets later joins on it read them without
a shuffle.  ``overwrite_partitions`` is for large tables that change in few places:
it rewrites only the partitions that have new rows.  Old version folders stay for
whoever still reads them; remove them by the storage's own retention rules.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def _file(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    fs, p = _file(spark, path)
    return bool(fs.exists(p))


def file_version(spark: SparkSession, path: str) -> str:
    """Length and time of last change of a file, which differ once it is overwritten in place."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return f"{status.getLen()} {status.getModificationTime()}"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder holds a finished write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class TableStore:
    """Tables of one database, stored as Parquet under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_name(database)
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}/_db'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    # The manifest: which version of each table is current, and what is known about it.

    def _manifests(self) -> list[str]:
        fs, folder = _file(self.spark, f"{self.location}/_manifests")
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted((n for n in names if n.endswith(".json")), reverse=True)

    def manifest(self) -> dict[str, dict]:
        """Each table's current version: ``folder``, ``schema``, ``buckets`` and ``facts``."""
        for name in self._manifests():
            fs, path = _file(self.spark, f"{self.location}/_manifests/{name}")
            stream = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                return json.loads(text)
            except json.JSONDecodeError:
                # Its writer stopped midway, so it never took effect.
                continue
        return {}

    def commit(self, versions: dict[str, dict], **facts) -> None:
        """Make staged versions current, all together; ``facts`` (plain JSON values) are kept with each of them.

        Two commits at the same time cannot both take the next number: the later one fails.
        """
        tables = self.manifest() | {_check_name(n): v | {"facts": facts} for n, v in versions.items()}
        last = self._manifests()[:1]
        number = int(last[0].removesuffix(".json")) + 1 if last else 1
        fs, path = _file(self.spark, f"{self.location}/_manifests/{number:010d}.json")
        stream = fs.create(path, False)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        for name, version in versions.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._staged_name(name, version)}")
            self._attach(name, tables[name])

    def facts(self, name: str) -> dict:
        """What the commit of a table's current version recorded."""
        return self.manifest().get(name, {}).get("facts", {})

    # Writing

    def stage(self, df: DataFrame, name: str, bucket_by: str | None = None) -> dict:
        """Write ``df`` to a new version folder of ``name``, which ``commit`` can make current.

        With ``bucket_by``, rows go to one bucket for each shuffle partition by that column.
        """
        version = {"folder": f"_versions/{_check_name(name)}/{uuid.uuid4().hex[:12]}", "buckets": None, "schema": df.schema.json()}
        path = f"{self.location}/{version['folder']}"
        if not bucket_by:
            df.write.parquet(path)
            return version
        count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        version["buckets"] = [bucket_by, count]
        # Rebalancing splits a bucket that one busy value fills, where a plain repartition would not.
        rows = df.hint("rebalance", count, bucket_by)
        table = self._staged_name(name, version)
        rows.write.bucketBy(count, bucket_by).sortBy(bucket_by).option("path", path).format("parquet").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        return version

    def conformed(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with the names and types of the stored table's columns, matched by position."""
        stored = self._schema(self._current(name))
        if len(stored) != len(df.columns):
            raise ValueError(f"{self.qualified(name)} has {len(stored)} columns, the new rows have {len(df.columns)}")
        renamed = df.toDF(*[f"_{i}" for i in range(len(stored))])
        return renamed.select(*[F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(stored)])

    def create_table_as(self, df: DataFrame, name: str) -> None:
        """Create or recreate the table from ``df`` (columns and types as produced)."""
        self.publish(df, name)

    def insert_overwrite(self, df: DataFrame, name: str) -> None:
        """Replace every row of an existing table; columns match by position."""
        self.publish(self.conformed(df, name), name)

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace the rows of ``name``, creating the table on its first write."""
        if self.exists(name):
            self.insert_overwrite(df, name)
        else:
            self.create_table_as(df, name)

    def publish(self, df: DataFrame, name: str, **facts) -> None:
        """Write ``df`` as a new version of one table and make it current."""
        self.commit({name: self.stage(df, name)}, **facts)

    def overwrite_partitions(self, df: DataFrame, name: str, by: str) -> None:
        """Replace only the partitions of ``by`` that ``df`` has rows for.

        The table keeps one folder, so ``df`` may be computed from it.  Each partition is
        swapped once all new rows are written.
        """
        path = f"{self.location}/partitioned/{_check_name(name)}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
        version = {"folder": f"partitioned/{name}", "buckets": None, "schema": df.schema.json(), "by": by}
        if self.exists(name):
            self._attach(name, version)
        else:
            self.commit({name: version})

    # Reading

    def exists(self, name: str) -> bool:
        return name in self.manifest()

    def _current(self, name: str) -> dict:
        version = self.manifest().get(name)
        if version is None:
            raise LookupError(f"table {self.qualified(name)} does not exist")
        return version

    def _schema(self, version: dict) -> StructType:
        return StructType.fromJson(json.loads(version["schema"]))

    def _staged_name(self, name: str, version: dict) -> str:
        return self.qualified(f"{name}__{version['folder'].rpartition('/')[2]}")

    def _attach(self, name: str, version: dict, table: str | None = None) -> str:
        """Point a catalog entry at a version's folder."""
        table, path = table or self.qualified(name), f"{self.location}/{version['folder']}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._schema(version))
        column, count = version["buckets"] or (None, 0)
        layout = f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {count} BUCKETS" if column else ""
        layout = f"PARTITIONED BY ({version['by']})" if version.get("by") else layout
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION '{path}'")
        if version.get("by"):
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
        return table

    def read_version(self, name: str, version: dict) -> DataFrame:
        """The rows of a staged version, current or not."""
        if version["buckets"]:
            return self.spark.table(self._attach(name, version, self._staged_name(name, version)))
        return self.spark.read.schema(self._schema(version)).parquet(f"{self.location}/{version['folder']}")

    def read(self, name: str) -> DataFrame:
        """The table's current rows; a later commit does not change what this DataFrame reads."""
        version = self._current(name)
        if version["buckets"]:
            return self.spark.table(self._attach(name, version))
        return self.read_version(name, version)
