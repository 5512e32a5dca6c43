"""Input tables, from Parquet files or from the catalog, checked against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from digisales.schemas import INPUT_SCHEMAS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class InputSchemaError(ValueError):
    """An input lacks a declared column, or stores it with another type."""


def nonconforming_columns(stored: DataFrame, name: str) -> list[str]:
    """Declared columns of an input that are absent or of another type, sorted."""
    types = {f.name: f.dataType for f in stored.schema.fields}
    return sorted(f.name for f in TABLE_SCHEMAS[name].fields if types.get(f.name) != f.dataType)


class Inputs:
    """Lazy access to the input tables, from Parquet files or from the catalog.

    ``data_dir`` holds one Parquet dataset for each table.  ``catalog`` maps input
    names to catalog tables (``{"policies": "core.tpolicys", ...}``) and goes first.
    Each table is read on first use and stays lazy, so a job only scans what its
    plan needs.  A table that does not conform to its declared schema raises
    ``InputSchemaError`` there, before any job runs.  DataFrames can also be given
    directly, which lets tests and incremental jobs pass their own.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, catalog: dict[str, str] | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.catalog = dict(catalog or {})
        self._given = dict(tables)

    def stored(self, name: str) -> DataFrame:
        """An input as stored, with all its columns and whatever types they have."""
        if name in self.catalog:
            return self.spark.table(self.catalog[name])
        if self.data_dir is None:
            raise KeyError(f"table {name!r} was not given and no data directory is set")
        return self.spark.read.parquet(table_path(self.data_dir, name))

    def table(self, name: str) -> DataFrame:
        """An input's declared columns."""
        if name not in self._given:
            df = self.stored(name)
            if name in TABLE_SCHEMAS:
                wrong = nonconforming_columns(df, name)
                if wrong:
                    raise InputSchemaError(f"{name} does not conform: {', '.join(wrong)}")
                df = df.select(*TABLE_SCHEMAS[name].fieldNames())
            self._given[name] = df
        return self._given[name]

    def replace(self, **tables: DataFrame) -> "Inputs":
        """A copy of these inputs with some tables swapped for other DataFrames."""
        return Inputs(self.spark, self.data_dir, self.catalog, **{**self._given, **tables})

    @property
    def policies(self) -> DataFrame:
        return self.table("policies")

    @property
    def policy_links(self) -> DataFrame:
        return self.table("policy_links")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def margin_history(self) -> DataFrame:
        return self.table("margin_history")

    @property
    def plan_map(self) -> DataFrame:
        return self.table("plan_map")

    @property
    def location_map(self) -> DataFrame:
        return self.table("location_map")

    @property
    def agents(self) -> DataFrame:
        return self.table("agents")

    @property
    def agent_scorecard(self) -> DataFrame:
        return self.table("agent_scorecard")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def agent_master(self) -> DataFrame:
        return self.table("agent_master")

    @property
    def policy_mart(self) -> DataFrame:
        return self.table("policy_mart")

    @property
    def customers_history(self) -> DataFrame:
        return self.table("customers_history")

    @property
    def policy_mart_history(self) -> DataFrame:
        return self.table("policy_mart_history")


def register_inputs(spark: SparkSession, data_dir: str, database: str) -> dict[str, str]:
    """Name the Parquet datasets of a folder in the catalog; returns the names for ``Inputs(catalog=...)``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {name: f"{database}.{name}" for name in INPUT_SCHEMAS}
    for name, table in names.items():
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=table_path(data_dir, name), source="parquet")
    return names
