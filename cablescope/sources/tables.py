"""Typed readers for the telemetry tables.

Every reader projects the declared columns, casts them to the declared types
and turns ``NaN`` measures into NULL. Projection and filters stay declarative,
so Parquet scans only read the columns a plan uses and get date and time
predicates pushed down.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.functions.expressions import nan_to_null, ntz_literal
from cablescope.operators.filters import date_range
from cablescope.schemas import TABLES, TableSpec


def conform(df: DataFrame, spec: TableSpec, nan_as_null: bool = True) -> DataFrame:
    """Check required columns, cast to the declared schema, ignore extras."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in spec.columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{spec.name}: missing required column(s) {missing}")
    cols = []
    for field in spec.schema.fields:
        c = F.col(present[field.name.lower()]).cast(field.dataType)
        if nan_as_null and field.name in spec.measures:
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, tables_dir: str, name: str, nan_as_null: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``<tables_dir>/<name>.<fmt>`` (a file or a folder) with its declared schema.

    The columns are checked on every read, so a file that was replaced and lost
    one fails instead of giving NULLs.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}"
    return conform(spark.read.format(fmt).load(path), TABLES[name], nan_as_null)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    dbtable: str | None = None,
    nan_as_null: bool = True,
) -> DataFrame:
    """Read a telemetry table from a relational store with its declared schema.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; connection settings are the
    caller's.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return conform(reader.load(), TABLES[name], nan_as_null)


def read_landed(spark: SparkSession, landed_dir: str, name: str, nan_as_null: bool = True,
                days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Read a table written by the landing job (``<landed_dir>/<name>/day=...``).

    For the day-grained tables ``day`` equals ``ptime`` by construction, so
    the partition column is served as ``ptime``: day filters and the latest
    day then prune partitions instead of opening every file. ``days`` keeps
    the partitions from one day to another, for tables with a finer time.
    """
    spec = TABLES[name]
    raw = spark.read.parquet(f"{landed_dir.rstrip('/')}/{name}")
    if days:
        raw = date_range(raw, *days, col="day")
    if spec.time_column == "ptime":
        raw = raw.drop("ptime").withColumn("ptime", F.col("day").cast("date"))
    return conform(raw.drop("day", "_nan_nulled"), spec, nan_as_null)


class Tables:
    """Lazily opened telemetry tables under one folder.

    Each access builds a fresh scan, so unrelated reports do not share cached
    data and Catalyst prunes columns per plan. ``layout="landed"`` reads the
    day-partitioned tables written by ``sources.landing.load_source_tables``.
    Every report takes such an object in place of a folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                 layout: str = "files") -> None:
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self.layout = layout

    def __call__(self, name: str, nan_as_null: bool = True) -> DataFrame:
        if self.layout == "landed":
            return read_landed(self.spark, self.tables_dir, name, nan_as_null)
        return read_table(self.spark, self.tables_dir, name, nan_as_null, self.fmt)

    def between(self, name: str, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """Samples from one time to another; landed tables open only the days between."""
        if self.layout == "landed":
            rows = read_landed(self.spark, self.tables_dir, name, days=(first.date(), last.date()))
        else:
            rows = self(name)
        return rows.where(F.col(TABLES[name].time_column).between(ntz_literal(first), ntz_literal(last)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self(name)
        raise AttributeError(name)


class JdbcTables(Tables):
    """The telemetry tables of a relational store, for every report that takes a ``Tables``.

    Filters and column selections of a report are sent to the store. A table with
    a time column is read in ``partitions`` ranges of it between the dates of
    ``span``; rows outside the dates come with the first and last range. The other
    tables, and all if there is no ``span``, are read by one task each.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 span: tuple[str, str] | None = None, partitions: int = 8) -> None:
        super().__init__(spark, url, layout="jdbc")
        self.properties = properties
        self.span = span
        self.partitions = partitions

    def __call__(self, name: str, nan_as_null: bool = True) -> DataFrame:
        column = TABLES[name].time_column if self.span else None
        first, last = self.span if column else (None, None)
        return read_jdbc(self.spark, self.tables_dir, name, self.properties, column, first, last, self.partitions,
                         nan_as_null=nan_as_null)


def opened(spark: SparkSession, tables: str | Tables) -> Tables:
    """The tables of a folder, or ``tables`` itself if already opened."""
    return tables if isinstance(tables, Tables) else Tables(spark, tables)
