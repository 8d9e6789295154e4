"""Streaming readers for landed telemetry files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.functions.expressions import nan_to_null
from cablescope.schemas import TABLES


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``<tables_dir>/<name>.parquet`` (a single file or a folder of files).

    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of one micro-batch. Measures have ``NaN`` turned into NULL.
    """
    spec = TABLES[name]
    base = tables_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        # A file stream needs a folder; a glob that matches only this file, under its folder.
        raw = reader.option("basePath", base).parquet(path[:-1] + "[" + path[-1] + "]")
    else:
        raw = reader.parquet(path)
    return raw.select(*[
        nan_to_null(F.col(c)).alias(c) if c in spec.measures else F.col(c) for c in spec.columns
    ])


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one Parquet file rather than a folder of files."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return False
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])


def event_time(col: str = "start_time") -> F.Column:
    """Zone-less sample time as a timestamp usable by watermarks (session zone: UTC)."""
    return F.col(col).cast("timestamp")
