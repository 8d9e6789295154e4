"""Session helpers: the shared work folder and a session builder for local use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


#: The folders to remove at the end of the ``temporary_tables`` block that runs now.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and report partitions live
    there, so that every executor sees them and lost executors can recompute
    from them. The setting is owned by the cluster; this library never picks
    a machine-local folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/cablescope/{name}/{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the tables that ``stored`` wrote within it.

    A result that is used afterwards must not read them: write it to its place
    within the block, or store it with ``keep=True``.
    """
    made: list[str] = []
    before = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: later steps recompute from the files when an executor is
    lost. The known schema is kept, so an empty table reads back as well. The
    folder stays, unless a ``temporary_tables`` block ends and ``keep`` is false.
    """
    path = run_folder(df.sparkSession, name)
    made = _temporary.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replaced(rows: DataFrame, folder: str) -> DataFrame:
    """Write one partition's folder anew, also if it is now empty, and read it back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def side_by_side(spark: SparkSession, tasks: Iterable[Callable[[], object]], at_once: int = 4) -> list:
    """Run tasks that start Spark jobs of their own, some at once; gives their results in order.

    The stages of small jobs leave executors idle, which others then use. All
    tasks end before the first failure is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(copy_context().run, inheritable_thread_target(spark)(task)) for task in tasks]
    return [task.result() for task in running]


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs and tests (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("cablescope")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()
