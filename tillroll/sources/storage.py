"""Batch folders: where each layer of a dataset lives and how a batch is replaced.

Layout under a root folder (any Hadoop URI: local, HDFS, S3A ...)::

    landing/<dataset>/ingest_date=<D>/
    silver/<dataset>/ingest_date=<D>/
    quarantine/<dataset>/ingest_date=<D>/
    quality_reports/<dataset>/ingest_date=<D>/validation.json
    gold/<dataset>/ds=<D>/<mart>/

Writing a batch overwrites exactly its own folder, so a rerun replaces that batch,
leaves every other batch alone and, when it has no rows, leaves the batch empty.
Batches are always read back with a declared schema, so an empty batch reads as an
empty table rather than failing schema inference.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_DATASET = "online_retail"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local test session), a fresh folder is made and set
    as the session's checkpoint folder, so every later job finds the same one.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return os.path.join(shared_root(spark), "tillroll-runs", f"{job}-{uuid.uuid4().hex}")


def _iso(d: dt.date | str) -> str:
    return d.isoformat() if isinstance(d, dt.date) else str(d)


@dataclass(frozen=True)
class Layout:
    """Paths of every layer of one dataset under ``root``."""

    root: str
    dataset: str = DEFAULT_DATASET

    def layer(self, name: str) -> str:
        return os.path.join(self.root, name, self.dataset)

    def landing(self, d: dt.date | str) -> str:
        return os.path.join(self.layer("landing"), f"ingest_date={_iso(d)}")

    def silver(self, d: dt.date | str) -> str:
        return os.path.join(self.layer("silver"), f"ingest_date={_iso(d)}")

    def quarantine(self, d: dt.date | str) -> str:
        return os.path.join(self.layer("quarantine"), f"ingest_date={_iso(d)}")

    def report(self, d: dt.date | str, name: str = "validation.json") -> str:
        return os.path.join(self.layer("quality_reports"), f"ingest_date={_iso(d)}", name)

    def gold(self, d: dt.date | str, mart: str) -> str:
        return os.path.join(self.layer("gold"), f"ds={_iso(d)}", mart)


def observed(write: Observation, metric: str, if_empty: Any) -> Any:
    """A metric observed on a finished write.

    Where Spark proves before it runs that there are no rows, it measures nothing and
    has no row of metrics to convert.
    """
    try:
        return write.get[metric]
    except Py4JJavaError:
        return if_empty


def write_batch(df: DataFrame, path: str, count_rows: bool = True) -> int | None:
    """Replace the folder ``path`` with the rows of ``df``; return the number written.

    The count is observed on the write itself, so it costs no extra pass.
    """
    if not count_rows:
        df.write.mode("overwrite").parquet(path)
        return None
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observed(obs, "rows", 0))


def write_partitioned(df: DataFrame, path: str, column: str) -> int:
    """Replace ``path`` with ``df`` split into one folder (and one file) per ``column`` value."""
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .repartition(column)
        .write.mode("overwrite")
        .partitionBy(column)
        .parquet(path)
    )
    return int(observed(obs, "rows", 0))


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[object] = (), grouped: bool = False
) -> None:
    """Replace the folders ``path/<column>=<value>/`` of all values in ``df``; others stay as they are.

    Those ``values`` of which ``df`` has no rows become empty if they were stored. Spark balances the
    tasks by the sizes it finds: small folders share one, a large one has several. Rows that lie
    ``grouped`` by the column already are written as they lie.
    """
    written = Observation()
    rows = df.observe(written, F.collect_set(column).alias("values"))
    (
        (rows if grouped else rows.hint("rebalance", column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    emptied = sorted({str(v) for v in values} - {str(v) for v in observed(written, "values", ())})
    stored = read_if_present(df.sparkSession, path, df.schema) if emptied else None
    if stored is not None:
        none = df.sparkSession.createDataFrame([], df.drop(column).schema)
        for row in stored.where(F.col(column).cast("string").isin(emptied)).select(column).distinct().collect():
            none.write.mode("overwrite").parquet(os.path.join(path, f"{column}={row[0]}"))


def move_new(spark: SparkSession, staged: dict[str, str]) -> list[str]:
    """Move folders that this run has staged (keys) to their final paths (values), if nothing lies there yet.

    Returns the keys that were not moved because their place is taken. A move within one file
    system costs no copy, so thousands of small folders can be published at once.
    """
    jvm = spark.sparkContext._jvm
    taken = []
    for source, target in staged.items():
        source_path, target_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
        fs = target_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(target_path):
            taken.append(source)
        elif fs.exists(source_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(source_path, target_path):
                raise OSError(f"cannot move {source} to {target}")
    return taken


REWRITE_SCHEMA = "staging string, schema string, column string, values array<string>"


def rewrite_partitions(df: DataFrame, path: str, column: str, values: Iterable[object]) -> None:
    """:func:`replace_partitions` for rows that are computed from ``path`` itself.

    They are staged and recorded first. If the run stops while it replaces folders,
    :func:`finish_rewriting` completes the work from the staged copy.
    """
    spark = df.sparkSession
    staging = f"{path}_staging/{uuid.uuid4().hex}"
    df.write.parquet(staging)
    record = (staging, df.schema.json(), column, [str(v) for v in values])
    spark.createDataFrame([record], REWRITE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}_rewrite")
    finish_rewriting(spark, path)


def finish_rewriting(spark: SparkSession, path: str) -> None:
    """Complete a rewrite of ``path`` that was stopped; does nothing otherwise."""
    records = read_if_present(spark, f"{path}_rewrite", REWRITE_SCHEMA)
    for r in records.collect() if records is not None else []:
        staged = spark.read.schema(StructType.fromJson(json.loads(r["schema"]))).parquet(r["staging"])
        replace_partitions(staged, path, r["column"], r["values"])
        spark.createDataFrame([], REWRITE_SCHEMA).write.mode("overwrite").parquet(f"{path}_rewrite")


def stored_lookup(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new shared folder and read from there.

    Spark then knows its size when it plans a join: where it is small, the other side is not shuffled.
    """
    path = f"{new_run_dir(df.sparkSession, 'lookup')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_single_file(df: DataFrame, path: str, order: list[Column]) -> int:
    """Replace ``path`` with ``df`` as one sorted file (for marts of bounded size).

    The sort runs after the move to one partition, so the file order is the sort order.
    """
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .parquet(path)
    )
    return int(observed(obs, "rows", 0))


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The table stored at ``path``, or None if there is none yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one batch folder with a declared schema; a batch without a folder has no rows."""
    stored = read_if_present(spark, path, schema)
    return stored if stored is not None else spark.createDataFrame([], schema)
