"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tillroll.llm.graph import connected_components
from tillroll.llm.grouped import complete_groups
from tillroll.llm.stored import stored
from tillroll.llm.tokens import mix
from tillroll.sources.tables import read_table

#: Two unit vectors with a cosine of 0.93 share a bucket of one table with a chance of 0.17, so
#: 0.998 of such pairs meet in some table, and more of the closer ones.
TABLES = 36
PROJECTIONS = 8
WIDTH = 1.5

#: Buckets with more vectors are compared in blocks of about this size, each pair of blocks apart.
BLOCK_ROWS = 2048

#: Rows compared at once; the groups among them are told apart afterwards.
ROWS_AT_ONCE = 512


def table_buckets(unit: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table: a hash of its quantised random projections.

    Projections on normal vectors keep Euclidean distances (the normal distribution is 2-stable).
    """
    rng = np.random.default_rng([5, unit.shape[1]])
    lines = rng.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit @ lines + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    out = np.zeros((len(unit), TABLES), dtype=np.uint64)
    for part in np.moveaxis(steps.reshape(len(unit), TABLES, PROJECTIONS), 2, 0):
        out = mix(out * np.uint64(31) + part.astype(np.uint64) + np.uint64(17))
    return out.view(np.int64)


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_size(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """The dimensions that occur, each with the places of its vectors."""
    sizes = pc.list_value_length(vectors).to_numpy()
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


@F.arrow_udf(ArrayType(LongType()))
def buckets(vectors: pa.Array) -> pa.Array:
    out = np.zeros((len(vectors), TABLES), dtype=np.int64)
    for size, places in _by_size(vectors):
        out[places] = table_buckets(unit_rows(vectors.take(pa.array(places)), size))
    return pa.array(list(out), pa.list_(pa.int64()))


def _compared(rows: pa.Table, size: int, least: float) -> pa.RecordBatch:
    """Links inside the groups of ``rows``, all of dimension ``size``: a row for each linked vector."""
    key, table, side, vertex, copies = (
        rows[c].to_numpy() for c in ("key", "table", "side", "vertex", "copies")
    )
    unit = unit_rows(rows["embedding"].combine_chunks(), size)
    found = []
    for at in range(0, len(key), ROWS_AT_ONCE):
        # Groups are sorted, so partners follow within the last group that begins here.
        upto = int(np.searchsorted(key, key[min(at + ROWS_AT_ONCE, len(key)) - 1], "right"))
        for to in range(at, upto, ROWS_AT_ONCE):
            close = unit[at : at + ROWS_AT_ONCE] @ unit[to : min(to + ROWS_AT_ONCE, upto)].T >= least
            i, j = np.nonzero(close & (key[at : at + ROWS_AT_ONCE, None] == key[None, to : min(to + ROWS_AT_ONCE, upto)]))
            i, j = i + at, j + to
            # Of two blocks, only pairs across are new.
            right = (i < j) & ((side[i] < 0) | (side[i] != side[j]))
            found.append(np.stack([i[right], j[right]]))
    i, j = np.concatenate(found, axis=1)
    involved, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    own = table_buckets(unit[involved])
    a, b = place[: len(i)], place[len(i) :]
    fresh = np.ones(len(i), dtype=bool)  # pairs that no earlier table has brought together
    for k in range(TABLES - 1):
        fresh &= (own[a, k] != own[b, k]) | (table[i] <= k)
    i, j, a, b = i[fresh], j[fresh], a[fresh], b[fresh]
    links = np.bincount(a, copies[j], len(involved)) + np.bincount(b, copies[i], len(involved))
    root = np.arange(len(involved))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    some = links > 0
    return pa.record_batch(
        [
            pa.array(vertex[involved[some]]),
            pa.array(links[some].astype(np.int64)),
            pa.array(vertex[involved[root[some]]]),
        ],
        ["a", "links", "b"],
    )


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches):
            for size, places in _by_size(rows["embedding"]):
                yield _compared(rows.take(pa.array(places)), size, least)

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vectors (vec_id, embedding, label)`` with ``n_links`` and ``component_id``.

    Two vectors are linked if their labels are equal and not NULL, they have the same dimension
    and their cosine, in double precision, is at least ``least``. Vectors that are NULL, empty,
    zero, or hold a NULL or non-finite component link with nothing. ``n_links`` counts other rows
    linked directly, equal vectors included; ``component_id`` is the smallest vec_id reachable.

    Equal vectors are compared once. The others meet where they share a bucket of some table, and
    a link counts only in the first such table. Large buckets are split into blocks, and every
    pair of blocks is compared by itself; only sums and one edge for each linked vector leave.
    """
    clean = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
        " and exists(embedding, x -> x <> 0)"
    )
    usable = vectors.select("vec_id", "label", "embedding").where(clean)
    distinct = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("vertex", F.xxhash64("label", "embedding")),
        "vectors",
    )
    placed = distinct.select("*", F.posexplode(buckets("embedding")).alias("table", "bucket")).withColumn(
        "bucket", F.xxhash64("label", F.size("embedding"), "table", "bucket")
    )
    large = (
        placed.groupBy("bucket")
        .count()
        .where(F.col("count") > BLOCK_ROWS)
        .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    split = placed.join(large, "bucket", "left").withColumn(
        "side", F.when(F.col("blocks").isNull(), -1).otherwise(F.pmod(F.hash("vertex"), F.col("blocks")))
    )
    others = F.when(F.col("side") < 0, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = split.withColumn("other", F.explode(others)).select(
        F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("key"),
        "table",
        F.when(F.col("side") == F.col("other"), -1).otherwise(F.col("side")).alias("side"),
        "vertex",
        "copies",
        "embedding",
    )
    links = stored(
        met.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(least), "a long, links long, b long"),
        "links",
    )
    counts = links.groupBy(F.col("a").alias("vertex")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b"))
    found = (
        distinct.join(counts, "vertex", "left")
        .join(groups, "vertex", "left")
        .withColumn("component", F.coalesce("component", "vertex"))
    )
    first = found.groupBy("component").agg(F.min("least").alias("component_id"))
    known = found.join(first, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = vectors.where(~F.coalesce(clean, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionAll(alone)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and near-duplicate group; the first vector of each group is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
