"""Shards by jump consistent hashing, and gapless slots inside each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import row_hash, whole_row
from tillroll.sources.tables import read_table

#: About as many rows are numbered together; a shard has at least LEAST_BLOCKS such blocks.
ROWS_PER_BLOCK = 1_000_000
LEAST_BLOCKS = 16

#: Jumps taken by every row; rows that need more (practically none) go on one by one.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of ``key`` by jump consistent hashing.

    A key jumps from shard to shard by its own random draws until a jump would leave the
    range; with one more shard, a key stays where it is or moves into the new shard. The
    draw made at a shard is a hash of the key and that shard. A NULL key has a shard too.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33)
        there = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / (draw + 1)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), there.alias("next"))
        ).otherwise(state)

    usual = min(shards, USUAL_JUMPS)
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, jump)
    if shards > usual:
        rest = F.sequence(F.lit(usual + 1), F.lit(shards))
        state = F.aggregate(
            F.array(state), start, lambda _, s: F.when(s["next"] >= shards, s).otherwise(F.aggregate(rest, s, jump))
        )
    return state["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (0, 1, 2 ... in its shard) and ``grown_shard``.

    ``grown_shard`` is the shard the row would have with one shard more. Equal keys, and all
    NULL keys, share a shard. Input columns named like the new ones are replaced. Slots
    follow a hash of the row's values, so a rerun numbers alike; fully equal rows may swap
    theirs. A shard is cut into blocks by that hash: blocks are numbered side by side and
    shifted by the size of those before, so no task holds a whole shard.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = rows.select(
        whole_row(),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        row_hash(rows).alias("_order"),
    )
    largest = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    block = F.pmod("_order", F.lit(max(LEAST_BLOCKS, largest // rows_per_block + 1)))
    counts = placed.groupBy("shard", block.alias("_block")).count()
    before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    shifts = counts.select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_shift"))
    number = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order"))
    numbered = placed.withColumn("_block", block).withColumn("_number", number)
    return numbered.join(shifts, ["shard", "_block"]).select(
        "row.*",
        "shard",
        (F.col("_shift") + F.col("_number") - 1).cast("long").alias("slot"),
        "grown_shard",
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its slot there and its shard after adding one more.

    ``size`` is the text's UTF-8 length plus 16; ``text_crc32`` lets a reader of the shard
    check the text. A NULL text counts as an empty one.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
