"""Merkle manifest of a dataset: one root that proves every row, and a proof for each row."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import whole_row
from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

#: Leaves whose subtree is hashed in one piece: the largest power of the fanout up to this.
BLOCK_LEAVES = 4096

#: One level of a proof: the digests before and after the row's own node in its run.
STEP = "struct<left: string, right: string>"


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def field(value: Column) -> Column:
    """A value such that neighbours can't run together: its UTF-8 length, a colon and itself; NULL is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def _levels(leaves: list[str], leaves_of_group: int, fanout: int, size: int) -> list[list[str]]:
    """The nodes of a block's subtree, leaves first; a group smaller than a block ends at its own root."""
    levels, width = [leaves], 1
    while width < min(leaves_of_group, size):
        below = levels[-1]
        runs = range(0, len(below), fanout)
        levels.append([hashlib.sha256("".join(below[k : k + fanout]).encode()).hexdigest() for k in runs])
        width *= fanout
    return levels


def _block_root(fanout: int, size: int):
    @F.arrow_udf("string")
    def root(leaves: pa.Array, total: pa.Array) -> pa.Array:
        return pa.array([_levels(own, n, fanout, size)[-1][0] for own, n in zip(leaves.to_pylist(), total.to_pylist())], pa.string())

    return root


def _block_proofs(fanout: int, size: int):
    """For each leaf of a block, its proof up to the block's root."""

    @F.arrow_udf(f"array<array<{STEP}>>")
    def proofs(leaves: pa.Array, total: pa.Array) -> pa.Array:
        left, right, steps, blocks = [], [], [0], [0]
        for own, n in zip(leaves.to_pylist(), total.to_pylist()):
            levels = _levels(own, n, fanout, size)[:-1]
            for node in range(len(own)):
                for level in levels:
                    first = node - node % fanout
                    left.append("".join(level[first:node]))
                    right.append("".join(level[node + 1 : first + fanout]))
                    node //= fanout
                steps.append(len(left))
            blocks.append(len(steps) - 1)
        each = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        return pa.ListArray.from_arrays(pa.array(blocks, pa.int32()), pa.ListArray.from_arrays(pa.array(steps, pa.int32()), each))

    return proofs


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place in their ``group`` (0, 1, 2 ...) and the group's ``total`` rows.

    Sorted ranges are numbered side by side and shifted by the rows of the group before them, so
    one group may hold most rows. The sorted table is stored: a lost executor can't renumber it.
    """
    keys = ["group", *order]
    ranged = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()), "sorted"
    )
    # The id counts up within a task, from the task's number times 2^33.
    task = F.shiftright("id", 33)
    parts = ranged.groupBy("group", task.alias("task")).agg(F.count("*").alias("count"), F.min("id").alias("first"))
    before = F.sum("count").over(Window.partitionBy("group").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select(
        F.col("group").alias("_group"),
        F.col("task").alias("_task"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("count").over(Window.partitionBy("group")).alias("total"),
    )
    joined = ranged.join(shifts, F.col("group").eqNullSafe(F.col("_group")) & (task == F.col("_task")))
    return joined.withColumn("place", F.col("id") + F.col("_shift")).drop("_group", "_task", "_shift", "id")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Each block's ``root`` becomes its group's, and ``proof`` leads there: a butterfly exchange.

    ``blocks`` has ``group``, ``block`` (0, 1, 2 ...), ``blocks`` (of the group) and ``root``. In
    each round, ``fanout`` neighbouring subtrees swap their roots, block by block: the blocks at
    the same place of each. All of them then hash the common parent, so every block knows all
    ancestors when the rounds end, and nothing is passed down again. Where the last subtree is
    smaller than the others, its blocks each write to several. A round sends one short row for
    each block and neighbour, and there are as many rounds as levels.
    """
    state = stored(blocks.withColumn("proof", F.expr(f"cast(array() as array<{STEP}>)")), "round")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1  # blocks in a full subtree
    while width < most:
        tree, parent = F.floor(F.col("block") / width), F.floor(F.col("block") / (width * fanout))

        def blocks_of(subtree: Column) -> Column:
            return F.least(F.lit(width), F.col("blocks") - subtree * width)

        first = parent * fanout
        subtrees = F.filter(F.sequence(first, first + fanout - 1), lambda t: t * width < F.col("blocks"))
        place = F.col("block") - tree * width
        # To itself, and to the blocks at its place of the other subtrees, and at those that no one else has.
        receivers = F.flatten(
            F.transform(
                subtrees,
                lambda t: F.when(t == tree, F.array(F.col("block"))).otherwise(
                    F.transform(
                        F.filter(
                            F.sequence(F.lit(0), F.floor((width - 1 - place) / blocks_of(tree))),
                            lambda k: place + k * blocks_of(tree) < blocks_of(t),
                        ),
                        lambda k: t * width + place + k * blocks_of(tree),
                    )
                ),
            )
        )
        sent = state.select("group", "blocks", F.col("block").alias("sender"), "root", "proof", F.explode(receivers).alias("block"))
        own = F.col("sender") == F.col("block")
        met = sent.groupBy("group", "blocks", "block").agg(
            F.max(F.when(own, F.col("root"))).alias("root"),
            F.max(F.when(own, F.col("proof"))).alias("proof"),
            # One row for each subtree of the run.
            F.array_sort(F.collect_list(F.struct("sender", "root"))).alias("run"),
        )

        def side(chosen) -> Column:
            return F.array_join(F.transform(F.filter("run", lambda x: chosen(F.floor(x["sender"] / width))), lambda x: x["root"]), "")

        step = F.struct(side(lambda t: t < tree).alias("left"), side(lambda t: t > tree).alias("right"))
        growing = F.col("blocks") > width
        state = stored(
            met.withColumn("step", step).select(
                "group",
                "block",
                "blocks",
                F.when(growing, digest(F.concat("step.left", "root", "step.right"))).otherwise(F.col("root")).alias("root"),
                F.when(growing, F.concat("proof", F.array("step"))).otherwise(F.col("proof")).alias("proof"),
            ),
            "round",
        )
        width *= fanout
    return state


def _trees(rows: DataFrame, order: Sequence[str], fanout: int, size: int) -> DataFrame:
    """A tree over the ``leaf`` of each row of a ``group``: blocks of leaves with the group's root and their proof."""
    kept = [c for c in rows.columns if c not in ("group", "place")]
    # A block has at most `size` rows, whatever its group holds.
    blocks = stored(
        _numbered(rows, order)
        .groupBy("group", "total", F.floor(F.col("place") / size).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", F.struct(*kept).alias("kept")))).alias("members")),
        "blocks",
    )
    leaves = F.transform("members", lambda m: m["kept"]["leaf"])
    roots = blocks.select(
        "group", "block", F.ceil(F.col("total") / size).alias("blocks"), _block_root(fanout, size)(leaves, F.col("total")).alias("root")
    )
    upper = _exchange(roots, fanout).select(F.col("group").alias("_group"), F.col("block").alias("_block"), "root", "proof")
    return blocks.join(upper, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))).drop("_group", "_block")


def _proven(trees: DataFrame, fanout: int, size: int) -> DataFrame:
    """The rows of ``trees`` again, each with its whole ``proof``."""
    leaves = F.transform("members", lambda m: m["kept"]["leaf"])
    inner = _block_proofs(fanout, size)(leaves, F.col("total"))
    others = [c for c in trees.columns if c not in ("members", "proof")]
    each = trees.select(*others, F.col("proof").alias("upper"), F.arrays_zip("members", inner.alias("inner")).alias("zipped"))
    return each.select(*others, "upper", F.explode("zipped").alias("one")).select(
        *others, "one.members.kept.*", F.concat("one.inner", "upper").alias("proof")
    )


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, order: str, fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaves of each ``group``, by ``order``, form a tree: runs of ``fanout`` nodes are hashed
    together, level by level, until one is left, the ``subroot``; a run may be shorter, even one
    node. The subroots, by group, form the tree that ends in ``root``. NULLs come first and are a
    group like others; rows with equal ``order`` go by their leaves. ``fold(leaf, proof)`` gives
    ``root`` for an unchanged row. Input columns named like the new ones are replaced. All columns
    travel with their leaves, so give the few that are needed, not long texts.
    """
    if fanout < 2:
        raise ValueError("a run has at least two nodes")
    size = fanout
    while size * fanout <= block_leaves:
        size *= fanout
    leaves = rows.drop("subroot", "root", "proof").withColumn("leaf", leaf)
    leaves = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), "leaf", whole_row())
    trees = _trees(leaves, ["order", "leaf"], fanout, size)
    tops = trees.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("of"), F.col("root").alias("leaf"))
    upper = _proven(_trees(tops, ["of"], fanout, size), fanout, size).select("of", F.col("root").alias("top"), F.col("proof").alias("above"))
    whole = trees.join(upper, F.col("group").eqNullSafe(F.col("of"))).select(
        "total", "members", F.concat("proof", "above").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )
    return _proven(whole, fanout, size).select("row.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proves every document against the manifest's root, after tampering with one in seven.

    The tampered documents (by the checksum of their id) say one character more than they have;
    only they must fail. ``proof_sha256`` stands for the proof's digests, from leaf to root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = read_table(spark, tables_dir, "documents").select(*columns)

    def leaf(n_chars: Column) -> Column:
        return digest(F.concat(*[field(n_chars if c == "n_chars" else F.col(c)) for c in columns]))

    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    slim = documents.select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("own"), F.when(tampered, leaf(F.try_add("n_chars", F.lit(1)))).alias("changed")
    )
    proven = merkle_manifest(slim, F.col("own"), "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings).alias("proof_sha256"),
        fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
