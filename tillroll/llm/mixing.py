"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import row_hash, whole_row
from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

#: No document is taken more often than this.
MOST_COPIES = 2

#: Classes that a source's documents are cut into by rank; only the class in which its
#: sample ends has to be ordered.
RANK_CLASSES = 4096

#: Documents above this part of their source's target are settled one by one before the others.
LONG_PART = 0.01

#: Single documents added at the end of a source's sample, each the largest that still fits.
TOP_UPS = 3


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and U+0009 to U+000D; NULL has none."""
    gap = r"[\x20\x09-\x0D]+"
    at_start = F.substring(text, 1, 1).rlike(gap).cast("long")
    at_end = F.substring(text, -1, 1).rlike(gap).cast("long")
    parts = F.size(F.split(text, gap)) - at_start - at_end
    return F.when(text.isNull() | (text == ""), F.lit(0).cast("long")).otherwise(parts)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``sources (source, source_size)`` with the words to take from each, ``target``.

    Sources in order of their name (code points, NULL last) get ``weights`` in turn and share
    ``share`` times all words by weight. A target ends at ``MOST_COPIES`` times the source;
    what is left over goes to the others by weight, until none is above. In order of words
    per weight, the sources that end at their limit come first, so running sums find them.
    There is one row per source here, never one per document.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    weighted = sources.select("*", weight.alias("weight"), most.alias("most"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.select("*", (left / others).alias("level"))
    # The first source below its limit has the highest such level, which holds for all that follow.
    fixed = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return level.select(
        "source",
        "source_size",
        F.when(fixed.isNull(), F.col("most")).otherwise(F.least("most", fixed * F.col("weight"))).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    preference: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Every row of ``documents`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A document's expected copies are its source's target over its size, times ``preference``
    relative to the source's mean (all equal if not given). The whole part is certain; the rest
    is the chance of one copy more. Pareto order sampling draws these: documents are ranked by
    their random odds over their inclusion odds, and the first are taken up to the source's
    missing words. Documents above a hundredth of the target are settled before the others, each by
    its own draw as long as it fits, so that the others can still meet the target; a few documents
    that still fit then close the gap. Draws are hashes of the
    rows, so reruns agree; rows equal in all columns are taken or left together. NULL sources
    are a source of their own; rows without words are taken zero times. Input columns named
    like the new ones are replaced.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    return _drawn(documents, weights, share, preference, seed).select("row.*", "size", "source_size", "target", "copies")


def mixed_documents(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    preference: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as ``mix_sources`` takes it."""
    drawn = _drawn(documents, weights, share, preference, seed).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _drawn(
    documents: DataFrame, weights: Sequence[float], share: float, preference: Column | None, seed: int
) -> DataFrame:
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_hash(documents)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    liking = F.greatest(F.lit(0.0), F.coalesce(preference, F.lit(0.0))) if preference is not None else F.lit(1.0)
    rows = documents.select(
        whole_row(),
        "source",
        word_count(F.col("text")).alias("size"),
        chance.alias("_chance"),
        liking.cast("double").alias("_liking"),
    )
    slim = stored(rows.select("source", "size", "_chance", "_liking"), "sizes")

    totals = slim.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("_liking")).alias("liked")
    )
    targets = stored(
        source_targets(totals.select("source", "source_size"), weights, share)
        .join(totals.select(F.col("source").alias("_s"), "liked"), F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .withColumn("per_liking", F.when(F.col("liked") > 0, F.col("target") / F.col("liked")).otherwise(0.0)),
        "targets",
    )

    ranked = _ranked(slim, targets).where("size > 0")
    is_long = F.col("size") > F.col("target") * LONG_PART
    certain = ranked.groupBy("source").agg(F.sum(F.col("size") * F.col("_whole")).alias("certain"))
    missing = targets.join(certain.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", (F.col("target") - F.coalesce("certain", F.lit(0))).alias("missing")
    )
    open_rows = ranked.where(F.col("_whole") < MOST_COPIES)
    cuts = _cuts(open_rows.where(~is_long), _settled(open_rows.where(is_long), open_rows, missing))

    chosen = _ranked(rows, targets).join(
        cuts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left"
    )
    more = (F.col("_whole") < MOST_COPIES) & (
        (~is_long & (F.col("_rank") <= F.col("cut"))) | F.array_contains("extra", F.col("_rank"))
    )
    return chosen.select(
        "row",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") == 0, 0)
        .otherwise(F.col("_whole") + F.coalesce(more, F.lit(False)).cast("int"))
        .cast("int")
        .alias("copies"),
    )


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def _ranked(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` with their certain copies, and their Pareto rank mapped from (0, inf) to (0, 1]."""
    of_source = targets.select(F.col("source").alias("_source"), "source_size", "target", "per_liking")
    expected = F.least(F.lit(float(MOST_COPIES)), F.col("_liking") * F.col("per_liking"))
    rank = _odds(F.col("_chance")) / _odds(F.col("_part"))
    return (
        rows.join(of_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_whole", F.floor(expected).cast("int"))
        .withColumn("_part", expected - F.col("_whole"))
        .withColumn("_rank", F.when(F.col("_part") > 0, rank / (1 + rank)).otherwise(F.lit(1.0)))
        .drop("_source", "_part")
    )


def _settled(long: DataFrame, ranked: DataFrame, missing: DataFrame) -> DataFrame:
    """``missing (source, missing)`` after the long documents: what they leave, and the ``extra`` ranks taken.

    The longest come first. Each follows its own draw, unless it no longer fits or the documents
    behind it could not fill the rest; then the choice that ends nearer to the target is made.
    A source has a few hundred at most, as each holds a part of its target.
    """
    items = long.groupBy("source", "_rank").agg(F.sum("size").alias("size"))
    lists = items.groupBy(F.col("source").alias("_s")).agg(
        F.sort_array(F.collect_list(F.struct("size", "_rank")), asc=False).alias("items")
    )
    totals = ranked.groupBy(F.col("source").alias("_t")).agg(F.sum("size").cast("double").alias("others"))

    def state(left: Column, others: Column, extra: Column) -> Column:
        return F.named_struct(F.lit("left"), left, F.lit("others"), others, F.lit("extra"), extra)

    def settle(at: Column, item: Column) -> Column:
        behind, over = at["others"] - item["size"], item["size"] - at["left"]
        # A rank below one half means that the draw is below the inclusion chance.
        take = F.when(over <= 0, (item["_rank"] < 0.5) | (at["left"] > behind)).otherwise(at["left"] - behind > over)
        return F.when(take, state(at["left"] - item["size"], behind, F.concat(at["extra"], F.array(item["_rank"])))).otherwise(
            state(at["left"], behind, at["extra"])
        )

    nothing = F.array().cast("array<double>")
    start = state(F.col("missing").cast("double"), F.coalesce("others", F.lit(0.0)), nothing)
    joined = missing.join(lists, F.col("source").eqNullSafe(F.col("_s")), "left").join(
        totals, F.col("source").eqNullSafe(F.col("_t")), "left"
    )
    end = F.when(F.col("items").isNull(), start).otherwise(F.aggregate("items", start, settle))
    return joined.select("source", end.alias("end")).select("source", F.col("end.left").alias("missing"), F.col("end.extra").alias("extra"))


def _cuts(ranked: DataFrame, missing: DataFrame) -> DataFrame:
    """Per source, the last rank taken (``cut``) and all ranks taken beside those (``extra``).

    Sizes are summed per rank class first, so that only the class in which the missing words
    run out is put in order.
    """
    rank_class = F.floor(F.col("_rank") * RANK_CLASSES).cast("int")
    by_class = ranked.groupBy("source", rank_class.alias("_class")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("_class"))
    classes = _with(by_class.withColumn("upto", upto), missing)
    last = stored(
        missing.join(
            classes.where("upto <= missing")
            .groupBy(F.col("source").alias("_s"))
            .agg(F.max("_class").alias("full"), F.max("upto").alias("taken")),
            F.col("source").eqNullSafe(F.col("_s")),
            "left",
        ).select("source", "missing", "extra", F.coalesce("full", F.lit(-1)).alias("full"), F.coalesce("taken", F.lit(0)).alias("taken")),
        "classes",
    )
    # The next class that has documents holds the end of the sample.
    partial = _with(by_class, last).where(F.col("_class") > F.col("full")).groupBy("source").agg(F.min("_class").alias("end"))
    inside = _with(_with(ranked, last), partial).where(rank_class == F.col("end"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("_rank")) + F.col("taken")
    end = (
        inside.withColumn("upto", running)
        .where("upto <= missing")
        .groupBy(F.col("source").alias("_s"))
        .agg(F.max("_rank").alias("cut"), F.max("upto").alias("upto"))
    )
    cuts = last.join(end, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source",
        F.coalesce("cut", (F.col("full") + 1) / F.lit(float(RANK_CLASSES)) - F.lit(2.0**-53)).alias("cut"),
        (F.col("missing") - F.coalesce("upto", "taken")).alias("left"),
        "extra",
    )
    for _ in range(TOP_UPS):
        cuts = stored(cuts, "cuts")
        fits = _with(ranked, cuts).where(
            (F.col("_rank") > F.col("cut")) & ~F.array_contains("extra", F.col("_rank")) & (F.col("size") <= 2 * F.col("left"))
        )
        best = (
            fits.where("abs(left - size) < left")
            .groupBy(F.col("source").alias("_s"))
            .agg(F.min(F.struct(F.abs(F.col("left") - F.col("size")).alias("gap"), "_rank", "size")).alias("best"))
        )
        cuts = cuts.join(best, F.col("source").eqNullSafe(F.col("_s")), "left").select(
            "source",
            "cut",
            (F.col("left") - F.coalesce("best.size", F.lit(0))).alias("left"),
            F.when(F.col("best").isNull(), F.col("extra"))
            .otherwise(F.concat("extra", F.array("best._rank")))
            .alias("extra"),
        )
    return stored(cuts.select("source", "cut", "extra"), "cuts")


def _with(rows: DataFrame, of_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of the table ``of_source``, NULL being a source like others."""
    return rows.join(of_source.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def longer_first(text: Column) -> Column:
    """A preference for connected text: from 1,000 characters on, a quarter more copies are expected."""
    return F.when(F.length(text) >= 1000, 1.25).otherwise(1.0)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, repeats counted."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents, preference=longer_first(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
