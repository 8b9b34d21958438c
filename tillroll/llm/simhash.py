"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.llm.rows import row_hash, whole_row
from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

BITS = 64

#: Shingle hashes counted at a time, which bounds the memory of very long texts.
HASHES_AT_ONCE = 1 << 15


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number.

    A-Z count as a-z; words are runs of characters other than space and U+0009 to U+000D. Every
    shingle of ``shingle_words`` words, repeats included, votes with the bits of its XXH64 (seed
    42); a bit is set if over half the shingles have it. A shorter text is one shingle, a text
    without words (or NULL) has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, total, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, total - first)
        runs = zip(*(words[first + k : first + k + count] for k in range(min(shingle_words, len(words)))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8", count)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint_of`` each text, as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints ``max_bits`` or fewer bits apart agree under one of them.

    Each bit position gets a non-zero code of ``max_bits + 1`` bits, and there is a mask for each
    non-zero vector: it holds the positions whose code has an odd product with the vector. For
    any ``max_bits`` codes some vector is orthogonal to all, so its mask skips those positions.
    """
    vectors = range(1, 1 << (max_bits + 1))
    return [
        sum(1 << bit for bit in range(BITS) if (v & (bit % len(vectors) + 1)).bit_count() % 2) for v in vectors
    ]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def near_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Fingerprints meet under each covering mask. Where some do, they need no pairwise comparison:
    two of them are at most 2 bits apart exactly if flipping at most one bit of each gives the
    same number, and at most 1 apart exactly if clearing one same bit does. So each one names
    those numbers and is linked to the least that names the same, which takes a fixed number of
    rows for a fingerprint however many are alike. At most 65 fingerprints share such a number.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits is 1 or 2")
    masks = covering_masks(max_bits)
    tables = F.explode(
        F.array(*[F.struct(F.lit(k).alias("table"), F.lit(_signed(m)).cast("long").alias("mask")) for k, m in enumerate(masks)])
    )
    keyed = fingerprints.select("fingerprint", tables.alias("t")).select(
        "fingerprint", "t.table", "t.mask", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key")
    )
    shared = keyed.groupBy("table", "key").count().where("count > 1").select("table", "key")
    met = keyed.join(shared, ["table", "key"])
    bits = F.array(*[F.lit(_signed(1 << b)).cast("long") for b in range(BITS)])
    skipped = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    own = F.col("fingerprint")
    if max_bits == 2:
        names = F.concat(F.array(own), F.transform(skipped, lambda bit: own.bitwiseXOR(bit)))
        named = met.select("fingerprint", F.explode(names).alias("name"), F.lit(0).alias("bit"))
    else:
        names = F.transform(skipped, lambda bit: F.struct(own.bitwiseAND(F.bitwise_not(bit)).alias("name"), bit.alias("bit")))
        named = met.select("fingerprint", F.explode(names).alias("n")).select("fingerprint", "n.name", "n.bit")
    alike = named.groupBy("name", "bit").agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return alike.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b").distinct()


def near_duplicates(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``prints (doc_id, fingerprint)`` with their near-duplicate group and its smallest doc_id.

    ``component`` is the smallest fingerprint of the group, ``component_id`` the smallest doc_id
    reachable by links. Two documents are linked if their fingerprints differ in at most ``max_bits`` bits. Equal
    fingerprints are one vertex, so copies are never compared. A component whose ids are all NULL
    has a NULL component_id.
    """
    vertices = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "vertices")
    groups = connected_components(near_fingerprints(vertices, max_bits)).withColumnRenamed("vertex", "fingerprint")
    grouped = stored(
        vertices.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")),
        "grouped",
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "component").select("fingerprint", "component", "component_id")
    return prints.join(known, "fingerprint").select(*prints.columns, "component", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the smallest doc_id, NULL last.

    Among rows that share the smallest doc_id, the one with the smallest hash of its values stays.
    """
    hashed = row_hash(documents).alias("hash")
    prints = stored(
        documents.select("doc_id", hashed, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints"
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash"))
    groups = near_duplicates(prints, max_bits).groupBy("component").agg(first.alias("first"))
    kept = groups.select(F.col("first.doc_id").alias("kept_id"), "first.hash")
    rows = documents.select(whole_row(), "doc_id", hashed).join(kept, "hash").where("doc_id <=> kept_id")
    return rows.dropDuplicates(["doc_id", "hash"]).select("row.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the near-duplicate group it belongs to."""
    documents = read_table(spark, tables_dir, "documents")
    prints = stored(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "prints")
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
