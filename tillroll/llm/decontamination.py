"""Benchmark items inside documents, by size-partitioned MinHash containment search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import LOWER, mix, slices, span_hashes, split_words
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5

#: Share of an item's distinct shingles that a contaminated document holds.
CONTAINED = 0.8

#: MinHash functions. A window that holds an item whole shares a minimum with it with a chance of
#: at least 1/4 for each function, so all 32 miss it once in 10,000 windows.
FUNCTIONS = 32
FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)

#: Benchmark text searched for in one pass, at most; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts`` (A-Z as a-z), and where those of each text begin."""
    words = split_words(texts, LOWER)
    hashes = words.hashes()
    begin = words.runs(SHINGLE_WORDS)
    return span_hashes(hashes, begin, begin + SHINGLE_WORDS), np.searchsorted(begin, words.first)


@dataclass(frozen=True)
class Items:
    """Benchmark items in partitions by their number of distinct shingles, with their minima."""

    ids: list[int]
    shingles: list[np.ndarray]
    #: For each size class (items of up to 2**size shingles): by function, sorted minima and their items.
    classes: dict[int, list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, ids: list[int], texts: pa.Array) -> Items:
        hashes, first = shingles(texts)
        found = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        sizes = np.array([math.ceil(math.log2(len(x))) if len(x) else -1 for x in found], dtype=int)
        classes = {}
        for size in sorted({*sizes.tolist()} - {-1}):
            members = np.flatnonzero(sizes == size)
            minima = np.array([(found[k][:, None] * FACTORS).min(axis=0) for k in members])
            classes[size] = [(column[o := np.argsort(column)], members[o]) for column in minima.T]
        return cls(ids, found, classes)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, containment) of all items found in texts with these shingles.

        Every item of up to w shingles lies inside one of the windows of 2w shingles that begin at
        every w-th shingle. Windows are pairs of blocks, and larger blocks join smaller ones.
        """
        if not self.classes or not len(hashes):
            return
        smallest = min(self.classes)
        blocks = -(-np.diff(first) >> smallest)
        text = np.repeat(np.arange(len(blocks)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = first[text] + (number << smallest)
        base = np.stack([np.minimum.reduceat(hashes * factor, start) for factor in FACTORS])
        candidates = set()
        for size, functions in self.classes.items():
            joined = np.flatnonzero(number % (1 << (size - smallest)) == 0)
            minima, owner = np.minimum.reduceat(base, joined, axis=1), text[joined]
            pair = owner[1:] == owner[:-1]
            minima[:, :-1][:, pair] = np.minimum(minima[:, :-1], minima[:, 1:])[:, pair]
            for (known, items), column in zip(functions, minima):
                low, high = np.searchsorted(known, column, "left"), np.searchsorted(known, column, "right")
                for window in np.flatnonzero(high > low):
                    candidates.update((int(owner[window]), int(k)) for k in items[low[window] : high[window]])
        for row, item in sorted(candidates):
            contained = np.isin(self.shingles[item], hashes[first[row] : first[row + 1]]).mean()
            if contained >= CONTAINED:
                yield row, item, float(contained)


def found_items(text: Column, items: Items) -> Column:
    """Items that each whole text holds, as an array of ``item_id`` and ``containment``."""

    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for start, piece in slices(texts):
            for row, item, contained in items.search(*shingles(piece)):
                out[start + row].append({"item_id": items.ids[item], "containment": contained})
        kind = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return search(text)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size, each small enough to send to every task."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        if part.num_rows:
            yield Items.of(part["item_id"].to_pylist(), part["text"].combine_chunks())


def contaminations(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, containment)``: benchmark items held by each whole document.

    A document holds an item if it has at least 80% of the item's distinct shingles of five words.
    Candidates come from equal MinHash values of an item and a stretch of the document of like
    size, so an item is found in a document of any length; the share is then counted exactly.
    Items of fewer than five words and NULL texts are never found. Repeated rows are each reported.
    """
    parts = [
        documents.select("doc_id", F.explode(found_items(F.col("text"), items)).alias("found")).select(
            "doc_id", "found.item_id", "found.containment"
        )
        for items in benchmark_blocks(benchmark)
    ]
    none = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    return reduce(DataFrame.unionAll, parts) if parts else none


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold an item of ``benchmark``."""
    for items in benchmark_blocks(benchmark):
        documents = documents.where(F.size(found_items(F.col("text"), items)) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    return contaminations(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
