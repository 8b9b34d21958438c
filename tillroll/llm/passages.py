"""Removing passages that repeat anywhere in a corpus, word for word.

The suffixes of all texts are compared in their first ``window`` words: suffixes that agree so
far meet in one deep node of the corpus' suffix tree, and all but the first of them repeat a
passage. The tree is cut into subtrees by variable-length prefixes. A suffix's prefix ends with
the run of ``ANCHOR_WORDS`` words that has the smallest hash within the window; neighbouring
suffixes mostly end at the same run, so they travel together in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.grouped import complete_groups
from tillroll.llm.rows import whole_row
from tillroll.llm.stored import stored
from tillroll.llm.tokens import mix, slices, span_hashes, split_words
from tillroll.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 5

#: Bytes sent of each window's hash; with the hash of the anchor they tell windows apart.
HASH_BYTES = 6

#: Share of the documents in which frequent anchors are looked for, how often one has to occur
#: there, and how many are noted. These split large subtrees and do not change any result.
SAMPLE = 0.01
FREQUENT = 8
FREQUENT_ANCHORS = 100_000

SUFFIXES = "key long, doc long, start int, count int, hashes binary"


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Of all windows of ``texts``: row, first word in it, hash, and hash of the anchor."""
    words = split_words(texts)
    hashes, at = words.hashes(), words.runs(window)
    if not len(at):
        return at, at, hashes[:0], hashes[:0]
    row = words.text_of_word()[at]
    begin = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    low = span_hashes(hashes, begin, begin + ANCHOR_WORDS)
    width, goal = 1, window - ANCHOR_WORDS + 1
    while width < goal:
        step = min(width, goal - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return row, at - words.first[row], span_hashes(hashes, at, at + window), low[at]


def _repeats(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows occur before, the rows being in order of document and start."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    out = np.zeros(len(order), dtype=bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _stretches(doc: np.ndarray, start: np.ndarray, key: np.ndarray | None = None) -> np.ndarray:
    """Where a new stretch of neighbouring windows (of one key) begins, and the end."""
    new = np.ones(len(doc) + 1, dtype=bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    if key is not None:
        new[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _repeated(doc: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    cuts = _stretches(doc, start)
    return [doc[cuts[:-1]], start[cuts[:-1]].astype(np.int32), np.diff(cuts).astype(np.int32)]


def _suffixes(window: int, frequent: np.ndarray):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffixes by subtree; repeats inside a slice are settled here and sent without hashes."""
        for batch in batches:
            for first, piece in slices(batch["text"]):
                ids = batch["doc"].slice(first, len(piece)).to_numpy()
                by_id = np.argsort(ids, kind="stable")
                row, start, hashes, anchor = _windows(piece.take(pa.array(by_id)), window)
                doc = ids[by_id][row]
                again = _repeats(hashes, doc, start)
                settled = _repeated(doc[again], start[again])
                none = pa.nulls(len(settled[0]), pa.binary())
                yield pa.record_batch([pa.array(x) for x in (settled[0], *settled)] + [none], SUFFIX_NAMES)

                doc, start, hashes, anchor = (x[~again] for x in (doc, start, hashes, anchor))
                key = np.where(np.isin(anchor, frequent), mix(hashes), anchor).view(np.int64)
                cuts = _stretches(doc, start, key)
                sent = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                places = pa.py_buffer((cuts * HASH_BYTES).astype(np.int32))
                binary = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, places, pa.py_buffer(sent)])
                at = cuts[:-1]
                columns = [key[at], doc[at], start[at].astype(np.int32), np.diff(cuts).astype(np.int32)]
                yield pa.record_batch([*map(pa.array, columns), binary], SUFFIX_NAMES)

    return suffixes


SUFFIX_NAMES = ["key", "doc", "start", "count", "hashes"]


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in whole subtrees: all suffixes of a deep node but the first."""
    names = SUFFIX_NAMES[1:4]
    for rows in complete_groups(batches):
        settled = rows.filter(rows["hashes"].is_null())
        yield from settled.select(names).to_batches()
        rows = rows.filter(rows["hashes"].is_valid())
        key, doc, start, count = (rows[c].to_numpy() for c in SUFFIX_NAMES[:4])
        sent = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        hashes = np.zeros((len(sent), 8), dtype=np.uint8)
        hashes[:, :HASH_BYTES] = sent
        key, doc = np.repeat(key, count), np.repeat(doc, count)
        start = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(len(doc))
        node = mix(key.view(np.uint64)) + mix(hashes.view(np.uint64).ravel() + np.uint64(1))
        again = _repeats(node, doc, start)
        yield pa.record_batch([pa.array(x) for x in _repeated(doc[again], start[again])], names)


def _frequent_anchors(documents: DataFrame, window: int) -> np.ndarray:
    @F.arrow_udf("array<long>")
    def anchors(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for first, piece in slices(texts):
            row, _, _, anchor = _windows(piece, window)
            for k in np.unique(row):
                out[first + k] = np.unique(anchor[row == k]).view(np.int64).tolist()
        return pa.array(out, pa.list_(pa.int64()))

    found = (
        documents.sample(SAMPLE, seed=1)
        .select(F.explode(anchors("text")).alias("anchor"))
        .groupBy("anchor")
        .count()
        .where(F.col("count") >= FREQUENT)
        .orderBy(F.desc("count"), "anchor")
        .limit(FREQUENT_ANCHORS)
    )
    return np.array([r["anchor"] for r in found.collect()], dtype=np.int64).view(np.uint64)


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, start, count)``: runs of ``count`` windows, from word ``start`` on, that occur before.

    A window is ``window`` words of one document; it occurs before if the same words start in a
    document with a smaller doc_id, or earlier in the same document. NULL ids come last and, like
    any ids that are equal, name one document. NULL texts have no words. A run of ``count``
    windows covers ``count + window - 1`` words: a maximal repeat.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "text").where("text is not null")
    frequent = _frequent_anchors(rows, window)
    return (
        rows.mapInArrow(_suffixes(window, frequent), SUFFIXES)
        .repartition("key")
        .sortWithinPartitions("key", "doc", "start")
        .mapInArrow(_deep_nodes, "doc long, start int, count int")
        .withColumn("doc_id", F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")))
        .select("doc_id", "start", "count")
    )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with ``kept`` (the words that no repeated window covers), ``n_words`` and ``n_removed``.

    Kept words are joined by single spaces. Whether a window repeats is judged on the input, so the
    first copy of every passage stays whole. Input columns named like the new ones are replaced.
    """
    passages = stored(repeated_passages(documents, window), "passages")
    runs = passages.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_list(F.struct("start", "count")).alias("_runs"))

    @F.arrow_udf("struct<kept: string, n_words: long, n_removed: long>")
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), dtype=bool)
            for run in found.as_py() or []:
                keep[run["start"] : run["start"] + run["count"] + window - 1] = False
            left = [w for w, k in zip(words, keep.tolist()) if k]
            out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        kinds = (pa.string(), pa.int64(), pa.int64())
        columns = zip(*out) if out else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["kept", "n_words", "n_removed"]
        )

    return (
        documents.drop("kept", "n_words", "n_removed")
        .select(whole_row())
        .join(runs, F.col("row.doc_id").eqNullSafe(F.col("_doc_id")), "left")
        .select("row", kept("row.text", "_runs").alias("found"))
        .select("row.*", "found.*")
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses to repeated passages, and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")
    )
