"""Text quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import GAP, slices, split_words
from tillroll.sources.tables import read_table

WORD_FEATURES = 4096
STRUCTURE_FEATURES = 10
FEATURES = WORD_FEATURES + STRUCTURE_FEATURES
FACTORS = 8

#: Labelled documents that the machine learns from, at most.
TRAINING_ROWS = 12_000

#: Steps of 128 rows that training takes at least, however few rows there are.
LEAST_STEPS = 200

#: Texts scored together.
TEXTS_AT_ONCE = 512

#: Documents from this score on count as good.
GOOD_SCORE = 0.7


def text_features(texts: pa.Array, characters: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of ``texts``, some hundred at a time, in order.

    Hashed words carry the square root of their share of the text. The others are shares of
    capitals, digits, other ASCII signs and non-ASCII bytes, distinct words, word length, size,
    lines, the metadata's character count, and a constant for texts without words.
    """
    for start, piece in slices(texts):
        for at in range(0, len(piece), TEXTS_AT_ONCE):
            part = piece.slice(at, TEXTS_AT_ONCE)
            noted = characters.slice(start + at, len(part)).fill_null(0).to_numpy(zero_copy_only=False)
            yield _features(part, noted)


def _features(texts: pa.Array, characters: np.ndarray) -> np.ndarray:
    words = split_words(texts)
    rows, counts = len(texts), words.counts()
    cell = words.text_of_word() * WORD_FEATURES + (words.hashes() % np.uint64(WORD_FEATURES)).astype(np.int64)
    bag = np.bincount(cell, minlength=rows * WORD_FEATURES).reshape(rows, WORD_FEATURES)
    some = np.maximum(counts, 1)
    out = np.zeros((rows, FEATURES), dtype=np.float32)
    out[:, :WORD_FEATURES] = np.sqrt(bag / some[:, None])

    data = words.data
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    lower = (data >= 97) & (data <= 122)
    wide = data >= 128
    sign = ~(upper | digit | lower | wide | GAP[data])
    size = np.maximum(np.diff(words.offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(sums[words.offsets]) / size

    structure = [
        share(upper),
        share(digit),
        3 * share(sign),
        share(wide),
        (bag > 0).sum(axis=1) / np.minimum(some, WORD_FEATURES),
        np.diff(words.offsets) / some / 20,
        np.log1p(counts) / 10,
        10 * share(data == 10),
        np.log1p(np.maximum(characters, 0)) / 12,
        counts == 0,
    ]
    out[:, WORD_FEATURES:] = np.minimum(np.stack(structure, axis=1), 3)
    return out


@dataclass(frozen=True)
class FactorisationMachine:
    """A score from single features and, through low-rank factors, from all pairs of them."""

    constant: float
    weights: np.ndarray  # (features,)
    factors: np.ndarray  # (features, factors)

    def logits(self, x: np.ndarray) -> np.ndarray:
        """All pairwise interactions in linear time: half of (sum of vx)^2 less the sum of (vx)^2."""
        return self.constant + x @ self.weights + 0.5 * (
            (x @ self.factors) ** 2 - (x * x) @ (self.factors**2)
        ).sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(
    sparse: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, passes: int = 12, seed: int = 7
) -> FactorisationMachine:
    """A machine fitted by Adam on sparse rows ``(row starts, columns, values)`` and 0/1 labels."""
    starts, columns, values = sparse
    rng = np.random.default_rng(seed)
    w = np.zeros(FEATURES + 1, dtype=np.float32)
    v = rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)
    if not len(labels):
        return FactorisationMachine(0.0, w[:-1], v)
    state = [np.zeros_like(p) for p in (w, w, v, v)]
    step = 0
    passes = max(passes, LEAST_STEPS * 128 // len(labels))
    for lap in range(passes):
        order = rng.permutation(len(labels))
        rate = 0.02 * (1 - lap / passes) + 0.001
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            x = np.zeros((len(rows), FEATURES), dtype=np.float32)
            for k, row in enumerate(rows):
                x[k, columns[starts[row] : starts[row + 1]]] = values[starts[row] : starts[row + 1]]
            machine = FactorisationMachine(float(w[-1]), w[:-1], v)
            error = ((machine.scores(x) - labels[rows]) / len(rows)).astype(np.float32)
            summed = x @ v
            slope_v = x.T @ (error[:, None] * summed) - v * (error @ (x * x))[:, None] + 1e-5 * v
            slope_w = np.append(error @ x + 1e-5 * w[:-1], error.sum())
            step += 1
            for p, slope, (mean, square) in ((w, slope_w, state[:2]), (v, slope_v, state[2:])):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(w[-1]), w[:-1], v)


def _character_count(documents: DataFrame) -> Column:
    return (F.col("n_chars") if "n_chars" in documents.columns else F.lit(0)).cast("double")


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A machine that predicts ``labels.quality`` (0 or 1) from a document's text and ``n_chars``.

    It learns from at most ``rows`` labelled documents, chosen by a hash of their ids; rows with a
    NULL id or label are left out. Without any, every score is 0.5.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def sparse(texts: pa.Array, characters: pa.Array) -> pa.Array:
        columns, values, ends = [], [], [0]
        for x in text_features(texts, characters):
            row, column = np.nonzero(x)
            columns.append(column.astype(np.int32))
            values.append(x[row, column])
            ends.extend(ends[-1] + np.cumsum(np.bincount(row, minlength=len(x))))
        ends = pa.array(ends, pa.int32())
        lists = [
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c) if c else [], kind))
            for c, kind in ((columns, pa.int32()), (values, pa.float32()))
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    table = (
        documents.select("doc_id", "text", _character_count(documents).alias("characters"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", sparse("text", "characters").alias("x"))
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    if not table.num_rows:
        return fit((np.zeros(1, int), np.zeros(0, int), np.zeros(0)), np.zeros(0))
    x = table["x"].combine_chunks()
    columns, values = x.field("columns"), x.field("values")
    starts = np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())])
    return fit(
        (starts, columns.flatten().to_numpy(), values.flatten().to_numpy()), table["quality"].to_numpy()
    )


def quality_score(documents: DataFrame, machine: FactorisationMachine) -> Column:
    """The score (0 to 1) of each whole text of ``documents``; empty and NULL texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, characters: pa.Array) -> pa.Array:
        found = [machine.scores(x) for x in text_features(texts, characters)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(F.col("text"), _character_count(documents))


def held_out(documents: DataFrame, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, decided by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def drop_low_quality(documents: DataFrame, labels: DataFrame, least: float = GOOD_SCORE) -> DataFrame:
    """``documents`` without those that the machine, fitted to ``labels``, scores below ``least``."""
    machine = train_quality(documents, labels)
    return documents.where(quality_score(documents, machine) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a machine that has not seen the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    machine = train_quality(documents, labels.where(~held_out(labels)))
    return documents.select(
        "doc_id", held_out(documents).alias("held_out"), quality_score(documents, machine).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
