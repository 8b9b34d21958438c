"""Language of texts by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import slices
from tillroll.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 16

#: The network reads a text word by word; longer words are read in stretches of this many bytes.
WORD_BYTES = 24

#: Training: documents for each language, words drawn from each of them, and steps of 256 words.
TRAINING_ROWS = 1500
TRAINING_WORDS = 60
TRAINING_STEPS = 900

#: Words whose result a task remembers.
REMEMBERED_WORDS = 200_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Direction:
    """One gated recurrent layer that reads the bytes of words from one side."""

    byte: np.ndarray  # (256, 3 H): what each byte adds to the update gate, reset gate and candidate
    gates: np.ndarray  # (H, 2 H)
    candidate: np.ndarray  # (H, H)

    def read(self, words: np.ndarray) -> tuple[np.ndarray, list]:
        """The state after each byte of ``words`` (words, length), and what the way back needs."""
        h = np.zeros((len(words), HIDDEN), dtype=np.float32)
        states, kept = np.empty((words.shape[1], len(words), HIDDEN), dtype=np.float32), []
        for t in range(words.shape[1]):
            x = self.byte[words[:, t]]
            zr = _sigmoid(x[:, : 2 * HIDDEN] + h @ self.gates)
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(x[:, 2 * HIDDEN :] + (r * h) @ self.candidate)
            kept.append((h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states, kept

    def slopes(self, words: np.ndarray, kept: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: slopes of the three matrices, from those of the states."""
        byte, gates, candidate = (np.zeros_like(p) for p in (self.byte, self.gates, self.candidate))
        back = np.zeros((len(words), HIDDEN), dtype=np.float32)
        for t in range(words.shape[1] - 1, -1, -1):
            h, z, r, c = kept[t]
            back = back + above[t]
            dc = back * z * (1 - c * c)
            dz = back * (c - h) * z * (1 - z)
            through = dc @ self.candidate.T
            dr = through * h * r * (1 - r)
            dzr = np.concatenate([dz, dr], axis=1)
            candidate += (r * h).T @ dc
            gates += h.T @ dzr
            np.add.at(byte, words[:, t], np.concatenate([dzr, dc], axis=1))
            back = back * (1 - z) + through * r + dzr @ self.gates.T
        return [byte, gates, candidate]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray  # (2 H + 1, languages)

    def parameters(self) -> list[np.ndarray]:
        return [p for d in (self.forward, self.backward) for p in (d.byte, d.gates, d.candidate)] + [self.out]

    def positions(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log-probabilities of each language at each byte (length, words, languages)."""
        ahead, kept = self.forward.read(words)
        behind, kept_back = self.backward.read(words[:, ::-1])
        states = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        logits = states @ self.out
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), states, (kept, kept_back)

    def slopes(self, words: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        found, states, (kept, kept_back) = self.positions(words)
        error = np.exp(found)
        error[:, np.arange(len(words)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        above = error @ self.out[:-1].T
        return [
            *self.forward.slopes(words, kept, above[:, :, :HIDDEN]),
            *self.backward.slopes(words[:, ::-1], kept_back, above[::-1, :, HIDDEN:]),
            np.einsum("twh,twl->hl", states, error),
        ]


def word_bytes(word: bytes) -> bytes:
    return b" " + word + b" "


def by_length(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``words`` as byte matrices, those of one length together, with their places."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        yield places, np.frombuffer(b"".join(words[k] for k in places), np.uint8).reshape(-1, size)


def fit(words: list[bytes], labels: np.ndarray, languages: list[str], steps: int = TRAINING_STEPS) -> LanguageModel:
    """A model trained by Adam on words of one length at a time, each language as often as another."""
    rng = np.random.default_rng(11)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    sides = [Direction(start(256, 3 * HIDDEN), start(HIDDEN, 2 * HIDDEN), start(HIDDEN, HIDDEN)) for _ in range(2)]
    model = LanguageModel(languages, *sides, start(2 * HIDDEN + 1, len(languages)))
    if len(languages) < 2:
        return model
    groups = list(by_length(words))
    share = np.array([len(places) for places, _ in groups]) / len(words)
    weight = (1 / np.bincount(labels, minlength=len(languages)).clip(1))[labels]
    chances = [np.cumsum(weight[places]) / weight[places].sum() for places, _ in groups]
    parameters = model.parameters()
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        k = rng.choice(len(groups), p=share)
        picked = np.searchsorted(chances[k], rng.random(256)).clip(max=len(chances[k]) - 1)
        rate = 0.02 * (1 - step / (steps + 1))
        for p, slope, mean, square in zip(
            parameters, model.slopes(groups[k][1][picked], labels[groups[k][0][picked]]), means, squares
        ):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def train_language(documents: DataFrame, rows: int = TRAINING_ROWS, words: int = TRAINING_WORDS) -> LanguageModel:
    """A model of the languages in ``documents.lang``, from at most ``rows`` documents of each.

    The documents are chosen by a hash of their ids, and ``words`` words are drawn from each whole
    text. Rows without a text or language are left out. Without any, the model knows no language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = documents.where("lang is not null and text is not null and doc_id is not null")
    # The first by hash lie among the lowest hashes: only a few times as many as wanted are ranked.
    sizes = known.groupBy("lang").agg((4 * rows / F.count("*")).alias("_part"))
    low = known.select("lang", "doc_id").join(sizes, "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("_part"))
    chosen = low.select("lang", "doc_id", F.row_number().over(order).alias("_rank")).where(F.col("_rank") <= rows)

    @F.arrow_udf("array<binary>")
    def drawn(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = text.as_py().encode().split()
            rng = np.random.default_rng(len(found))
            out.append([word_bytes(found[k][:WORD_BYTES]) for k in rng.integers(0, len(found), words)] if found else [])
        return pa.array(out, pa.list_(pa.binary()))

    table = (
        known.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
        .select("doc_id", "lang", drawn("text").alias("words"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    )
    languages = sorted(set(table["lang"].to_pylist()))
    lists = table["words"].to_pylist()
    labels = np.repeat([languages.index(x) for x in table["lang"].to_pylist()], [len(x) for x in lists]).astype(int)
    return fit([w for x in lists for w in x], labels, languages if len(labels) else [])


class Reader:
    """Adds up what a model says about the bytes of whole texts, remembering words seen before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.row: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.model.languages) + 1), dtype=np.float32)

    def _learn(self, words: list[bytes]) -> None:
        sums = np.zeros((len(words), self.sums.shape[1]), dtype=np.float32)
        for places, matrix in by_length([word_bytes(w) for w in words]):
            for at in range(0, len(places), 4096):
                found, _, _ = self.model.positions(matrix[at : at + 4096])
                sums[places[at : at + 4096], :-1] = found.sum(axis=0)
            sums[places, -1] = matrix.shape[1]
        self.row.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def pooled(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probabilities (texts, languages): the geometric mean over all bytes of a text."""
        words, counts = [], []
        for text in texts:
            found = (text or "").encode().split()
            if found and max(map(len, found)) > WORD_BYTES:
                found = [w[k : k + WORD_BYTES] for w in found for k in range(0, len(w), WORD_BYTES)]
            words += found
            counts.append(len(found))
        if len(self.row) > REMEMBERED_WORDS:
            self._forget()
        if new := list(set(words) - self.row.keys()):
            self._learn(new)
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.stack(
            [np.bincount(text, self.sums[rows, k], len(counts)) for k in range(self.sums.shape[1])], axis=1
        )
        mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
        odds = np.exp(mean - mean.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A text that is NULL or has no letter is ``und`` with the score 0, as is every text if the model
    knows no language.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model)
        for texts in batches:
            names, scores = [], []
            for _, piece in slices(texts):
                letters = pc.fill_null(pc.match_substring_regex(piece, r"\p{L}"), False).to_pylist()
                if not model.languages:
                    letters = [False] * len(letters)
                found = reader.pooled(piece.to_pylist()) if any(letters) else np.zeros((len(letters), 1))
                names += [model.languages[k] if some else UNKNOWN for k, some in zip(found.argmax(axis=1), letters)]
                scores += [float(s) if some else 0.0 for s, some in zip(found.max(axis=1), letters)]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    return predicted(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from a model that has not seen the held-out third."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_language(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
