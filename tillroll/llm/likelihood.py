"""Masked pseudo-likelihood: how well each word of a text follows from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.tokens import Words, mix, slices, split_words
from tillroll.sources.tables import read_table

#: Tokens are predicted in two steps, a class and a token of that class.
CLASSES = 64
TOKENS = CLASSES * CLASSES

#: The most frequent words are tokens of their own; all others share the rest by their hash, and
#: each has the part of its token's probability that it has of the token's occurrences.
OWN_TOKENS = 3072

#: Neighbours that a token is predicted from, and the size of a word's vector.
OFFSETS = (-3, -2, -1, 1, 2, 3)
SIZE = 16

#: Rounds of training, each of which predicts other words, and words in a step.
ROUNDS = 2
STEP_WORDS = 4096

#: Words scored at once: few enough that a processor's cache holds their numbers.
SCORED_WORDS = 8192

#: Numbers of the network that travel in one row when the tasks' networks are averaged.
CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    words: np.ndarray  # sorted hashes
    tokens: np.ndarray  # of these words
    chance: np.ndarray  # of each token in the corpus
    shared: np.ndarray  # occurrences of all words of each token that words share

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """The tokens of words with these hashes."""
        token = OWN_TOKENS + (hashes % np.uint64(TOKENS - OWN_TOKENS)).astype(np.int64)
        if len(self.words):
            place = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
            token = np.where(self.words[place] == hashes, self.tokens[place], token)
        return token


def word_counts(documents: DataFrame) -> DataFrame:
    """``word``, the hash of each word of ``documents``, and its occurrences, ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in slices(batch["text"]):
                found, times = np.unique(split_words(piece).hashes(), return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], ["word", "times"])

    counts = documents.select("text").mapInArrow(count, "word long, times long")
    return stored(counts.groupBy("word").agg(F.sum("times").alias("times")), "words")


def frequent_words(counts: DataFrame) -> Vocabulary:
    """Gives the most frequent of the counted words a token each."""
    rest = F.pmod("word", F.lit(TOKENS - OWN_TOKENS)).alias("bucket")
    # Hashes are unsigned, so a negative long stands for 2^64 more; the bucket count divides 2^64.
    buckets = counts.groupBy(rest).agg(F.sum("times").alias("times")).collect()
    top = counts.orderBy(F.desc("times"), "word").limit(OWN_TOKENS).collect()
    words = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    times = np.array([r["times"] for r in top], dtype=np.int64)
    shared = np.zeros(TOKENS - OWN_TOKENS, dtype=np.int64)
    for r in buckets:
        shared[r["bucket"]] = r["times"]
    np.subtract.at(shared, (words % np.uint64(len(shared))).astype(int), times)
    chance = np.ones(TOKENS)
    chance[: len(top)] += times
    chance[OWN_TOKENS:] += shared
    order = np.argsort(words)
    return Vocabulary(words[order], order, chance / chance.sum(), shared)


def corpus_vocabulary(documents: DataFrame) -> Vocabulary:
    """Counts all words of ``documents`` and gives the most frequent ones a token each."""
    return frequent_words(word_counts(documents))


SHAPES = {
    "vectors": (TOKENS + 1, SIZE),
    "places": (len(OFFSETS), SIZE),
    "shift": (SIZE,),
    "classes": (SIZE, CLASSES),
    "class_bias": (CLASSES,),
    "words": (CLASSES, SIZE, CLASSES),
    "word_bias": (CLASSES, CLASSES),
}


class Network:
    """Predicts a token from its neighbours' vectors, weighted by place."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        at = 0
        for name, shape in SHAPES.items():
            setattr(self, name, numbers[at : at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))

    @classmethod
    def untrained(cls, chance: np.ndarray) -> Network:
        """A network that predicts every token by its frequency alone."""
        rng = np.random.default_rng(3)
        net = cls(rng.normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32))
        net.places[:] = 1
        net.shift[:] = 0
        by_class = chance.reshape(CLASSES, CLASSES)
        net.class_bias[:] = np.log(by_class.sum(axis=1))
        net.word_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return net

    def hidden(self, near: list[np.ndarray]) -> np.ndarray:
        """The hidden state from the vectors at each place around a word."""
        return np.tanh(self.shift + sum(vectors * place for vectors, place in zip(near, self.places)))

    def log_chances(self, around: np.ndarray, token: np.ndarray, slopes: Network | None = None) -> np.ndarray:
        """The log-probability of each token given those around it; adds to ``slopes`` if given."""
        # Sorted by class, so that the members of each class are one stretch.
        order = np.argsort((token // CLASSES).astype(np.uint8), kind="stable")
        around, (group, member) = around[order], np.divmod(token[order], CLASSES)
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        stretches = [(g, slice(cuts[g], cuts[g + 1])) for g in np.flatnonzero(np.diff(cuts))]
        near = [self.vectors[around[:, k]] for k in range(len(OFFSETS))]
        h = self.hidden(near)
        by_class, class_error = _log_softmax(h @ self.classes + self.class_bias, group, slopes is not None)
        logits = self.word_bias[group]
        for g, rows in stretches:
            logits[rows] += h[rows] @ self.words[g]
        in_class, word_error = _log_softmax(logits, member, slopes is not None)
        found = np.empty_like(by_class)
        found[order] = by_class + in_class
        if slopes:
            above = class_error @ self.classes.T
            slopes.classes[:] += h.T @ class_error
            slopes.class_bias[:] += class_error.sum(axis=0)
            for g, rows in stretches:
                above[rows] += word_error[rows] @ self.words[g].T
                slopes.words[g] += h[rows].T @ word_error[rows]
                slopes.word_bias[g] += word_error[rows].sum(axis=0)
            above *= 1 - h * h
            slopes.shift[:] += above.sum(axis=0)
            for k in range(len(OFFSETS)):
                slopes.places[k] += (above * near[k]).sum(axis=0)
                cells = around[:, k, None] * SIZE + np.arange(SIZE)
                np.add.at(slopes.vectors.reshape(-1), cells.ravel(), (above * self.places[k]).ravel())
        return found


def _log_softmax(logits: np.ndarray, right: np.ndarray, with_slope: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the right column in each row, and the slope of its loss; overwrites ``logits``."""
    rows = np.arange(len(right))
    logits -= logits.max(axis=1, keepdims=True)
    found = logits[rows, right]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    found -= np.log(total)
    if with_slope:
        logits *= (1 / total)[:, None]
        logits[rows, right] -= 1
    return found, logits


def _neighbours(words: Words, text: np.ndarray, token: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The tokens around the words ``at``; ``text`` is that of every word, and beyond its ends there is padding."""
    first, last = words.first[text[at]], words.first[text[at] + 1]
    around = np.empty((len(at), len(OFFSETS)), dtype=np.int64)
    for k, offset in enumerate(OFFSETS):
        place = at + offset
        inside = place >= first if offset < 0 else place < last
        around[:, k] = np.where(inside, token.take(place, mode="clip"), TOKENS)
    return around


def train_network(documents: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network trained on all words, each in one of the rounds.

    Every task goes on training the last round's network on its own texts; then the networks are
    averaged by the words they have seen. What is sent is one network for each task.
    """
    net = Network.untrained(vocabulary.chance)
    for turn in range(ROUNDS):
        start = net.numbers

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, rng, seen = Network(start.copy()), np.random.default_rng(turn), 0
            squares = np.full_like(start, 1e-4)
            for batch in batches:
                for _, piece in slices(batch["text"]):
                    words = split_words(piece)
                    token, text = vocabulary.encode(words.hashes()), words.text_of_word()
                    # A word's round depends on its place alone, so that every word has its turn.
                    drawn = rng.permutation(np.arange(turn, len(token), ROUNDS))
                    for at in np.array_split(drawn, -(-len(drawn) // STEP_WORDS)) if len(drawn) else []:
                        slopes = Network(np.zeros_like(start))
                        own.log_chances(_neighbours(words, text, token, at), token[at], slopes)
                        slope = slopes.numbers / len(at)
                        squares += slope * slope
                        own.numbers -= 0.05 * slope / np.sqrt(squares)
                    seen += len(drawn)
            if seen:
                parts = [own.numbers[k : k + CHUNK] for k in range(0, len(start), CHUNK)]
                yield pa.record_batch(
                    [pa.array(range(len(parts)), pa.int32()), pa.array([float(seen)] * len(parts)), pa.array(parts)],
                    ["part", "seen", "numbers"],
                )

        mean = (
            documents.select("text")
            .mapInArrow(train, "part int, seen double, numbers array<float>")
            .groupBy("part")
            .agg(Summarizer.mean(array_to_vector("numbers"), F.col("seen")).alias("mean"))
            .select("part", vector_to_array("mean", "float32").alias("mean"))
            .toArrow()
            .sort_by("part")
        )
        if mean.num_rows:
            net = Network(mean["mean"].combine_chunks().flatten().to_numpy().copy())
    return net


def pseudo_likelihood(text: Column, vocabulary: Vocabulary, net: Network) -> Column:
    """``n_words``, ``log_likelihood`` and ``rare``, the distinct words that share tokens, with their ``times``.

    ``log_likelihood`` is the sum of all words' conditional log-probabilities, in which each rare
    word counts as if it occurred once in the corpus; ``score_documents`` adds the log of its count.
    """
    rare_type = pa.struct([("word", pa.int64()), ("times", pa.int64())])

    @F.arrow_udf("struct<n_words: long, log_likelihood: double, rare: array<struct<word: long, times: long>>>")
    def score(texts: pa.Array) -> pa.Array:
        counts, sums, sizes, rare, times = ([np.zeros(0)] for _ in range(5))
        for _, piece in slices(texts):
            words = split_words(piece)
            hashes, text = words.hashes(), words.text_of_word()
            token, total = vocabulary.encode(hashes), np.zeros(len(piece))
            for at in range(0, len(token), SCORED_WORDS):
                places = np.arange(at, min(at + SCORED_WORDS, len(token)))
                found = net.log_chances(_neighbours(words, text, token, places), token[places])
                total += np.bincount(text[places], found, len(piece))
            sharing = np.flatnonzero(token >= OWN_TOKENS)
            total -= np.bincount(text[sharing], np.log(vocabulary.shared[token[sharing] - OWN_TOKENS]), len(piece))
            of_text = hashes[sharing] + mix(text[sharing].astype(np.uint64))
            _, first, often = np.unique(of_text, return_index=True, return_counts=True)
            order = np.argsort(first)
            one = sharing[first[order]]
            counts.append(words.counts())
            sums.append(total)
            sizes.append(np.bincount(text[one], minlength=len(piece)))
            rare.append(hashes[one].view(np.int64))
            times.append(often[order])
        n_words, size, word, often = (np.concatenate(x[1:] or x).astype(np.int64) for x in (counts, sizes, rare, times))
        pairs = pa.StructArray.from_arrays([pa.array(word), pa.array(often)], fields=list(rare_type))
        ends = pa.array(np.append(0, np.cumsum(size)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(np.concatenate(sums)), pa.ListArray.from_arrays(ends, pairs)],
            ["n_words", "log_likelihood", "rare"],
        )

    return score(text)


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` of each whole text of ``documents``.

    The vocabulary and the network come from the same documents. Every word has its own
    probability: a word that shares its token has its share of the token's. Texts without words
    and NULL texts have the likelihood 0 and no ``per_word``.
    """
    counts = word_counts(documents)
    vocabulary = frequent_words(counts)
    net = train_network(documents, vocabulary)
    found = documents.select("doc_id", pseudo_likelihood(F.col("text"), vocabulary, net).alias("found"))
    scored = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"), "scores")
    # Words that occur once are left out: the log of their count is 0.
    repeated = counts.where("times > 1").select("word", F.log("times").alias("log_count"))
    added = (
        scored.select("row", F.inline("rare"))
        .join(repeated, "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("log_count")).alias("added"))
    )
    likelihood = F.col("log_likelihood") + F.coalesce("added", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(added, "row", "left")
        .select("doc_id", "n_words", likelihood.alias("log_likelihood"))
        .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's masked pseudo-likelihood under a network trained on all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
