"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import GAP, LOWER, slices, span_hashes, split_words
from tillroll.sources.tables import read_table

#: Usual wordings of each licence family's notice.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD": [
        "Licensed under the 3-clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}

#: Sentences that speak of licences without granting one.
OTHER_SENTENCES = [
    "A driving licence is required to rent a car.",
    "The licence fee is due every year.",
    "Released under the new management last year.",
    "This work is under review and will be released to the general public.",
    "The software is licensed under terms that are not public.",
    "The foundation published version 3 of the report under a different title.",
]

FAMILIES = sorted(TEMPLATES)
BUCKETS = 1 << 14

#: A paragraph is a line, or all lines up to the next blank one; longer ones are read in
#: overlapping stretches of twice this many words.
BLOCK_WORDS = 30

#: Documents whose paragraphs show the classifier what is no notice, and paragraphs drawn of each.
TRAINING_ROWS = 2000
TRAINING_PARAGRAPHS = 5

#: Chance of a notice from which a paragraph is compared with the templates, which then decide.
LIKELY = 0.5

#: Share of a template's word pairs that a confirmed notice holds.
CONFIRMED = 0.7

#: Words before a named licence in which a negation denies it.
BEFORE = 3

#: Signs separate words, so "BY-NC" is two.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum() and not GAP[b]]] = 0x20


@dataclass(frozen=True)
class Paragraphs:
    """Word pairs and single words of all paragraphs of some texts."""

    text: np.ndarray  # of each block of words
    joins: np.ndarray  # whether the next block belongs to the same paragraph
    first: np.ndarray  # word of each block, and the end
    words: np.ndarray  # hashes
    pairs: np.ndarray  # hashes of each word and the next one; 0 at the end of a paragraph

    @classmethod
    def of(cls, texts: pa.Array, wrapped: bool = False) -> Paragraphs:
        """The lines of ``texts``; if ``wrapped``, single line breaks do not end a paragraph."""
        words = split_words(texts, PLAIN)
        hashes, text = words.hashes(), words.text_of_word()
        breaks = np.flatnonzero(words.data == 10)
        if wrapped:
            breaks = breaks[1:][np.diff(np.searchsorted(words.begin, breaks)) == 0]
        line = text + np.searchsorted(breaks, words.begin)
        new = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(line)) - np.repeat(new, np.diff(np.append(new, len(line))))
        first = np.flatnonzero(place % BLOCK_WORDS == 0)
        pairs = np.zeros(len(hashes), dtype=np.uint64)
        inside = np.flatnonzero(line[1:] == line[:-1])
        pairs[inside] = span_hashes(hashes, inside, inside + 2)
        return cls(text[first], np.append(line[first[1:]] == line[first[:-1]], False)[: len(first)], np.append(first, len(line)), hashes, pairs)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sums of the n-grams' weights over each block and the one that follows in its paragraph."""
        values = weights[(self.words % np.uint64(BUCKETS)).astype(np.int64)]
        values += weights[BUCKETS + (self.pairs % np.uint64(BUCKETS)).astype(np.int64)] * (self.pairs > 0)[:, None]
        return self.joined(np.add.reduceat(values, self.first[:-1])) if len(self.text) else values

    def joined(self, blocks: np.ndarray) -> np.ndarray:
        out = blocks.copy()
        ahead = np.flatnonzero(self.joins)
        out[ahead] += blocks[ahead + 1]
        return out

    def stretch(self, block: int) -> slice:
        return slice(self.first[block], self.first[block + 1 + int(self.joins[block])])


@dataclass(frozen=True)
class NoticeModel:
    """Multinomial logistic regression over n-grams; the last class is no notice."""

    weights: np.ndarray  # (2 * BUCKETS, families + 1)
    bias: np.ndarray

    def chances(self, paragraphs: Paragraphs) -> np.ndarray:
        sizes = paragraphs.joined(np.diff(paragraphs.first).astype(np.float32))
        logits = paragraphs.sums(self.weights) / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def notices(self, paragraphs: Paragraphs) -> list[tuple[int, str, float]]:
        """(text, family, chance of a notice) of each licence in what the classifier takes for notices.

        Templates confirm the licences. As "BY-NC 4.0" holds most of "BY 4.0", some word pair that no
        other family's templates have must be there too, and all of them if the family is not the likeliest.
        A licence that is only denied ("not licensed under ...") is none.
        """
        if not len(paragraphs.text):
            return []
        chances = self.chances(paragraphs)
        best, notice = chances[:, :-1].argmax(axis=1), 1 - chances[:, -1]
        found = []
        for block in np.flatnonzero(notice >= LIKELY):
            stretch = paragraphs.stretch(block)
            pairs, words = paragraphs.pairs[stretch], paragraphs.words[stretch]
            for k, family in enumerate(FAMILIES):
                for template, own in zip(_template_pairs()[family], _own_pairs()[family]):
                    held = np.isin(template, pairs)
                    if held.mean() >= CONFIRMED and (
                        held[own].any() if k == best[block] else held[own].all()
                    ) and not _denied(words, pairs, template, template[own]):
                        found.append((int(paragraphs.text[block]), family, float(notice[block])))
                        break
        return found


def _denied(words: np.ndarray, pairs: np.ndarray, template: np.ndarray, own: np.ndarray) -> bool:
    """Whether a negation stands right before each passage of ``words`` that names the licence.

    A passage is a run of the template's word pairs; it names the licence if it has one of its ``own``.
    """
    inside = np.isin(pairs, template)
    run = np.cumsum(inside & ~np.append(False, inside[:-1]))
    starts = np.flatnonzero(np.diff(run, prepend=0))
    naming = np.unique(run[inside & np.isin(pairs, own)])
    no = np.isin(words, _negations())
    return len(naming) > 0 and all(no[max(0, starts[r - 1] - BEFORE) : starts[r - 1]].any() for r in naming)


@lru_cache(maxsize=1)
def _negations() -> np.ndarray:
    return split_words(pa.array(["not never isn aren"]), PLAIN).hashes()


def _template_pairs() -> dict[str, list[np.ndarray]]:
    if not _PAIRS:
        for family, wordings in TEMPLATES.items():
            _PAIRS[family] = [np.unique(p[p > 0]) for w in wordings if len(p := Paragraphs.of(pa.array([w])).pairs)]
    return _PAIRS


def _own_pairs() -> dict[str, list[np.ndarray]]:
    """For each template, which of its pairs no other family's templates have."""
    if not _OWN:
        for family, templates in _template_pairs().items():
            others = np.concatenate([t for f, ts in _template_pairs().items() if f != family for t in ts])
            _OWN[family] = [~np.isin(t, others) for t in templates]
    return _OWN


_PAIRS: dict[str, list[np.ndarray]] = {}
_OWN: dict[str, list[np.ndarray]] = {}


def fit(others: list[str], seed: int = 5) -> NoticeModel:
    """A model trained on varied templates against ``others``, paragraphs of the corpus.

    Variants lose words and stand among words of the corpus. Corpus paragraphs that hold most of a
    template are left out.
    """
    rng = np.random.default_rng(seed)
    known = np.unique(np.concatenate([t for ts in _template_pairs().values() for t in ts]))
    plain = [o for o in others if np.isin(Paragraphs.of(pa.array([o])).pairs, known).sum() < 3]
    filler = " ".join(plain[:500]).split() or ["text"]
    texts, labels = [], []
    for label, family in enumerate(FAMILIES):
        for wording in TEMPLATES[family]:
            for _ in range(60):
                words = [w for w in wording.split() if rng.random() > 0.05]
                before, after = (rng.choice(filler, rng.integers(0, 12)).tolist() for _ in range(2))
                texts.append(" ".join([*before, *words, *after] if rng.random() < 0.5 else words))
                labels.append(label)
    texts += plain + OTHER_SENTENCES * 20
    labels += [len(FAMILIES)] * (len(texts) - len(labels))
    label = np.array(labels)

    examples = [Paragraphs.of(pa.array([" ".join(t.split()[: 2 * BLOCK_WORDS])])) for t in texts]
    columns = [
        np.concatenate([p.words % np.uint64(BUCKETS), BUCKETS + p.pairs[p.pairs > 0] % np.uint64(BUCKETS)]).astype(int)
        for p in examples
    ]
    weights = np.zeros((2 * BUCKETS, len(FAMILIES) + 1), dtype=np.float32)
    bias, squares = np.zeros(weights.shape[1], dtype=np.float32), np.full_like(weights, 1e-3)
    for _ in range(6):
        for k in rng.permutation(len(label)):
            x = 1 / np.sqrt(max(1, len(examples[k].words)))
            logits = weights[columns[k]].sum(axis=0) * x + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label[k]] -= 1
            rows = np.unique(columns[k])
            squares[rows] += (error * x) ** 2
            weights[rows] -= 0.3 * error * x / np.sqrt(squares[rows])
            bias -= 0.02 * error
    return NoticeModel(weights, bias)


def train_notices(documents: DataFrame, rows: int = TRAINING_ROWS) -> NoticeModel:
    """A model that knows the corpus' own paragraphs, from at most ``rows`` documents chosen by hash."""
    known = documents.where("doc_id is not null and text is not null")
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.arrow_udf("array<string>")
    def drawn(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            lines = [" ".join(x.split()[: 2 * BLOCK_WORDS]) for x in text.as_py().split("\n") if x.strip()]
            rng = np.random.default_rng(len(lines))
            out.append([lines[k] for k in rng.integers(0, len(lines), TRAINING_PARAGRAPHS)] if lines else [])
        return pa.array(out, pa.list_(pa.string()))

    found = known.join(F.broadcast(chosen), "doc_id").select("doc_id", F.explode(drawn("text")).alias("line"))
    return fit(sorted(found.toArrow()["line"].to_pylist()))


def licence_notices(text: Column, model: NoticeModel) -> Column:
    """``licences`` (names in order, none: empty) and ``score`` (of the surest notice, else 0)."""

    @F.arrow_udf("struct<licences: array<string>, score: double>")
    def scan(texts: pa.Array) -> pa.Array:
        names, scores = [set() for _ in range(len(texts))], [0.0] * len(texts)
        for start, piece in slices(texts):
            for wrapped in (False, True):
                for row, family, chance in model.notices(Paragraphs.of(piece, wrapped)):
                    names[start + row].add(family)
                    scores[start + row] = max(scores[start + row], chance)
        return pa.StructArray.from_arrays(
            [pa.array([sorted(n) for n in names], pa.list_(pa.string())), pa.array(scores, pa.float64())],
            ["licences", "score"],
        )

    return scan(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that notices in each whole document name."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_notices(documents)
    return documents.select("doc_id", licence_notices(F.col("text"), model).alias("found")).select("doc_id", "found.*")
