"""Odd rows: NULLs, empty texts, repeated rows, empty tables and clashing names. All texts are made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontamination, language, licences, likelihood, mixing, passages, quality, sharding, simhash

#: Names that operators use for columns of their own, and one that needs quoting.
CLASHING = [
    "shard", "slot", "size", "copies", "count", "quality", "label", "found", "fingerprint", "component", "kept",
    "_order", "_block", "_number", "_chance", "_rank", "_s", "_copy", "_row_hash", "_doc_id", "_found", "a.b",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = "one two three four five six seven " * 3000
    rows = [
        (1, "a plain text of some words", "en", "a", 26),
        (1, "a plain text of some words", "en", "a", 26),
        (2, None, None, None, None),
        (None, "text without an id", "en", None, 18),
        (None, None, None, None, None),
        (3, "", "de", "b", 0),
        (4, " \t\n ", "de", "b", 4),
        (5, long, "en", "a", len(long)),
        (6, "123 456 \U0001f600 ...", None, "b", 13),
    ]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return made.select("*", *[F.lit("extra").alias(c) for c in CLASHING]).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (3, 0), (None, 1), (5, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "a plain text of some words"), (2, None), (None, "x"), (3, "")], "item_id long, text string")


def operators(docs, labels, benchmark):
    """Each operator's result, and whether it has a row for every document."""
    text = docs["text"]
    words = likelihood.corpus_vocabulary(docs)
    return {
        "sharding": (sharding.assign_shards(docs, "doc_id", 3), True),
        "mixing": (mixing.mix_sources(docs), True),
        "quality": (docs.select(quality.quality_score(docs, quality.train_quality(docs, labels))), True),
        "passages": (passages.remove_repeated_passages(docs), True),
        "likelihood": (docs.select(likelihood.pseudo_likelihood(text, words, likelihood.train_network(docs, words))), True),
        "licences": (docs.select(licences.licence_notices(text, licences.train_notices(docs))), True),
        "language": (docs.select(language.language(text, language.train_language(docs))), True),
        "simhash": (simhash.drop_near_duplicates(docs), False),
        "decontamination": (decontamination.drop_contaminated(docs, benchmark), False),
    }


def test_operators_take_odd_rows_and_clashing_names(odd_docs, labels, benchmark):
    for name, (result, whole) in operators(odd_docs, labels, benchmark).items():
        rows = result.collect()
        assert len(rows) == 9 if whole else 0 < len(rows) < 9, name


def test_operators_take_empty_tables(odd_docs, labels, benchmark):
    for name, (result, _) in operators(odd_docs.limit(0), labels.limit(0), benchmark.limit(0)).items():
        assert result.collect() == [], name


def test_operators_keep_other_columns(odd_docs, benchmark):
    own = {
        "sharding": sharding.assign_shards(odd_docs, "doc_id", 3),
        "mixing": mixing.mix_sources(odd_docs),
        "passages": passages.remove_repeated_passages(odd_docs),
        "simhash": simhash.drop_near_duplicates(odd_docs),
        "decontamination": decontamination.drop_contaminated(odd_docs, benchmark),
    }
    for name, result in own.items():
        assert set(odd_docs.columns) - set(result.columns) <= {"grown_shard"}, name
        assert {r["_order"] for r in result.collect()} == {r["a.b"] for r in result.collect()} == {"extra"}, name


@pytest.mark.parametrize("empty", [False, True])
def test_stages_of_the_pipeline_take_odd_rows(spark, odd_docs, labels, benchmark, tmp_path, empty):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_docs.limit(0) if empty else odd_docs
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert set(docs.columns) <= set(result.columns), name
        assert bool(result.collect()) != empty or name == "quality", name


def test_languages_are_told_apart(spark):
    english = "the weather was fine and they walked along the river with their children".split()
    german = "das Wetter war schön und sie gingen mit ihren Kindern über die Brücke nach Hause".split()
    rows = [(k, " ".join((english, german)[k % 2][k % 5 :]), ("en", "de")[k % 2]) for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, "12 34 !", None), (61, None, None)], "doc_id long, text string, lang string")
    model = language.train_language(docs.where("doc_id < 40"))
    found = {r[0]: r[1] for r in docs.select("doc_id", language.language(docs["text"], model)).collect()}
    assert all(found[k]["lang_pred"] == ("en", "de")[k % 2] for k in range(40, 60))
    assert found[60]["lang_pred"] == found[61]["lang_pred"] == "und"


def test_licence_notices_are_named(spark):
    plain = "The market opened early and traders sold fruit until noon near the old harbour."
    notices = {1: "Released under the MIT License.", 2: "Licensed under the Apache License, Version 2.0.", 3: "A driving licence is required to rent a car."}
    rows = [(k, f"{plain}\n{notices.get(k, plain)}\n{plain}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = licences.train_notices(docs)
    found = {r[0]: r[1]["licences"] for r in docs.select("doc_id", licences.licence_notices(docs["text"], model)).collect()}
    assert {k: v for k, v in found.items() if v} == {1: ["MIT"], 2: ["Apache-2.0"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""

GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def test_wrapped_licence_notices_are_named(spark):
    plain = "The market opened early and traders sold fruit\nuntil noon near the old harbour."
    notices = {1: MIT, 2: BSD, 3: GPL, 4: MIT.replace("\n", "\r\n")}
    rows = [(k, f"{plain}\n\n{notices.get(k, plain)}\n\n{plain}") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = licences.train_notices(docs)
    found = {r[0]: r[1]["licences"] for r in docs.select("doc_id", licences.licence_notices(docs["text"], model)).collect()}
    assert {k: v for k, v in found.items() if v} == {1: ["MIT"], 2: ["BSD"], 3: ["GPL"], 4: ["MIT"]}


def test_all_licences_of_a_notice_are_named():
    plain = ["The market opened early and traders sold fruit until noon near the old harbour."] * 40
    model = licences.fit(plain)
    notices = {
        "Licensed under the Apache License, Version 2.0 or the MIT License": {"Apache-2.0", "MIT"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC"},
        "This code is not licensed under the MIT License.": set(),
        "It isn't released under the Apache License, Version 2.0, but licensed under the MIT License.": {"MIT"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA"},
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation": {"LGPL"},
    }
    for text, names in notices.items():
        assert {n[1] for n in model.notices(licences.Paragraphs.of(pa.array([text])))} == names
    for family, wordings in licences.TEMPLATES.items():
        for text in wordings:
            assert {n[1] for n in model.notices(licences.Paragraphs.of(pa.array([text])))} == {family}


def test_likelier_texts_score_higher(spark):
    usual = "the cat sat on the mat and the dog lay by the door"
    rows = [(k, " ".join([usual] * 20)) for k in range(30)] + [(30, " ".join(sorted(usual.split() * 20)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["per_word"] for r in likelihood.score_documents(docs).collect()}
    assert found[30] < found[0] < 0


def test_rare_words_have_their_own_likelihood(spark):
    """The words are made up for the test; there are more of them than tokens."""
    words = [f"w{k}" for k in range(9000)]
    common = " ".join(words[:3072] * 9)
    rows = [(k, common) for k in range(2)] + [(2, " ".join(words[3072:])), (3, " ".join(words[3072:3172] * 6))]
    docs = spark.createDataFrame([*rows, (4, " ".join(words[3072:3172])), (5, " ".join(words[3172:3272]))], "doc_id long, text string")
    found = {r["doc_id"]: r["per_word"] for r in likelihood.score_documents(docs).collect()}
    # Those of document 4 occur eight times in all, those of document 5 twice.
    assert found[4] - found[5] > 1
