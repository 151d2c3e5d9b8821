"""Licence scan against a plain regular-expression search, on texts made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pegboard.llm import licenses

# Made-up texts with licence notices and tags.
TEXTS = [
    "Released under the MIT License.",
    "mit\nLICENSE, mit-license / mit license2",
    "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
    "the GNU General\tPublic — License",
    "GNU General Public License gnu general public license",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause */ MIT",
    "x SPDX-License-Identifier : GPL-2.0-or-later WITH Classpath-exception-2.0\nor MIT",
    "SPDX-License-Identifier MIT",
    "License-Expression: LicenseRef-House",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "émit license mit licenseé ＭIT license",
    "word " * 300_000 + "Apache License",
    "", " \x00 .", None,
]


def plain_search(text: str | None) -> tuple:
    """Words and phrase places by comparing every position."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(k, label) for phrase, label in licenses.NAMES.items() for k in range(len(words))
              if words[k:k + phrase.count(" ") + 1] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("licences"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("licenses", F.lit("clash")).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id: r for r in licenses.licenses_of_documents(spark, folder).collect()}


def test_places_equal_plain_search(result):
    assert len(result) == len(TEXTS)
    for number, text in enumerate(TEXTS):
        r = result[number]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_labels_and_score_follow_notices_and_expressions(result):
    assert [(result[k].labels, result[k].score) for k in (0, 2, 5, 6, 7, 8, 9, 12)] == [
        ("mit", 1.0), ("apache,cc-by,cc-by-nc", 0.1), ("bsd,gpl,mit", 1.0), ("gpl", 0.7), ("", 0.0), ("", 0.0), ("mit", 1.0), ("", 0.0)]


@pytest.mark.parametrize("text, read, freedom", [
    ("MIT", "MIT", 1.0),
    ("GPL-3.0-only or MIT and CC-BY-NC-4.0", "GPL-3.0-only or MIT and CC-BY-NC-4.0", 0.4),
    ("(GPL-3.0-only or MIT) and CC-BY-NC-4.0", "(GPL-3.0-only or MIT) and CC-BY-NC-4.0", 0.1),
    ("GPL-2.0+ WITH GCC-exception-3.1 AND MIT", "GPL-2.0+ WITH GCC-exception-3.1 AND MIT", 0.7),
    ("MIT OR", "MIT", 1.0),
    ("MIT AND (", "MIT", 1.0),
    ("((MIT", "((MIT", 1.0),
    ("MIT) AND GPL-2.0-only", "MIT", 1.0),
    ("MIT see the file", "MIT", 1.0),
    ("Unheard-Of-1.0 OR MPL-2.0", "Unheard-Of-1.0 OR MPL-2.0", 0.7),
    ("(" * 50_000 + "MIT" + ")" * 50_000, "(" * 50_000 + "MIT" + ")" * 50_000, 1.0),
])
def test_expressions(text, read, freedom):
    end, _, value = licenses.evaluate_expression(text)
    assert (text[:end], value) == (read, freedom)


@pytest.mark.parametrize("text", ["", ")", "()", "and MIT", "((", "\nMIT"])
def test_no_expression(text):
    assert licenses.evaluate_expression(text) is None


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
