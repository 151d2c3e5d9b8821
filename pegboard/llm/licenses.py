"""Licence notices and tags in texts, and how freely they let a text be used."""

from __future__ import annotations

import re
from functools import cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licences, as words that stand in a row, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further names and opening words of licence texts.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Tags that a licence expression follows after a colon.
TAGS = ("spdx license identifier", "license expression")

#: How freely each licence lets a text be used: any use with credit, changes to the work itself stay open,
#: all derived work stays open, no commercial use or no changes.
FREE, FILE_COPYLEFT, COPYLEFT, LIMITED = 1.0, 0.7, 0.4, 0.1
FREEDOM = (
    dict.fromkeys(["mit", "apache", "bsd", "0bsd", "isc", "zlib", "cc0", "unlicense", "cc-by"], FREE)
    | dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], FILE_COPYLEFT)
    | dict.fromkeys(["gpl", "agpl", "cc-by-sa"], COPYLEFT)
    | dict.fromkeys(["cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"], LIMITED)
)

OPERATORS = {"or": 1, "and": 2, "with": 3}

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_COLON = re.compile(r"[ \t]*:")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")

FOUND = "struct<n_words:long,notices:array<struct<phrase:string,label:string,word:long>>,expressions:array<struct<text:string,labels:array<string>,freedom:double>>,freedom:double>"


def label_of(identifier: str) -> str:
    """Family of a licence identifier: what stands before its version."""
    return re.split(r"-v?\d", identifier.lower().rstrip(".+"))[0]


def _apply(operator: str, values: list[float]) -> None:
    """Replace the last two values: the better of a choice, the stricter of a union; an exception opens copyleft."""
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(FILE_COPYLEFT if left == COPYLEFT else left)
    else:
        values.append(max(left, right) if operator == "or" else min(left, right))


def evaluate_expression(text: str, start: int = 0) -> tuple[int, list[str], float] | None:
    """Read the licence expression at ``start`` with two stacks; returns its end, its known labels and its freedom.

    ``with`` binds more tightly than ``and``, and ``and`` more than ``or``. The expression ends with its line or before
    the first token that can't continue it. An operator without right side isn't part of it, and open parentheses
    close at its end. Unknown licences have freedom 0. None if no licence stands there.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: list[str] = []
    operand_next, end, at = True, start, _TOKEN.match(text, start)
    while at:
        token = at.group(1)
        low = token.lower()
        if operand_next:
            exception = operators[-1:] == ["with"]
            if token == ")" or low in OPERATORS or (token == "(" and exception):
                break
            if token == "(":
                operators.append(token)
            else:
                label = label_of(token)
                known = label in FREEDOM and not exception
                values.append(FREEDOM[label] if known else 0.0)
                labels += [label] if known else []
                operand_next, end = False, at.end()
        elif token == ")" and "(" in operators:
            while (operator := operators.pop()) != "(":
                _apply(operator, values)
            end = at.end()
        elif low in OPERATORS:
            while operators and operators[-1] != "(" and OPERATORS[operators[-1]] >= OPERATORS[low]:
                _apply(operators.pop(), values)
            operators.append(low)
            operand_next = True
        else:
            break
        at = _TOKEN.match(text, at.end())
    while operand_next and operators:
        operand_next = operators.pop() == "("
    while operators:
        if (operator := operators.pop()) != "(":
            _apply(operator, values)
    return (end, labels, values[0]) if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    """Finds all phrases at once in words that single spaces part; the label of a tag is None."""
    found = ahocorasick.Automaton()
    for phrase, label in (NAMES | NOTICES | dict.fromkeys(TAGS)).items():
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1, label))
    found.make_automaton()
    return found


def scan_text(text: str) -> dict:
    """Number of words, notices with the word they start at, licence expressions, and the freedom that all of them leave."""
    words = text.encode().translate(_FOLD).split()
    n_words = len(words)
    line = f" {b' '.join(words).decode()} "
    del words
    notices, tag_ends, before, last = [], set(), 0, 0
    for end, (phrase, length, label) in _automaton().iter(line):
        before += line.count(" ", last, end)
        last = end
        if label:
            notices.append({"phrase": phrase, "label": label, "word": before - length})
        else:
            tag_ends.add(before - 1)
    expressions = []
    for number, word in enumerate(_WORD.finditer(text) if tag_ends else ()):
        colon = _COLON.match(text, word.end()) if number in tag_ends else None
        read = evaluate_expression(text, colon.end()) if colon else None
        if read:
            expressions.append({"text": text[colon.end():read[0]].strip(), "labels": read[1], "freedom": read[2]})
    terms = [FREEDOM[n["label"]] for n in notices] + [e["freedom"] for e in expressions]
    return {"n_words": n_words, "notices": notices, "expressions": expressions, "freedom": min(terms, default=None)}


def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))),
        ("expressions", pa.list_(pa.struct([("text", pa.string()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]))),
        ("freedom", pa.float64()),
    ])
    return pa.array((scan_text(text.as_py() or "") for text in texts), kind)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add ``licenses`` to each document: what its ``text`` says about its licence.

    ``n_words`` counts its words (runs of letters, digits and non-ASCII characters). ``notices`` lists every place
    where a known ``phrase`` stands, with its ``label`` and first ``word`` (from 0). ``expressions`` lists the
    expressions after identifier tags, with their known labels. ``freedom`` (0 to 1) says how freely all of them
    together let the text be used; it is null without any.

    Null texts count as empty. Texts are scanned whole, in time proportional to their length. All other columns stay;
    one named ``licenses`` is replaced. Each row is scanned on its own, so repeated rows give repeated results.
    """
    return documents.withColumn("licenses", F.arrow_udf(_scan, FOUND)(F.col("text").cast("string")))


def licenses_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels and places of all documents; the score is 0 where nothing grants any use."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "licenses.*")
    named = F.filter("notices", lambda n: n["phrase"].isin(*NAMES))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"), F.array_max("named.word").alias("last_word"),
        listed(F.col("named.label")).alias("base_labels"),
        listed(F.concat("notices.label", F.flatten("expressions.labels"))).alias("labels"),
        F.coalesce("freedom", F.lit(0.0)).alias("score"))
