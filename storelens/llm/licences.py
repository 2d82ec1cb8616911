"""Licence notices and licence expressions in texts.

Automatons look for notice phrases among the words of a text and for tags such
as ``SPDX-License-Identifier:``. The expression behind a tag is parsed by the
shunting-yard algorithm and evaluated to the licences it names and to how
freely the text may be reused under it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from storelens.llm.words import folded_words

#: How freely a text may be reused under each licence family, from 0 (not at all) to 1 (with a notice at most).
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "bsl": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nc": 0.1, "cc-by-nd": 0.1, "reserved": 0.0, "other": 0.0,
}
#: Words that stand in a notice, and the licence family they tell of.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
TAGS = ("spdx-license-identifier", "license-expression")
BEHIND_TAG = re.compile(r"[ \t]*[:=][ \t]*[\"']?")
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_phrases", LongType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("phrase_labels", ArrayType(StringType())),
        StructField("labels", ArrayType(StringType())),
        StructField("freedom", DoubleType()),
    ]
)
ARROW_RESULT = pa.struct(
    [(f, pa.int64()) for f in ("n_words", "n_phrases", "first_word", "last_word")]
    + [("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]
)


class Terms(NamedTuple):
    """The licence families of an expression and how freely it lets a text be reused."""

    labels: frozenset[str]
    freedom: float


def scan_licences(
    docs: DataFrame, phrases: Mapping[str, str], text_col: str = "text", into: str = "licences"
) -> DataFrame:
    """``docs`` with a struct column ``into`` that tells which licences each text names.

    ``phrases`` maps phrases, as lower-case words with single spaces, to labels.
    Fields: ``n_words``; ``n_phrases``, places where the words of a phrase stand
    in a row, with ``first_word`` and ``last_word`` as the smallest and largest
    word number (from 0) that one starts at; ``phrase_labels``, their labels;
    ``labels``, those and the licences of :data:`NOTICES` and of expressions
    behind :data:`TAGS`; and ``freedom``, how freely the text may be reused if
    all its notices hold (0 if it has none). Labels are distinct and sorted.

    Null and empty texts have no words, nulls for the places and no labels. Rows
    are judged one by one, so repeats stay; a column named ``into`` is replaced.
    """
    known = tuple(phrases.items())

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([licences(text.as_py(), known) for text in texts], ARROW_RESULT)

    return docs.withColumn(into, F.arrow_udf(scan, RESULT)(docs[text_col].cast("binary")))


def licences(text: bytes | None, phrases: tuple[tuple[str, str], ...]) -> dict:
    """The fields of :func:`scan_licences` for one text."""
    words = folded_words(text)
    joined = b" %s " % b" ".join(words)
    starts, phrase_labels, found = [], set(), set()
    at = spaces = 0
    for end, (length, label, asked) in _notice_automaton(phrases).iter(joined.decode("latin-1")):
        spaces += joined.count(b" ", at, end + 1)
        at = end + 1
        found.add(Terms(frozenset([label]), FREEDOM.get(label, 0.0)))
        if asked:
            starts.append(spaces - 1 - length)
            phrase_labels.add(label)
    raw = (text or b"").lower().decode("latin-1")
    for end, _ in _tag_automaton().iter(raw):
        behind = BEHIND_TAG.match(raw, end + 1)
        terms = evaluate(raw, behind.end()) if behind else None
        if terms:
            found.add(terms)
    return {
        "n_words": len(words),
        "n_phrases": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "phrase_labels": sorted(phrase_labels),
        "labels": sorted(set().union(*(terms.labels for terms in found))),
        "freedom": min((terms.freedom for terms in found), default=0.0),
    }


def evaluate(text: str, start: int = 0) -> Terms | None:
    """The licence expression at ``start`` of a lower-case text, up to the first token that cannot follow.

    ``with`` binds closest, then ``and``, then ``or``. Both sides of an ``and``
    hold, so the stricter decides; of an ``or``, the freer may be chosen; an
    exception after ``with`` doubles the freedom. Brackets left open are closed
    at the end, and an operator without a right side counts for nothing. None if
    there is no licence at ``start``.
    """
    values: list[Terms] = []
    operators: list[str] = []
    opened, wants_licence = 0, True
    while match := TOKEN.match(text, start):
        token = match[1]
        if wants_licence:
            if token in PRECEDENCE or token == ")":
                break
            if token == "(":
                operators.append(token)
                opened += 1
            else:
                values.append(_terms(token))
                wants_licence = False
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                _apply(operators.pop(), values)
            operators.append(token)
            wants_licence = True
        elif token == ")" and opened:
            while operators[-1] != "(":
                _apply(operators.pop(), values)
            operators.pop()
            opened -= 1
        else:
            break
        start = match.end()
    while wants_licence and operators and operators.pop() == "(":
        pass
    while operators:
        _apply(operators.pop(), values)
    return values[0] if values else None


def _apply(operator: str, values: list[Terms]) -> None:
    if operator == "(":
        return
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(Terms(left.labels, min(1.0, 2 * left.freedom)))
    else:
        choose = min if operator == "and" else max
        values.append(Terms(left.labels | right.labels, choose(left.freedom, right.freedom)))


@cache
def _families() -> list[str]:
    return sorted(FREEDOM, key=len, reverse=True)


def _terms(identifier: str) -> Terms:
    label = next((family for family in _families() if identifier.startswith(family)), "other")
    return Terms(frozenset([label]), FREEDOM[label])


@cache
def _notice_automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    asked = dict(phrases)
    notices = (NOTICES | asked).items()
    return _automaton({f" {phrase} ": (phrase.count(" ") + 1, label, phrase in asked) for phrase, label in notices})


@cache
def _tag_automaton() -> ahocorasick.Automaton:
    return _automaton(dict.fromkeys(TAGS, True))


def _automaton(values: Mapping[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, value in values.items():
        automaton.add_word(word, value)
    automaton.make_automaton()
    return automaton
