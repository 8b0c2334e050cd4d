"""Find licence notices and evaluate licence expressions.

An Aho-Corasick automaton searches all notice phrases in one pass over a text's words. Where it
meets the tag ``SPDX-License-Identifier``, the expression that follows is parsed by the
shunting-yard method and evaluated: which licences it names, and how much it restricts reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.sources.tables import table_path

# Notice phrases, as lower-case words, with the label of their licence.
COMMON_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
FURTHER_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "zlib license": "zlib",
    "the unlicense": "unlicense",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How much a licence restricts reuse, from 0 (free for any use) to 1 (none allowed).
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0, "zlib": 0.1, "bsl": 0.1, "epl": 0.5, "cc-by-nd": 0.8,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.2, "cc-by": 0.2, "mpl": 0.5, "lgpl": 0.6,
    "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 0.9, "proprietary": 1.0,
}
UNKNOWN_RESTRICTION = 0.5
# An exception to a licence (``gpl-2.0 with classpath-exception-2.0``) lifts this share of it.
EXCEPTION = 0.5

_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*?)(?=spdx-license-identifier:|[\r\n]|\Z)")
_PART = re.compile(r"\(|\)|[a-z0-9.+:-]+")
# A part of an expression in running text: only blanks and quotes may stand before it.
_NEXT_PART = re.compile(r"""[\s"'`]*(\(|\)|[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?)""")
_BINDING = {"or": 1, "and": 2, "with": 3}

# Bytes to search in: A-Z in lower case, other ASCII signs than letters and digits as space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Terms(NamedTuple):
    labels: frozenset[str]
    restriction: float


def _terms(name: str) -> Terms:
    known = [label for label in RESTRICTION if re.match(rf"{re.escape(label)}($|[-+.0-9])", name)]
    label = max(known, key=len, default=name)
    return Terms(frozenset([label]), RESTRICTION.get(label, UNKNOWN_RESTRICTION))


def evaluate(expression: str) -> Terms | None:
    """The terms of a lower-case licence expression, or null if it is not well formed.

    ``or`` leaves the choice of the freer side, ``and`` binds to both, ``with`` names an exception.
    """
    waiting, output = [], []  # operators and brackets; evaluated operands

    def apply() -> None:
        operator, right, left = waiting.pop(), output.pop(), output.pop()
        if operator == "with":
            output.append(Terms(left.labels, left.restriction * EXCEPTION))
        else:
            choose = min if operator == "or" else max
            output.append(Terms(left.labels | right.labels, choose(left.restriction, right.restriction)))

    operand_next = True
    for part in _PART.findall(expression):
        if operand_next != (part not in _BINDING and part != ")"):
            return None
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif part in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[part]:
                apply()
            waiting.append(part)
            operand_next = True
        else:
            output.append(_terms(part))
            operand_next = False
    while waiting and len(output) > 1 and waiting[-1] != "(":
        apply()
    return output[0] if len(output) == 1 and not waiting and not operand_next else None


def leading_expression(text: str) -> str:
    """The longest complete licence expression that a lower-case text starts with; may be empty."""
    parts, complete, depth, operand_next, at = [], 0, 0, True, 0
    while found := _NEXT_PART.match(text, at):
        part, at = found[1], found.end()
        if operand_next != (part not in _BINDING and part != ")") or (part == ")" and not depth):
            break
        parts.append(part)
        depth += (part == "(") - (part == ")")
        operand_next = part == "(" or part in _BINDING
        if not operand_next and not depth:
            complete = len(parts)
    return " ".join(parts[:complete])


def _automaton(phrases: Sequence[str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in phrases:
        # Spaces around a phrase keep it to whole words. UTF-8 bytes stand as one character each.
        found.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    found.make_automaton()
    return found


class Notices(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


def read_notices(text: str, automaton, base: dict[str, str], further: dict[str, str]) -> Notices:
    words = text.encode().translate(_PLAIN).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    places, base_labels, labels, restriction = [], set(), set(), 0.0
    counted, before = 0, 0  # words before a position, counted on from match to match
    tagged = False
    own: list[tuple[int, str, int]] = []  # further phrases: start, label and end
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in further:
            # Of phrases that lie within each other only the longest counts. Matches come by their end,
            # of equal ends the longest first.
            start = end - len(phrase.encode())
            while own and own[-1][0] >= start:
                own.pop()
            if not own or own[-1][2] < end:
                own.append((start, further[phrase], end))
            continue
        if phrase in base:
            base_labels.add(base[phrase])
            start = end - len(phrase.encode()) - 1
            # Matches come by their end, so a longer phrase may start before the last position.
            before += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
            counted = start
            places.append(before)
            labels.add(base[phrase])
    labels.update(label for _, label, _ in own)
    restriction = max((RESTRICTION.get(x, UNKNOWN_RESTRICTION) for x in labels), default=0.0)
    if tagged:
        for expression in _TAGGED.findall(text.lower()):
            if terms := evaluate(leading_expression(expression)):
                labels |= terms.labels
                restriction = max(restriction, terms.restriction)
    return Notices(
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base_labels)), ",".join(sorted(labels)), restriction,
    )


def scan_licenses(
    docs: DataFrame,
    base: dict[str, str] = COMMON_PHRASES,
    further: dict[str, str] = FURTHER_PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licence notices of every whole text, one row per input row.

    Returns the id, ``n_words``, ``n_base`` (places where a ``base`` phrase stands), ``first_word``
    and ``last_word`` (where the first and the last start), ``base_labels``, ``labels`` (those of
    ``further`` phrases and tagged expressions too) and ``score`` (how much the strictest notice
    restricts reuse; 0 without one). A null text counts as empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton([*base, *further, TAG])
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = [read_notices(t.as_py() or "", automaton, base, further) for t in batch["text"]]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *Notices._fields])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = docs.select("id").schema
    for name, kind in zip(Notices._fields, ["long"] * 4 + ["string"] * 2 + ["double"], strict=True):
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all ``documents``."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")))
