"""Licences that documents name, by identifier tags and notice phrases.

One Aho-Corasick automaton finds all phrases in a single pass over a document's words. Where the text
holds a machine-readable tag, its licence expression is parsed with the shunting-yard algorithm and
evaluated: ``or`` leaves the choice of the least restrictive side, ``and`` binds to the most restrictive
one, and ``with`` adds an exception that loosens a copyleft licence.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.text import WORD, utf8
from larder.sources.tables import read_table

# Phrases whose places are counted, and the label each stands for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further wording of licences and notices; it adds labels but no counted places. Of several that start at one
# word, the longest counts.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "cc0": "cc0",
    "unlicense": "unlicense",
}

TAG = "spdx license identifier"
_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
# A dot after an identifier ends the sentence.
_SYMBOL = re.compile(r"[()]|[a-z0-9+:-]+(?:\.[a-z0-9+:-]+)*")

# How much a licence family restricts use: 0 permissive, 1 weak copyleft, 2 strong copyleft, 3 other.
_RESTRICTION = {
    "mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc0": 0, "unlicense": 0, "cc-by": 0, "zlib": 0,
    "lgpl": 1, "mpl": 1, "epl": 1, "cc-by-sa": 2, "gpl": 2, "agpl": 2,
}
_BINDING = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: its name without version numbers and suffixes."""
    return re.sub(r"(-v?[0-9][0-9.]*.*|\+)$", "", identifier)


def evaluate(expression: str) -> tuple[set[str], int] | None:
    """Labels in a licence expression, and the restriction that is left to its user; None if malformed.

    Operators bind in the order ``with``, ``and``, ``or``; parentheses group. Both operator names and
    identifiers are in lower case.
    """
    output: list[str] = []
    operators: list[str] = []
    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        if symbol == "(" or symbol not in _BINDING and symbol != ")":
            if not operand_next:
                break  # what follows a complete expression is no part of it
            (operators if symbol == "(" else output).append(symbol)
            operand_next = symbol == "("
            continue
        if operand_next:
            return None
        while operators and operators[-1] != "(" and (symbol == ")" or _BINDING[operators[-1]] >= _BINDING[symbol]):
            output.append(operators.pop())
        if symbol == ")":
            if not operators:
                break
            operators.pop()
        else:
            operators.append(symbol)
            operand_next = True
    if operand_next or "(" in operators:
        return None
    values: list[tuple[set[str], int]] = []
    for symbol in output + operators[::-1]:
        if symbol not in _BINDING:
            values.append(({family(symbol)}, _RESTRICTION.get(family(symbol), 3)))
            continue
        (right, b), (left, a) = values.pop(), values.pop()
        if symbol == "with":
            values.append((left, a - 1 if a in (1, 2) else a))
        else:
            values.append((left | right, min(a, b) if symbol == "or" else max(a, b)))
    return values[0]


@functools.cache
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in [*NAMES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes) -> tuple:
    """Words, counted places, first and last place, base labels, all labels, restriction and score."""
    text = text.lower()
    words = WORD.findall(text)
    joined = f" {b' '.join(words).decode()} "
    starts, base, noticed = [], set(), {}
    restriction, score, seen, at = None, 0.0, 0, 0
    for end, phrase in sorted((end, phrase) for end, phrase in _automaton().iter(joined)):
        start = end - len(phrase) - 1
        if phrase in NAMES:
            # The word number of a place is the number of blanks before it.
            at, seen = (at + joined.count(" ", seen, start), start) if start >= seen else (joined.count(" ", 0, start), start)
            starts.append(at)
            base.add(NAMES[phrase])
            score = max(score, 0.8)
        elif phrase in NOTICES:
            noticed[start] = phrase  # the longest comes last
            score = max(score, 0.9)
    labels = {NOTICES[phrase] for phrase in noticed.values()}
    if f" {TAG} " in joined:
        for line in _TAG_LINE.findall(text):
            if value := evaluate(line.decode("utf-8", "replace")):
                labels |= value[0]
                restriction = value[1] if restriction is None else max(restriction, value[1])
                score = 1.0
    labels |= base
    first, last = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), restriction, score


_RESULT = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "restriction": pa.int32(),
    "score": pa.float64(),
}


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

    Returns one row per input row: ``id_col``; ``n_words``; ``n_base``, the places at which a phrase of
    ``NAMES`` stands, and ``first_word`` and ``last_word``, the smallest and largest word position of them;
    ``base_labels``, their labels; ``labels``, those and the labels of notices and tag expressions, both
    sorted and joined by commas; ``restriction``, what the tags' expressions leave (0 permissive to 3
    unknown or proprietary; null without a valid tag); ``score``, how certain the evidence is: 1 for a valid
    tag, 0.9 for the wording of a notice, 0.8 for a name, 0 for none. Null texts count as empty: no words,
    no places, empty labels. Repeated rows each get a row and texts are read whole.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scanned(batches):
        for batch in batches:
            columns = zip(*map(scan, utf8(batch.column(1)))) if batch.num_rows else [()] * len(_RESULT)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, _RESULT.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["id", *_RESULT])

    result = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, restriction int, score double"
    )
    return docs.select(id_col, text_col).mapInArrow(scanned, f"id {id_type}, {result}").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, labels and evidence of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
