"""Find licence notices in texts and work out what they ask of a user.

One Aho-Corasick automaton finds every notice phrase and every ``SPDX-License-Identifier`` tag in a single pass. The
expression behind a tag is parsed with the shunting-yard algorithm and evaluated: of ``a OR b`` the user may take
the lighter licence, ``a AND b`` binds them to both, and ``WITH`` an exception weighs half.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm.tables import read_table

# Phrases whose places are counted, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Other wordings that name a licence.
NOTICES = {
    "bsd license": "bsd",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
# What a licence family asks of a user, from 0 (nothing) to 1 (the same licence for the whole work, or unknown).
BURDENS = {"0bsd": 0.0, "cc0": 0.0, "unlicense": 0.0, "apache": 0.25, "bsd": 0.25, "cc-by": 0.25, "isc": 0.25,
           "mit": 0.25, "lgpl": 0.5, "mpl": 0.5, "agpl": 1.0, "gpl": 1.0}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lower-cases A-Z, keeps digits, letters and all bytes of other characters, and makes the rest spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def family(identifier: str) -> str:
    """``apache-2.0`` -> ``apache``, ``cc-by-4.0`` -> ``cc-by``; an identifier of no known family stays."""
    stem = re.sub(r"-v?\d.*$|-only$|-or-later$|\+$", "", identifier)
    return stem if stem in BURDENS else identifier


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences that an expression names and the least burden it allows; None if it is malformed."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def reduce() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], left[1] / 2))
        else:
            values.append((left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])))

    try:
        operand_next = True
        for token in (t.rstrip(".-") for t in EXPRESSION_TOKEN.findall(expression.lower())):
            if (token == "(" or token not in PRECEDENCE and token != ")") != operand_next:
                if token == "(" or operand_next:
                    return None
                break  # prose after the expression
            if token == "(":
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    reduce()
                waiting.pop()
            elif token in PRECEDENCE:
                while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                    reduce()
                waiting.append(token)
                operand_next = True
            else:
                name = family(token)
                values.append(({name}, BURDENS.get(name, 1.0)))
                operand_next = False
        while waiting:
            if waiting[-1] == "(":
                return None
            reduce()
        (found,) = values
        return found
    except (IndexError, ValueError):
        return None


@functools.cache
def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in [*PHRASES.items(), *NOTICES.items(), (TAG, "")]:
        found.add_word(f" {phrase} ", (phrase in PHRASES, label, len(phrase) + 1))
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.encode("utf-8").translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, (counted, label, length) in automaton().iter(joined):
        if counted:
            starts.append(end - length)
            base.add(label)
        if label:
            labels.add(label)
            score = max(score, BURDENS[label])
        else:
            tagged = True
    if tagged:
        for found in filter(None, map(evaluate, TAG_LINE.findall(text))):
            labels |= found[0]
            score = max(score, found[1])
    first, last = (joined.count(" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every document.

    Columns: the key, n_words, n_base (places of the counted phrases), first_word and last_word (where the first and
    last of them start, NULL without any), base_labels, labels (those, and what other notices and tags name) and score
    (the burden of the strictest notice, 0 without any). A NULL text counts as empty. Rows are independent, so
    repeated rows give repeated results; other columns are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(scan_text(t.as_py() or "") for t in batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the whole documents table."""
    return scan_licenses(read_table(spark, folder, "documents"))
