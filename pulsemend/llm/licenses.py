"""Detect license notices and SPDX tags with a single Aho-Corasick automaton and classify them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsemend.llm.frames import add_computed_columns, text_column
from pulsemend.llm.license_expressions import (
    SYNTAX,
    MalformedExpression,
    evaluate,
    label_of,
    to_postfix,
)

# Common license notice phrases mapped to their license labels.
NOTICES = {
    "under the mit license": "mit",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

_RESULT_SCHEMA = (
    "n_words bigint, findings array<struct<word: bigint, length: int, phrase: string, "
    "label: string>>, licenses array<string>, expression string, terms string, score double"
)
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_TAG_END = re.compile(rb"[ \t:=\"']*")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_RESERVED = ("all-rights-reserved",)
# Two notices are alternatives if at most this many words separate them and one of those is "or".
_CHOICE_WORDS = 8


class Finding(NamedTuple):
    """A match of ``length`` words starting at word index ``word``. SPDX tags have no label."""

    word: int
    length: int
    phrase: str
    label: str | None


def scan_licenses(
    documents: DataFrame, text: str = "text", notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan the full text of each document and add license columns, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, so punctuation and line
    breaks inside a notice do not prevent a match. Matching ignores ASCII case. Added columns:

    - ``n_words``: the word count.
    - ``findings``: every notice or SPDX tag match, including overlapping matches.
    - ``licenses``: sorted labels from tags and from notices not contained in a longer notice.
    - ``expression``: all declarations joined by ``AND``, with notices separated by "or" treated
      as alternatives. "All rights reserved" applies only if no license is granted.
    - ``terms``: the expression's category, one of ``license_expressions.LICENSE_CATEGORIES``.
    - ``score``: confidence from 0 to 1 that the text declares a license.

    The licenses in a malformed tag are joined by ``AND``. Texts without a declaration, including
    null and empty texts, get empty lists, null ``expression`` and ``terms``, and score 0. Rows are
    scanned independently, so duplicate rows get identical results.
    """
    return add_computed_columns(
        documents, text_column(text), _Scanner(notices).scan_all, _RESULT_SCHEMA
    )


class _Scanner:
    def __init__(self, notices: Mapping[str, str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            if not words:
                raise ValueError(f"the notice {phrase!r} has no words")
            self._automaton.add_word(_join_padded(words), (len(words), phrase, label))
        self._automaton.make_automaton()

    def scan_all(self, texts: pa.Array) -> list[tuple]:
        return [self._scan(text) for text in texts.cast(pa.large_binary()).to_pylist()]

    def _scan(self, text: bytes) -> tuple:
        normalized_text = text.translate(_NORMALIZATION_TABLE)
        words = normalized_text.split()
        findings = sorted(
            self._find(words), key=lambda finding: (finding.word, -finding.length)
        )
        declarations = dict(_iter_notice_expressions(findings, words))
        declarations.update(_iter_tag_expressions(findings, text, normalized_text))
        if not declarations:
            return len(words), findings, [], None, None, 0.0

        effective_declarations = [
            tokens for tokens in declarations if tokens != _RESERVED
        ] or [_RESERVED]
        tokens = []
        for declaration in effective_declarations:
            needs_parentheses = len(declaration) > 1 and len(effective_declarations) > 1
            tokens += (
                ["AND", "(", *declaration, ")"]
                if needs_parentheses
                else ["AND", *declaration]
            )
        expression = " ".join(tokens[1:]).replace("( ", "(").replace(" )", ")")
        licenses = sorted(
            {token for declaration in declarations for token in declaration} - SYNTAX
        )
        score = 1 - math.prod(1 - confidence for confidence in declarations.values())
        return (
            len(words),
            findings,
            licenses,
            expression,
            evaluate(to_postfix(tokens[1:])),
            score,
        )

    def _find(self, words: list[bytes]) -> Iterator[Finding]:
        padded_text = _join_padded(words)
        position = 0
        words_read = 0
        for end, (length, phrase, label) in self._automaton.iter(padded_text):
            words_read += padded_text.count(" ", position, end)
            position = end
            yield Finding(words_read - length, length, phrase, label)


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _iter_notice_expressions(
    findings: list[Finding], words: list[bytes]
) -> Iterator[tuple[tuple[str, ...], float]]:
    """Yield ``(tokens, confidence)`` for each notice or group of alternative notices.

    Confidence increases with the length of the longest matched phrase.
    """
    groups, previous_end = [], 0
    for finding in findings:
        if finding.label is None or finding.word + finding.length <= previous_end:
            continue
        is_near_previous = groups and finding.word - previous_end <= _CHOICE_WORDS
        if is_near_previous and b"or" in words[previous_end : finding.word]:
            groups[-1].append(finding)
        else:
            groups.append([finding])
        previous_end = finding.word + finding.length
    for group in groups:
        labels = dict.fromkeys(finding.label for finding in group)
        tokens = [token for label in labels for token in ("OR", label)]
        yield tuple(tokens[1:]), 1 - 0.6 ** max(finding.length for finding in group)


def _iter_tag_expressions(
    findings: list[Finding], text: bytes, normalized_text: bytes
) -> Iterator[tuple[tuple[str, ...], float]]:
    """Yield the tokens of each SPDX tag, with confidence 1 if valid and 0.5 if malformed."""
    if not (tags := [finding for finding in findings if finding.label is None]):
        return
    is_space = np.frombuffer(b" " + normalized_text + b" ", np.uint8) == 32
    word_starts, word_ends = np.flatnonzero(np.diff(is_space)).reshape(-1, 2).T
    end_offsets = [word_starts[tag.word] for tag in tags[1:]] + [len(text)]
    for tag, end_offset in zip(tags, end_offsets):
        tokens = _tokenize_expression(
            text[word_ends[tag.word + tag.length - 1] : end_offset]
        )
        try:
            to_postfix(tokens)
        except MalformedExpression:
            if labels := [token for token in tokens if token not in SYNTAX]:
                yield tuple(" AND ".join(labels).split()), 0.5
        else:
            yield tuple(tokens), 1.0


def _tokenize_expression(text: bytes) -> list[str]:
    """Tokenize the expression at the start of ``text``, stopping at a line break or free text."""
    tokens, position = [], _TAG_END.match(text).end()
    while token_match := _TOKEN.match(text, position):
        word = token_match[1].decode()
        position = token_match.end()
        token = word.upper() if word.upper() in SYNTAX else label_of(word)
        follows_operand = tokens and (tokens[-1] == ")" or tokens[-1] not in SYNTAX)
        if follows_operand and (token == "(" or token not in SYNTAX):
            break
        tokens.append(token)
    return tokens
