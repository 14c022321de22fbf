"""Licences named or quoted in texts, recognised sentence by sentence.

A text is cut into sentences, and the sequence of known sentences is matched against ordered rules.
The sentences of the rules are cut in the same way. Sentences are compared by their letters and digits,
so wrapped lines, comment signs, list numbers, capitals and stray marks make no difference. A sentence
that only says under which licence something stands is known by the licences it names, however it names them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.licence_rules import (
    CREATIVE_COMMONS,
    CREATIVE_COMMONS_PHRASES,
    CREATIVE_COMMONS_VERSIONS,
    RULES,
    SENTENCES,
    gnu_notices,
    licence_names,
)
from tablewright.sources.files import read_table

_END = re.compile(r"(?:[.!?;]|(?<!License-Identifier):)[\"')\]]*\s+|\n(?:[^\w\n]*\n)+")
_OTHER = re.compile(r"[\W_]+")
_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})"
_ITEM = re.compile(rf"{_NUMBER}(?: |$)")
_BARE = re.compile(rf"[\W_]*+(?:{_NUMBER}[\W_]*+)?", re.I)
#: How a mention begins, in a text and in its bare words.
_VERBS = "licen[cs]ed|released|distributed|published|available|provided|offered|shared"
_MENTION_HINT = rf"(?:{_VERBS})[\W_]+under|license-identifier"
_MENTION = re.compile(rf"\b(?:(?:{_VERBS}) under|spdx license identifier) ")
#: Words of a licence's name that are often left out or added.
_FILLERS = frozenset("a an the license licence licenses licences version v only international unported generic terms of either both".split())
#: Words that may follow a licence's name; all else makes the sentence another one.
_AFTER = frozenset("see please as which that found in for at unless with or and copy you".split())


def _name_words(name: str) -> list[str]:
    """The telling words of a licence's name: ``GPLv3``, ``GPL 3.0`` and ``GPL, version 3`` have the same."""
    words = re.sub(r"(?<![^\W\d])v(?=\d)|(?<=gpl)v(?=\d)", " ", _OTHER.sub(" ", name.lower()))
    return [w for w in re.sub(r"(?<= )(\d+) 0\b", r"\1", words).split() if w not in _FILLERS]


def _normal(sentence: str) -> str:
    words = _OTHER.sub(" ", sentence.lower()).strip()
    item = _ITEM.match(words)
    return words[item.end():] if item else words


def _cut(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence, without those that are only marks or the number of a list item."""
    at = 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        if not _BARE.fullmatch(text, at, end):
            yield at, end
        at = end


def _pieces(text: str) -> tuple[str, ...]:
    return tuple(_normal(text[a:b]) for a, b in _cut(text))


class LicenceScanner:
    """Finds licences by the sentences and rules given."""

    def __init__(self):
        self._rules = {tuple(p for name in names for p in _pieces(SENTENCES[name])): licence for licence, names in RULES}
        for licence in CREATIVE_COMMONS:
            for version in CREATIVE_COMMONS_VERSIONS:
                for phrase in CREATIVE_COMMONS_PHRASES:
                    self._rules[_pieces(phrase.format(f"{licence} {version}"))] = f"CC-{licence}-{version}"
        self._rules |= {_pieces(notice): licence for notice, licence in gnu_notices().items()}
        self._names = {tuple(_name_words(name)): licence for name, licence in licence_names().items()}
        self._longest_name = max(map(len, self._names))
        self._known = {piece for pieces in self._rules for piece in pieces}
        # A text can only hold a known sentence if it has one of these words: each known sentence has at least one.
        hints: list[str] = []
        for piece in sorted(self._known, key=lambda p: (len(p), p)):
            if not any(h in piece for h in hints):
                hints.append(max(piece.split(), key=len))
        self._hints = re.compile("|".join([*hints, _MENTION_HINT]), re.I)
        self._longest = max(map(len, self._rules))

    def _name(self, sentence: str) -> str | tuple[str, ...] | None:
        """A known sentence's words, or the licences that a mention names."""
        words = _normal(sentence)
        return words if words in self._known else self._mentioned(words)

    def _mentioned(self, sentence: str) -> tuple[str, ...] | None:
        start = _MENTION.search(sentence)
        if not start:
            return None
        words, found, at = _name_words(sentence[start.end():]), [], 0
        while at < len(words):
            size = next((n for n in range(min(self._longest_name, len(words) - at), 0, -1) if tuple(words[at:at + n]) in self._names), 0)
            if size:
                found.append(self._names[tuple(words[at:at + size])])
            elif not found or words[at] not in _AFTER:
                return None
            elif words[at] not in ("or", "and"):
                break
            at += max(1, size)
            if not size and at < len(words) and not any(tuple(words[at:at + n]) in self._names for n in range(1, self._longest_name + 1)):
                break
        return tuple(dict.fromkeys(found)) or None

    def _sentences(self, text: str) -> Iterator[tuple[int, int, str | tuple[str, ...] | None]]:
        """Start, end and name of each sentence; one that is unknown as a whole is read line by line."""
        for at, end in _cut(text):
            name = self._name(text[at:end]) if self._hints.search(text, at, end) else None
            if name or "\n" not in text[at:end]:
                yield at, end, name
            else:
                for line in re.finditer(r"[^\n]+", text[at:end]):
                    yield at + line.start(), at + line.end(), self._name(line[0])

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Licence, start and end of each place, in text order; a place that names several licences counts for each."""
        if not text or not self._hints.search(text):
            return []
        found, k, out = [s for s in self._sentences(text)], 0, []
        while k < len(found):
            size, named = 0, found[k][2]
            if isinstance(named, tuple):
                start, end = found[k][:2]
                out += [(licence, start, start + len(text[start:end].rstrip())) for licence in named]
            elif named:
                size = next((n for n in range(min(self._longest, len(found) - k), 0, -1) if tuple(s[2] for s in found[k:k + n]) in self._rules), 0)
            if size:
                end = found[k + size - 1][1]
                end = found[k][0] + len(text[found[k][0]:end].rstrip())
                out.append((self._rules[tuple(s[2] for s in found[k:k + size])], found[k][0], end))
            k += max(1, size)
        return out


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id and ``found``, an array of ``licence``, ``start`` and ``end`` (code points).

    A null or empty text, or one without licences, has an empty array. Other columns are ignored.
    """
    place = pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch in batches:
            found = [[dict(zip(("licence", "start", "end"), x, strict=True)) for x in scanner.scan(t)] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(place))], ["id", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, found array<struct<licence:string,start:int,end:int>>").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = scan_licences(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("found.licence")).alias("licences"), "found")
