"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

A merge can be undone only by an earlier merge that takes its right part, which in turn can be
undone only by a still earlier one further right. Ranks fall along such a chain, so the merge list
itself bounds how far ahead of a token the text can matter. Every word is read through a window: a token
leaves it once the word has ended or that many symbols beyond the token have been read.

Long texts are read and decoded part by part, so the working memory depends on neither the length of a text
nor that of a word. Many words are in the works at once, and a task remembers the tokens of those it has met.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.ragged import blocks, take
from tablewright.sources.files import read_table

#: Split patterns of the two kinds of tokenizer files, as the files' formats define them.
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Different words that a codec remembers; it starts afresh beyond them. Fewer where decoded texts need room too.
REMEMBERED_WORDS, REMEMBERED_WITH_TEXTS = 600_000, 150_000
#: Text characters encoded at a time, and characters or ids of one text that are read at a time.
PIECE_CHARS, PART = 1 << 19, 1 << 16
#: Where a text can be parted: no token holds what is before and what is after.
_PART_END = regex.compile(r"(?<=\S)[ \n]")
_NONE = np.iinfo(np.int64).max
#: Non-characters that mark a word without a space before it, and a special token.
_BARE, _SPECIAL = "﷐", "﷑"
#: Signs that follow a word and are tokens of their own.
_STOPS = frozenset(",.;:!?")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file: itself, or the next free one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Merges:
    """A merge list over symbol ids, and the lookahead it needs."""

    def __init__(self, model: dict):
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(left << 32 | right)
        self._keys, self._ranks, self._made = (left << 32 | right)[order], order.astype(np.int64), made
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.final = np.array([vocab[x + self.suffix] for x in letters], np.int64)
        self.lookahead = self._lookahead(left.tolist(), right.tolist(), made.tolist(), max(vocab.values()) + 1)
        size = np.ones(max(vocab.values()) + 1, np.int64)
        for a, b, c in zip(left.tolist(), right.tolist(), made.tolist(), strict=True):
            size[c] = size[a] + size[b]
        self.size = size

    @staticmethod
    def _lookahead(left: list[int], right: list[int], made: list[int], n: int) -> int:
        """Symbols to the right of a boundary that can decide whether it stays.

        ``reach[t]`` is how far beyond token ``t`` its merges to the right depend on the text. A merge
        depends on its right part staying whole, and so on every token down that part's right edge.
        """
        size, reach, edge, most = [1] * n, [0] * n, [-1] * n, 1
        for a, b, c in zip(left, right, made, strict=True):
            beyond, token = 0, b
            while token >= 0:
                beyond, token = max(beyond, reach[token]), edge[token]
            size[c], edge[c] = size[a] + size[b], b
            reach[a] = max(reach[a], size[b] + beyond)
            most = max(most, size[c] + beyond)
        return most

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair of lowest rank in every row, leftmost first, until none is left."""
        lengths = lengths.copy()
        done: list[tuple[np.ndarray, np.ndarray]] = []
        row = np.arange(len(lengths))
        rank = np.full(len(symbols), _NONE)
        if len(symbols) > 1:
            rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = _NONE
        while len(row):
            size = lengths[row]
            starts = np.cumsum(size) - size
            least = np.minimum.reduceat(rank, starts)
            over = least == _NONE
            if over.any():
                out = np.repeat(over, size)
                done.append((row[over], symbols[out]))
                symbols, rank, row, least, size = symbols[~out], rank[~out], row[~over], least[~over], size[~over]
                if not len(row):
                    break
                starts = np.cumsum(size) - size
            hits = np.flatnonzero(rank == np.repeat(least, size))
            hits = hits[np.searchsorted(hits, starts)]
            symbols[hits] = self._made[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            last = hits + 1 == starts + size - 1
            symbols, rank = symbols[keep], rank[keep]
            lengths[row] -= 1
            hits = hits - np.arange(len(hits))
            starts = starts - np.arange(len(hits))
            rank[hits] = _NONE
            more = hits[~last]
            rank[more] = self._rank(symbols[more], symbols[more + 1])
            more = hits[hits > starts]
            rank[more - 1] = self._rank(symbols[more - 1], symbols[more])
        rows = np.concatenate([r for r, _ in done]) if done else row
        flat = np.concatenate([s for _, s in done]) if done else symbols
        place = np.cumsum(lengths[rows]) - lengths[rows]
        back = np.argsort(rows)
        return take(flat, place[back], lengths), lengths

    def transduce(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words, given as bytes one after another, and how many each word has.

        Each round reads one window of every unfinished word and gives out the tokens that no later byte can change.
        """
        ends, row, out = np.cumsum(sizes), np.arange(len(sizes)), [(np.empty(0, np.int64), np.empty(0, np.int64))]
        at = ends - sizes
        while len(row):
            size = np.minimum(ends[row] - at[row], 2 * self.lookahead + 1)
            last, over = np.cumsum(size) - 1, at[row] + size == ends[row]
            part = data if len(out) == 1 and over.all() else take(data, at[row], size)
            symbols = self.inner[part]
            symbols[last[over]] = self.final[part[last[over]]]
            tokens, n = self.merge(symbols, size)
            if len(out) == 1 and over.all():
                return tokens, n
            owner, width = np.repeat(np.arange(len(row)), n), self.size[tokens]
            read = np.cumsum(width) - np.repeat(np.cumsum(size) - size, n)
            stable = over[owner] | (read <= (size - self.lookahead)[owner])
            out.append((row[owner[stable]], tokens[stable]))
            at[row] += np.bincount(owner[stable], width[stable], len(row)).astype(np.int64)
            row = row[~over]
        rows, tokens = map(np.concatenate, zip(*out, strict=True))
        return tokens[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(sizes))


def text_parts(text: str) -> Iterator[str]:
    """A text in parts that can be encoded one by one, each cut at the first white space after ``PART`` characters."""
    start = 0
    while len(text) - start > PART and (end := _PART_END.search(text, start + PART)):
        yield text[start:end.start()]
        start = end.start()
    yield text[start:] if start else text


class _Words(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at


class TextCodec:
    """Encodes and decodes whole texts as a byte-level BPE tokenizer file defines it, special tokens included."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self._remembered = remembered
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.merges, self._decoder = Merges(spec["model"]), spec.get("decoder")
        self.spaced = not self.merges.suffix
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._split = regex.compile(SPACED_PATTERN if self.spaced else WORD_PATTERN)
        names = {i: t for t, i in (spec["model"]["vocab"] | self._special).items()}
        self.vocabulary = max(names) + 1
        to_byte = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        shown = [names.get(i, "") for i in range(self.vocabulary)]
        if self._decoder:
            pieces = [t.encode() if t in self._special else b"".join(to_byte[c] for c in t) for t in shown]
        else:
            pieces = [f"{t} ".encode() for t in shown]
        self._piece_length = np.array([len(p) for p in pieces])
        self._piece_start = np.cumsum(self._piece_length) - self._piece_length
        self._pieces = np.frombuffer(b"".join(pieces), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._words, self._odd = _Words(), np.empty(0, bool)
        self._ids, self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _cut_words(self, text: str, slowly: bool = False) -> list[str]:
        """Words that can be encoded one by one; ``slowly`` where spaces stand beside other white space."""
        if self.spaced:
            if slowly or _BARE in text or _SPECIAL in text:
                return [_BARE + x for x in self._split.findall(text)]
            words = text.split(" ")
            words[0] = _BARE + words[0]
            return words if text else []
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if slowly or _BARE in text or _SPECIAL in text or regex.search("[\x1c-\x1f]", text):
            return [_BARE + x for x in self._split.findall(text)]
        return text.split()

    def _all_words(self, text: str, slowly: bool = False) -> list[str]:
        if "<|" not in text:
            return self._cut_words(text, slowly)
        parts = self._cut.split(text)
        return [w for k, part in enumerate(parts) for w in ([_SPECIAL + part] if k % 2 else self._cut_words(part, slowly))]

    def _learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        new, self._words.new = self._words.new, []
        if not new:
            return
        pieces, counts, odd, special = [], [], np.zeros(len(new), bool), []
        space = " " * self.spaced
        for k, word in enumerate(new):
            if word.isalpha():
                found = (space + word,)
            elif word[-1:] in _STOPS and word[:-1].isalpha():
                found = (space + word[:-1], word[-1])
            elif word[:1] == _SPECIAL:
                special.append(len(pieces))
                found = (word,)
            elif word[:1] == _BARE:
                found = self._split.findall(word[1:])
                odd[k] = self.spaced and len(word) > 1 and word[-1].isspace() and not word[1:].isspace()
            else:
                found = self._split.findall(space + word)
                odd[k] = self.spaced and (not word or word[0].isspace() or word[-1].isspace())
            pieces += found
            counts.append(len(found))
        data = np.frombuffer("\0".join([*pieces, ""]).encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(data == 0)
        if len(ends) == len(pieces):
            sizes = np.diff(ends, prepend=-1) - 1
            data = data[data != 0]
        else:
            encoded = [p.encode("utf-8", "replace") for p in pieces]
            sizes, data = np.array([len(x) for x in encoded], np.int64), np.frombuffer(b"".join(encoded), np.uint8)
        plain, lengths = np.ones(len(pieces), bool), np.ones(len(pieces), np.int64)
        plain[special] = False
        ids, lengths[plain] = self.merges.transduce(data[np.repeat(plain, sizes)] if special else data, sizes[plain])
        if special:
            places = (np.cumsum(lengths) - lengths)[special] - np.arange(len(special))
            ids = np.insert(ids, places, [self._special[pieces[k][1:]] for k in special])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        self._starts = np.concatenate([self._starts, len(self._ids) + ends[:-1]])
        self._lengths = np.concatenate([self._lengths, np.diff(ends)])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._odd = np.concatenate([self._odd, odd])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and how many each text has."""
        parts, owner = [], []
        for k, text in enumerate(texts):
            for part in text_parts(text or ""):
                parts.append(part)
                owner.append(k)
        done = [self._encode(parts[a:b]) for a, b in blocks(np.array([len(p) + 1 for p in parts], np.int64), PIECE_CHARS)]
        ids, n = map(np.concatenate, zip((np.empty(0, np.int32), np.empty(0, np.int64)), *done, strict=True))
        return ids, np.bincount(np.array(owner, np.int64), n, len(texts)).astype(np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > self._remembered:
            self._forget()
        rows = [self._all_words(t) for t in texts]

        def look_up() -> tuple[np.ndarray, np.ndarray]:
            n = np.array([len(r) for r in rows], np.int64)
            at = np.fromiter(map(self._words.__getitem__, chain.from_iterable(rows)), np.int64, n.sum())
            self._learn()
            return at, n

        at, n = look_up()
        if len(at) and self._odd[at].any():
            for k in set(np.repeat(np.arange(len(rows)), n)[self._odd[at]].tolist()):
                rows[k] = self._all_words(texts[k], slowly=True)
            at, n = look_up()
        lengths = self._lengths[at]
        per_text = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n)])])
        return take(self._ids, self._starts[at], lengths), per_text

    def decode(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of id arrays; a character cut in two waits for its remaining bytes.

        A file without a decoder shows its tokens as they stand in the vocabulary, joined by spaces.
        """
        machine, held = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for ids in parts:
            data = held + take(self._pieces, self._piece_start[ids], self._piece_length[ids]).tobytes()
            held = b"" if self._decoder else data[-1:]
            yield machine.decode(data[:len(data) - len(held)])
        yield machine.decode(b"", True)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """Per text its ``ids`` and, with ``decode``, the text ``decoded`` from them; the id column comes first.

    A null or empty text has no ids and decodes to an empty text. ``tokenizer`` is the path of a
    byte-level BPE file that every executor can read. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(tokenizer, REMEMBERED_WITH_TEXTS)
        for batch in batches:
            # A batch can hold many megabytes of text, so only one block of it at a time becomes Python strings.
            sizes = pc.utf8_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            for start, end in blocks(sizes, PIECE_CHARS):
                ids, n = codec.encode(batch.column(1)[start:end].to_pylist())
                ends = np.concatenate([[0], np.cumsum(n)])
                columns = {"id": batch.column(0)[start:end], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))}
                if decode:
                    columns["decoded"] = pa.array(["".join(codec.decode(ids[k:min(k + PART, b)] for k in range(a, b, PART))) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
                yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>" + ", decoded string" * decode).withColumnRenamed("id", id_col)


def word_tokenizer() -> str:
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens and fingerprints of its ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, folder, "documents"), word_tokenizer())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
