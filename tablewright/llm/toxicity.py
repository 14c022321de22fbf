"""Toxicity of documents, read through disguises.

Insults are written as ``1d10t``, ``i d i o t`` or ``idiooot`` to get past filters. Such a token is seen as
a noisy copy of a word: a Viterbi search over a lattice of what each character may stand for finds the
likeliest spelling under a character model counted over the whole corpus, and where letters are spaced out
or joined by signs also the likeliest borders between words. What a word then says about
toxicity is learned from labelled documents, for the word and for its stems, and boosted trees turn the
strongest words of a text into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boosted_trees import BoostedTrees
from tablewright.llm.labelled import fit_on, fold, labelled_sample
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Letters that a digit or sign stands for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c"}
#: Signs put between the letters of a word.
SEPARATORS = ".-_*~'/"
#: Characters of the model: word boundary, a to z, any other letter.
LETTERS = 28
#: Documents with a score from here on are toxic.
TOXIC_FROM = 0.7
STEMS = (5, 6, 7)
#: Cost of reading a repeated lookalike as fewer letters than it has signs.
DROPPED = 4.0
REMEMBERED_WORDS = 600_000
_EDGE = "".join({*LOOKALIKES, *SEPARATORS} - set("0123456789@$")) + "\",;:?%&#)>]}[{="
_SIGNS = re.escape("".join(c for c in LOOKALIKES if not c.isdigit()))
_SIGNS_BEFORE, _SIGNS_BEHIND = re.compile(f"[{_SIGNS}]{{0,2}}$"), re.compile(f"[{_SIGNS}]{{0,2}}")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")


def _codes(data: np.ndarray) -> np.ndarray:
    """Model characters of UTF-8 text; several boundaries in a row are one."""
    table = np.zeros(256, np.int64)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[192:] = 27
    codes = table[data[(data < 128) | (data >= 192)]]
    return codes[(codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)]


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow one another, over every text of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 500):
                codes = _codes(np.frombuffer("\n".join(t or "" for t in batch.column(0)[k:k + 500].to_pylist()).encode("utf-8", "replace"), np.uint8))
                counts += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"gram": seen, "n": counts[seen]})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LETTERS ** 3)
    for gram, n in rows:
        counts[gram] = n
    return counts.reshape(LETTERS, LETTERS, LETTERS)


class Deobfuscator:
    """Finds the likeliest plain spelling of a disguised word."""

    def __init__(self, counts: np.ndarray):
        counts = counts + 0.05
        counts[:, 0] = counts[:, 0].sum(0)
        self._cost = -np.log(counts / counts.sum(2, keepdims=True))

    @staticmethod
    def core(word: str) -> str:
        """A lower-case word without the signs around it."""
        return word.strip(_EDGE).rstrip("$@") if len(word) > 1 else word

    @staticmethod
    def disguised(core: str) -> bool:
        """Whether a word has lookalikes or separators among its letters, or a letter three times in a row."""
        if core.isalpha():
            return _STRETCHED.search(core) is not None
        return any(map(str.isalpha, core))

    def restore(self, core: str, spaced: bool = False, before: str = "", behind: str = "") -> str:
        """The spelling of least cost; characters that stand for nothing are left out.

        Words may end at a separator, and in ``spaced`` letters after each of them. The signs ``before``
        and ``behind`` may be letters or punctuation.
        """
        # The spelling of a state is a chain of its last part and the chain before it.
        states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for char, run, sign in [(c, len(list(g)), part is not core) for part in (before, core, behind) for c, g in groupby(part)]:
            if char.isalpha():
                options = {char * n: 0.0 for n in ((1, 2) if run > 2 else (run,))}
            elif char in LOOKALIKES:
                options = {c * n: 0.0 if n == run else DROPPED for c in LOOKALIKES[char] for n in ((1, 2) if run > 1 else (1,))}
            elif char in SEPARATORS:
                options = {"": 0.0, " ": 0.0}
            else:
                return core
            if sign:
                options[""] = 0.0
            if spaced and char not in SEPARATORS:
                parted = {o[0] + " " + o[1:]: cost for o, cost in options.items() if len(o) == 2}
                options |= parted
                options |= {o + " ": cost for o, cost in options.items()}
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, text) in states.items():
                for option, extra in options.items():
                    x, y, total = a, b, cost + extra
                    for c in option:
                        z = ord(c) - 96 if "a" <= c <= "z" else 0 if c == " " else 27
                        total += self._cost[x, y, z]
                        x, y = y, z
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = total, (option, text)
            states = after
        # A border at the end is the end of the last word.
        text = min(((cost + (self._cost[a, b, 0] if b else 0.0), text) for (a, b), (cost, text) in states.items()), key=lambda x: x[0])[1]
        parts = []
        while text:
            part, text = text
            parts.append(part)
        return " ".join("".join(reversed(parts)).split())

    def plain(self, word: str) -> str:
        """The word as it is scored; several words if signs join them."""
        core = self.core(word)
        if not self.disguised(core):
            return core
        if core.isalpha():
            return self.restore(core)
        start = word.index(core)
        before, behind = _SIGNS_BEFORE.search(word[:start])[0], _SIGNS_BEHIND.match(word[start + len(core):])[0]
        return self.restore(core, False, before, behind)

    def spaced(self, letters: list[str]) -> str:
        """The words that a run of single letters spells."""
        core = self.core("".join(letters))
        return self.restore(core, True) if any(map(str.isalpha, core)) else core

    def words(self, text: str | None) -> list[str]:
        """The lower-case words of a text, and those that its runs of single letters spell."""
        words = (text or "").lower().split()
        return words + [w for a, b in spaced_runs(words) for w in self.spaced(words[a:b]).split()]

    def plain_text(self, text: str) -> str:
        """A whole text in lower case with disguised and spaced-out words restored."""
        words = text.lower().split()
        for start, end in reversed(spaced_runs(words)):
            words[start:end] = self.spaced(words[start:end]).split()
        return " ".join(map(self.plain, words))


def spaced_runs(words: list[str]) -> list[tuple[int, int]]:
    """Stretches of three or more words of one letter each."""
    single = np.fromiter(map(len, words), np.int64, len(words)) == 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a > 2]


def terms(plain: str) -> list[str]:
    """Plain words and their stems."""
    return [t for word in plain.split() for t in (word, *[word[:n] + "-" for n in STEMS if len(word) > n])]


class TextEvidence:
    """Numbers about the words of a text that speak for toxicity, by the evidence of each term."""

    def __init__(self, plain: Deobfuscator, evidence: dict[str, float]):
        self._plain, self._evidence = plain, evidence
        self._forget()

    def _forget(self) -> None:
        self._weights: dict[str, float] = {}

    def _look_up(self, words: list[str]) -> np.ndarray:
        for word in {w for w in words if w not in self._weights}:
            self._weights[word] = max((self._evidence.get(t, 0.0) for t in terms(self._plain.plain(word))), default=0.0)
        return np.fromiter(map(self._weights.__getitem__, words), np.float64, len(words))

    def features(self, texts: list[str | None]) -> np.ndarray:
        if len(self._weights) > REMEMBERED_WORDS:
            self._forget()
        rows = [self._plain.words(t) for t in texts]
        weights = self._look_up(list(chain.from_iterable(rows)))
        out, end = np.zeros((len(rows), 7)), 0
        for k, words in enumerate(rows):
            own = weights[end:end + len(words)]
            end += len(words)
            own = np.sort(own[own > 0])[::-1]
            strong = own[own > 2]
            out[k, :min(3, len(own))] = own[:3]
            out[k, 3:] = strong.sum(), len(strong), len(strong) / (len(words) + 20) ** 0.5, np.log1p(len(words))
        return out


class ToxicityModel:
    """A fitted scorer; ``score`` gives the probability that a text is toxic."""

    def __init__(self, plain: Deobfuscator, evidence: dict[str, float], trees: BoostedTrees):
        self.evidence, self.trees = TextEvidence(plain, evidence), trees

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.trees.score(self.evidence.features(texts))


def _term_counts(rows: DataFrame, plain: Deobfuscator, known: frozenset | None, least: int) -> dict[str, int]:
    """In how many texts each term is; with ``known``, only for those terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        terms_of: dict[str, list[str]] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = set(plain.words(text))
                for word in [w for w in words if w not in terms_of]:
                    terms_of[word] = [t for t in terms(plain.plain(word)) if known is None or t in known]
                counts.update(set(chain.from_iterable(map(terms_of.__getitem__, words))))
        yield pa.record_batch({"term": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    counted = rows.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    table = counted.toArrow().sort_by("term")
    return dict(zip(table["term"].to_pylist(), table["n"].to_pylist(), strict=True))


def _odds(t: np.ndarray, c: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    odds = np.log((t + 0.1) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
    return np.where((odds > 1) & (t > 0.5), odds, 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: F.Column) -> ToxicityModel:
    """Count the character model over all of ``docs`` and learn ``toxic`` from a bounded sample of the
    labelled documents for which ``learn`` holds.

    The trees see each training text with its own words taken out of the counts, so that a rare word
    does not vouch for the text that it comes from.
    """
    scratch = ScratchTables(docs.sparkSession)
    plain = Deobfuscator(count_characters(docs))
    sample = scratch.write(labelled_sample(docs, labels, "toxic", learn).repartition(16), "labelled")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    in_toxic = _term_counts(sample.where("label = 1"), plain, None, max(2, toxic // 500))
    in_clean = _term_counts(sample.where("label = 0"), plain, frozenset(in_toxic), 1)
    names = list(in_toxic)
    t, c = np.array([in_toxic[x] for x in names], float), np.array([in_clean.get(x, 0) for x in names], float)
    table = lambda weights: {n: w for n, w in zip(names, weights.tolist(), strict=True) if w > 0}
    evidence = table(_odds(t, c, toxic, clean))
    without_own = (table(_odds(t, np.maximum(c - 1, 0), toxic, clean)), table(_odds(t - 1, c, toxic, clean)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [TextEvidence(plain, e) for e in without_own]
        for batch in batches:
            x = [readers[label].features([text])[0] for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch({"doc_id": batch.column(0), "x": pa.array(x, pa.list_(pa.float64())), "label": batch.column(2)})

    trees = fit_on(sample.mapInArrow(run, "doc_id long, x array<double>, label int"), depth=3)
    scratch.drop(sample)
    return ToxicityModel(plain, evidence, trees)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a last column ``toxicity`` between 0 and 1.

    Null and empty texts get the score of a text without suspicious words. A column of that name in
    ``docs`` is replaced.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [model.score(texts[k:k + 500].to_pylist()) for k in range(0, len(texts), 500)]
            yield batch.append_column("toxicity", pa.array(np.concatenate([np.empty(0), *scores])))

    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.5)).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fold in three is held out of learning."""
    docs, labels = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, fold("doc_id", 3) != 1))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
