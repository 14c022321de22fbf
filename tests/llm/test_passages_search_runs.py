"""Passage removal, ranked search and periodic runs against brute force. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm.periodic_runs import collapse_runs, find_runs
from tablewright.llm.ranked_search import Query, accumulate, search
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.session import scratch_path

ODD_TEXTS = [None, "", " \n\t ", "one", "One two\tthree", "x\x0by", "é café bar 日本語 🙂", "la " * 400, "a b c " * 30, "w" * 9000]


@pytest.fixture(scope="module")
def rows():
    """Ids and texts: shared passages, copies, repeated and null ids."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Wa", "wa", "x1-y2"]
    passages = [rng.choices(words, k=rng.randint(15, 60)) for _ in range(8)]
    texts = []
    for _ in range(120):
        parts = [rng.choices(words, k=rng.randint(0, 40)), *rng.choices(passages, k=rng.randint(0, 3)), rng.choices(words, k=rng.randint(0, 9))]
        rng.shuffle(parts)
        texts.append(" ".join(w for part in parts for w in part))
    texts += texts[:9] + [texts[3]] * 30 + ODD_TEXTS
    ids = [7 * k % 193 + 2**53 for k in range(len(texts))]
    ids[5], ids[6], ids[20] = None, None, ids[21]
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def docs(spark, rows):
    path = scratch_path(spark, "rows")
    # Extra columns carry names that the operators use inside.
    spark.createDataFrame([(*r, k, k) for k, r in enumerate(rows)], "doc_id long, text string, row_key long, n int").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("width", [20, 5])
def test_removed_passages_equal_brute_force(docs, rows, width):
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                covered[k:k + width] = [True] * width
            seen.add(window)
        kept = b" ".join(w for w, gone in zip(words, covered, strict=True) if not gone).decode()
        expected.append((str(doc_id), len(words), sum(covered), kept))
    got = [(str(r[0]), *r[1:]) for r in remove_repeated_passages(docs, width=width).collect()]
    assert sorted(got) == sorted(expected)


def test_suffix_automaton_gives_longest_known_stretch():
    rng = random.Random(2)
    known = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(20)]
    automaton = SuffixAutomaton()
    for text in known:
        automaton.add(text)
    for _ in range(50):
        text = "".join(rng.choices("abc", k=15))
        longest = [next(n for n in range(end, -1, -1) if any(text[end - n:end] in k for k in known)) for end in range(1, 16)]
        assert list(automaton.matches(text)) == longest


def test_search_equals_scoring_every_document(spark, docs, rows):
    asked = [(1, "w1 w2 W2 x1-y2 café"), (2, None), (3, "nowhere"), (4, "w3"), (4, "LA la w9 w10 w11 w12 w13"), (5, "日本語")]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    expected = []
    for item, text in asked:
        scored = []
        for doc_id, count in counts:
            m = 25 + 75 * count.total() * n_docs // n_terms
            score = 0
            for term in terms(text):
                df = sum(term in c for _, c in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * count[term] // (1000 * count[term] + 8 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        expected += [(item, k, None if no_id else doc_id, -score) for k, (score, no_id, doc_id) in enumerate(sorted(scored)[:10], 1)]
    queries = spark.createDataFrame(asked, "item_id int, text string")
    assert sorted(map(tuple, search(docs, queries).collect()), key=str) == sorted(expected, key=str)
    assert search(docs.limit(0), queries).count() == 0


def test_accumulators_stop_without_ranking_all_documents_at_every_term(monkeypatch):
    monkeypatch.delattr(np, "partition")
    rng, unmade = np.random.default_rng(3), 0
    for k in (1, 3, 10, 40, 41):
        has = rng.random((6, 40)) < np.array([[0], [0.05], [0.1], [0.3], [0.8], [1]])
        has[:, 7] = False
        gains = rng.integers(1, 100, has.shape) * has
        weights = np.array([90, 80, 60, 40, 3, 1])
        term, doc = np.nonzero(has)
        starts = np.searchsorted(term, np.arange(7))
        scores = accumulate(Query(0, np.arange(6), weights), starts, doc, gains[has], gains.max(axis=1), 40, k, 1)
        full = weights @ gains
        best = (full > 0) & (full >= np.sort(full)[::-1][min(k, 40) - 1])
        assert (scores[best] == full[best]).all() and ((scores == full) | (scores == 0)).all()
        unmade += ((scores == 0) & (full > 0)).sum()
    assert unmade


def runs_by_comparison(words):
    """Every stretch of at least 24 words and three periods, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = np.concatenate([[0], words[:-period] == words[period:], [0]])
        edges = np.flatnonzero(np.diff(same))
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + period).tolist(), strict=True):
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
    return sorted((start, end, period) for (start, end), period in found.items())


def test_runs_equal_comparison_of_all_periods():
    rng = random.Random(1)
    for _ in range(400):
        words = rng.choices(range(rng.choice([1, 2, 3, 50])), k=rng.randint(1, 300))
        for _ in range(rng.randint(0, 4)):
            period, start = rng.randint(1, max(1, len(words) // 3)), rng.randrange(len(words))
            for k in range(start, rng.randint(start, len(words))):
                words[k] = words[start + (k - start) % period]
        words = np.array(words)
        assert sorted(map(tuple, find_runs(words).tolist())) == runs_by_comparison(words)


def test_collapsed_text_keeps_first_period(docs, rows):
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(rows, got, strict=True):
        words, number = (text or "").encode().split(), {}
        expected = runs_by_comparison(np.array([number.setdefault(w, len(number)) for w in words], np.int64)) if words else []
        assert row.doc_id == doc_id
        assert sorted((r.start, r.start + r.length, r.period) for r in row.runs) == expected
        dropped = {k for start, end, period in expected for k in range(start + period, end)}
        assert row.text.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_table(docs):
    nothing = docs.limit(0)
    assert remove_repeated_passages(nothing).count() == 0
    assert collapse_runs(nothing).count() == 0
