"""Word hashes against a hash taken word by word. All texts are made up."""

import numpy as np
import pyarrow as pa

from tablewright.llm import words
from tablewright.llm.shingles import mix

TEXTS = [None, "", " \n\t ", "one", "One two\tthree", " x\x0by ", "é café 日本語 🙂", "la " * 40, "\0 \0\0", "w" * 300, "last", "word"]


def polynomial(word: bytes) -> int:
    return sum((byte + 1) * pow(0x9E3779B97F4A7C15, k, 1 << 64) for k, byte in enumerate(word, 1)) % (1 << 64)


def test_word_hashes_are_those_of_single_words_in_pieces_of_any_size(monkeypatch):
    expected = mix(np.array([polynomial(word) for text in TEXTS if text for word in text.encode().split()], np.uint64))
    for size in (1, 50, 1 << 20):
        monkeypatch.setattr(words, "PIECE_BYTES", size)
        found = [words.word_hashes(piece) for piece in words.pieces(pa.array(TEXTS))]
        assert np.array_equal(np.concatenate(found), expected)


def test_powers_are_computed_once_for_all_pieces(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    words._powers.cache_clear()
    pieces = list(words.pieces(pa.array(["some words of a text"] * 50)))
    for piece in pieces:
        words.word_hashes(piece)
    assert len(pieces) > 10 and words._powers.cache_info().misses == 1


def test_lower_changes_only_ascii_letters():
    text = "".join(map(chr, range(256))).encode()
    assert words.lower(np.frombuffer(text, np.uint8)).tobytes().decode() == "".join(chr(c).lower() if c < 128 else chr(c) for c in range(256))
    assert len(words.lower(np.empty(0, np.uint8))) == 0
