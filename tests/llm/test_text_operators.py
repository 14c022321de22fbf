"""Operators on texts against brute force, the tokenizers library, or exact expectations. All texts are made up."""

import os
import random
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies, encode, mix_sources
from tablewright.llm.boosted_trees import fit
from tablewright.llm.bpe import TextCodec, encode_texts, word_tokenizer
from tablewright.llm.host_suffixes import PASSAGE, REPEATED_ON, page_tokens, repeated_places
from tablewright.llm.licence_rules import CREATIVE_COMMONS, CREATIVE_COMMONS_PHRASES, CREATIVE_COMMONS_VERSIONS, gnu_notices, licence_names
from tablewright.llm.licence_scan import LicenceScanner, scan_licences
from tablewright.llm.mixing import mix_documents, mix_plan, split_quotas
from tablewright.llm.ngram_join import near_duplicate_classes
from tablewright.llm.page_text import main_text, page_blocks
from tablewright.llm.quality import fit_quality, score_quality
from tablewright.llm.token_files import pack, read_records, read_token_files, unpack, write_record, write_token_files
from tablewright.llm.toxicity import Deobfuscator, count_characters, fit_toxicity, score_toxicity
from tablewright.session import scratch_path
from tablewright.sources.tables import ScratchTables

ODD_TEXTS = [None, "", "  \n ", "one", "One  two\tthree", "a\x0bb", "é café ΣΑΣ", "<|endoftext|> x", "x \n y", "日本語 🙂", "tail ", "a" * 5000]


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, exact copies and a large group of near copies."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=rng.randint(3, 90)) for _ in range(40)]
    out = [*base, *base[:8]]
    for source, copies in [(w, 2) for w in base[:20]] + [(rng.choices(words, k=80), 60)]:
        for _ in range(copies):
            copy = list(source)
            for _ in range(rng.randint(1, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(copy)
    return [" ".join(w) for w in out] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("b", "a", None)[k % 3] if k % 2 else "a", k, "x") for k, t in enumerate(texts)]
    path = scratch_path(spark, "texts")
    # Extra columns carry names that operators use inside.
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shared string").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_near_duplicate_classes_equal_brute_force(docs, texts, smallest_ids, width, percent):
    sets = []
    for text in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    wanted = smallest_ids(range(len(sets)), links)
    found = near_duplicate_classes(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), wanted[k]) for k, s in enumerate(sets)}


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicate_classes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    codec, library, rng = TextCodec(path), Tokenizer.from_file(path), random.Random(1)
    runs = ["".join(rng.choices("thisnoa", k=n)) for n in (60, 900, 4000)]
    odd = [t or "" for t in ODD_TEXTS]
    long = ["".join(rng.choices([*odd[:-1], *" \n,'", "Word", "it's ", "  ", "e", "\u0301", "<|endoftext|>"], k=60_000)), "the cat " * 40_000, "日本語、" * 30_000]
    texts = odd + runs + long
    ids, n = codec.encode(texts)
    ends = np.cumsum(n)
    for text, end, size in zip(texts, ends, n, strict=True):
        own = ids[end - size:end]
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids
        in_parts = "".join(codec.decode([own[:3], own[3:4], own[4:]]))
        assert in_parts == library.decode(own.tolist(), skip_special_tokens=False)


def test_encoded_table_has_a_row_for_every_text(docs, texts):
    rows = encode_texts(docs, word_tokenizer()).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.ids == [] and r.decoded == "" for r in rows if not (texts[r.doc_id] or "").strip())


def test_packing_round_trip():
    for bits in (1, 9, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 77).astype(np.uint32)
        assert unpack(pack(ids, bits), 77, bits).tolist() == ids.tolist()
    record = write_record(np.array([4, 9]), np.array([2, 0]), np.array([5, 6]), 11)
    assert [(d, i.tolist()) for d, i in read_records(record + b"\n" + record + b"\n")] == [(4, [5, 6]), (9, [])] * 2


def test_token_files_give_back_all_ids(spark, docs, texts):
    tokenizer, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer, end_id=2)
    library = Tokenizer.from_file(tokenizer)
    for row in read_token_files(spark, path).collect():
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(ids))


def test_mix_meets_every_target_to_the_word(docs, texts):
    rows = mix_plan(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        source = sources[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * sizes[s] for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mix_plan(docs).collect()))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert mix_plan(docs.limit(0)).collect() == []


def test_splitting_tree_keeps_quotas_and_halves_evenly(spark):
    quotas = spark.createDataFrame([(0, 100), (1, 27), (2, 0)], "source int, blocks long")
    rows = split_quotas(quotas, 3, seed=5).collect()
    by_source, by_shard = Counter(), Counter()
    for r in rows:
        by_source[r.source] += r.blocks
        by_shard[r.shard] += r.blocks
    assert by_source == {0: 100, 1: 27} and set(by_shard.values()) <= {15, 16}


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_and_toxicity_on_held_out_texts(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    learn, held = F.col("doc_id") % 4 != 0, labels.where("doc_id % 4 = 0")
    scored = score_toxicity(score_quality(docs, fit_quality(docs, labels, learn)), fit_toxicity(docs, labels, learn))
    rows = scored.join(held, "doc_id").collect()
    assert scored.count() == docs.count()
    assert sum((r.quality_score >= 0.5) == r.quality for r in rows) / len(rows) > 0.9
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) / len(rows) > 0.85


def test_scores_of_null_and_empty_texts(spark, docs, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").limit(0)
    rows = score_toxicity(score_quality(docs, fit_quality(docs, labels, F.lit(True))), fit_toxicity(docs, labels, F.lit(True))).collect()
    assert len(rows) == docs.count() and all(0 <= r.toxicity <= 1 and r.quality_score == 0.5 for r in rows)


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("that rotten clown is a silly person and a loser said the person",)] * 5, "text string")
    plain = Deobfuscator(count_characters(corpus))
    assert plain.plain_text("A r0tt3n cl0wn! s.i.l.l.y p3r5on, looooser the 1999 c l o w n") == "a rotten clown silly person loser the 1999 clown"


def test_words_are_found_in_spaced_and_joined_letters(spark):
    # Made-up insults in disguise.
    corpus = spark.createDataFrame([("you are a silly idiot and you are an ugly clown said the idiot to a person",)] * 50, "text string")
    plain = Deobfuscator(count_characters(corpus))
    assert plain.plain_text("y o u a r e a i d i o t") == "you are a idiot"
    assert plain.plain_text("y o u 1 d 1 0 t and y o u u g l y") == "you idiot and you ugly"
    assert plain.plain_text("1d!0t 1d!0+ !d10t! s-i-l-l-y") == "idiot idiot idiot silly"
    assert plain.plain_text("you-are-a-silly-1d10t-said-the-ugly-clown-to-a-person") == "you are a silly idiot said the ugly clown to a person"
    assert len(plain.plain_text("i d i o t " * 5000).split()) == 5000


def test_licences_by_sentence(spark):
    text = 'Intro.\nReleased under the MIT License.\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in\n# compliance with the License.\nLicensed under CC BY-SA 3.0.'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no rights at all")], "doc_id long, text string")
    found = {r.doc_id: [(f.licence, text[f.start:f.end]) for f in r.found] for r in scan_licences(rows).collect()}
    assert [x for x, _ in found[1]] == ["MIT", "Apache-2.0", "CC-BY-SA-3.0"] and found[1][0][1] == "Released under the MIT License."
    assert found[2] == found[3] == []


GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0."""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""


@pytest.mark.parametrize(("licence", "notice"), [("GPL-2.0", GPL_2), ("GPL-3.0", GPL_3), ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3),
                                                 ("MIT", MIT), ("ISC", ISC), ("Apache-2.0", APACHE),
                                                 ("MPL-2.0", MPL_2), ("Zlib", ZLIB)])
def test_published_notices_are_recognised_whole(licence, notice):
    commented = "\n".join(f"# {line}".rstrip() for line in f"Copyright 2020 A. Writer\n\n{notice}\n\nimport os".split("\n"))
    for text in (notice, f"Some words.\n\n{notice} More words.", commented, notice.replace("1. ", "1) ").replace("2. ", "(b) ")):
        found = LicenceScanner().scan(text)
        assert [x for x, _, _ in found] == [licence]
        assert text[found[0][1]:found[0][2]].split()[-1] == notice.split()[-1]


@pytest.mark.parametrize(("text", "licences"), [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Distributed under the GNU Lesser General Public License, version 2.1 or later.", ["LGPL-2.1"]),
    ("Released under the LGPLv3.", ["LGPL-3.0"]),
    ("The tool is available under the terms of the GNU GPL v3.0 (GPLv3).", ["GPL-3.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("# A. Writer\n# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nimport os", ["GPL-2.0"]),
    ("/* SPDX-License-Identifier: (BSD-3-Clause OR Apache-2.0) */", ["BSD-3-Clause", "Apache-2.0"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Licensed under MIT rules of conduct.", []),
    ("The data were released under pressure. MIT is a university.", []),
    ("He was licensed under the Apache chief.", []),
])
def test_mentions_name_their_licences(text, licences):
    found = LicenceScanner().scan(text)
    assert [x for x, _, _ in found] == licences
    assert all(0 <= a < b <= len(text) for _, a, b in found)


def test_every_licence_is_found_by_each_of_its_names():
    scanner = LicenceScanner()
    for name, licence in licence_names().items():
        for text in (f"Released under the {name}.", f"This work is licensed under {name} License"):
            assert scanner.scan(text) == [(licence, 0, len(text))]
    for notice, licence in gnu_notices().items():
        assert scanner.scan(notice) == [(licence, 0, len(notice))]


def test_every_creative_commons_phrase_is_recognised_alone():
    scanner = LicenceScanner()
    for licence, version, phrase in product(CREATIVE_COMMONS, CREATIVE_COMMONS_VERSIONS, CREATIVE_COMMONS_PHRASES):
        text = phrase.format(f"{licence} {version}")
        assert scanner.scan(text) == [(f"CC-{licence}-{version}", 0, len(text))]


def test_page_blocks_leave_furniture_out():
    html = """<header>Top</header><nav>Menu</nav><article><header><h1>Title</h1></header><p>One &amp; <b>two</b><br>three
        <div class="share">Share</div><script>x = "<p>no</p>"</script><p>Four<form>Mail</form></article><footer>End"""
    assert page_blocks(html) == (["Title", "One & two three", "Four"], True)
    assert page_blocks(None) == page_blocks("") == ([], False)


def test_names_that_only_mention_furniture_are_kept():
    html = """<div class="content has-sidebar"><article><h2 id="search">Search</h2><section id="related-work"><p>Others</section>
        <div class="no-sidebar">Wide</div><div class="site-footer">F</div><ul class="share-buttons x"><li>S</ul><div class='ad-slot-2'>A</div></article></div>"""
    assert page_blocks(html) == (["Search", "Others", "Wide"], True)


@pytest.mark.parametrize(("html", "blocks", "sure"), [
    ("<article><p class='ad'>Buy<p>Text</article><p>After", ["Text"], True),
    ("<p class='ad'>Buy<p>Text<div>More</div>", ["Text", "More"], False),
    ("<ul><li class='ad'>Buy<ul><li>x</ul><li>Text</ul>", ["Text"], False),
    ("<div><div class='ad'><b>Buy</div>Text</div>", ["Text"], False),
    ("<section><div class='ad'>Buy</section><p>Text", ["Text"], False),
    ("<article>One<p><span class='ad'>Buy <span>now</span> or</span> two<button>Go</article>", ["One", "two"], True),
    ("<form><nav>Menu</nav><p>Name<article>Text</article></form>", ["Text"], True),
    ("<main><h1>Title</h1><form><article>Text</article></form></main>", ["Text"], True),
    ("<form><nav>Menu</nav><p>Text of a whole page</form>", ["Text of a whole page"], False),
    ("<p>A page with some text</p><form>Search</form>", ["A page with some text"], False),
    ("<div class='widget'><p>Top</p><article>Text of the page</article></div>Foot", ["Text of the page"], True),
    ("<article>Text</article><aside><article>A longer text on another page</article></aside>", ["Text"], True),
])
def test_skipping_ends_with_the_furniture(html, blocks, sure):
    assert page_blocks(html) == (blocks, sure)


@pytest.mark.parametrize(("html", "text"), [
    ("<p>See <a title='The hidden fortress'>this film</a></p>", "See this film"),
    ("<div class='md:flex hidden lg:block'>Wide</div><div class='hidden'>Not</div><p hidden>Never</p><p style='display: none'>Nor</p>", "Wide"),
    ("<pre>x = 1 <span class='token comment'># add one</span></pre><div class='comment'>Nice page!</div>", "x = 1 # add one"),
    ("<p>One <b<i>two</i></p>three <div", "One two three"),
])
def test_text_that_only_looks_like_furniture_stays(html, text):
    for page in (html, f"<article>{html}</article>"):
        assert " ".join(page_blocks(page)[0]) == text


@pytest.mark.parametrize("tag", ["<a ", "<div>", "<div></x>", "<! ", "<a '", "<a \"x", "<p><b>", "<ul><li>", "<article>", "</div>", "<form>", "<!--"])
def test_broken_pages_take_linear_time(tag):
    start = time.process_time()
    page_blocks(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 20


def test_suffix_array_finds_what_comparing_all_passages_finds(spark):
    rng = random.Random(8)
    shared = [" ".join(rng.choices("abcdefghij", k=rng.randint(6, 30))) for _ in range(6)]
    pages = [("hk"[k % 2], [" ".join(rng.choices("abcdefghij", k=5)), *rng.choices(shared, k=3)]) for k in range(60)]
    pages += [("h", ["only copies of one page have this passage of more than eight words"])] * 9 + [("h", []), ("h", ["short"])]
    tokens = [[t for block in page_tokens(blocks) for t in block] for _, blocks in pages]
    passages = [[(host, *codes[k:k + PASSAGE]) for k in range(len(codes) - PASSAGE + 1)] for (host, _), codes in zip(pages, tokens, strict=True)]
    on = {}
    for codes, here in zip(tokens, passages, strict=True):
        for passage in here:
            on.setdefault(passage, set()).add(tuple(codes))
    expected = {k: places for k, here in enumerate(passages) if (places := [at for at, p in enumerate(here) if len(on[p]) >= REPEATED_ON])}
    frame = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page long, host string, blocks array<string>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # passages reach over many batches
    found = {r.page: sorted(r.places) for r in repeated_places(frame, ScratchTables(spark)).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected


def test_copies_of_a_page_count_once(spark):
    text = "A page of its own that can be read under three addresses of one host"
    path = scratch_path(spark, "copied-pages")
    spark.createDataFrame([(k, f"http://h/{k}", f"<p>{text}</p>") for k in range(3)], "page_id long, url string, html string").write.parquet(path)
    assert [r.text for r in main_text(spark.read.parquet(path)).collect()] == [text] * 3


def test_pages_without_article_lose_what_their_site_repeats(spark):
    rng = random.Random(2)
    own = [" ".join(f"u{rng.randrange(10**6)}" for _ in range(12)) for _ in range(6)]
    html = [f"<div>Welcome to the site of our small town choir today</div><p>{t}</p><div>Home</div><div>Songs</div><div>Contact us by letter only please</div>" for t in own]
    rows = [(k, f"http://h.example/{k}", h) for k, h in enumerate(html)] + [(9, None, None), (9, "", "<p>twice")]
    path = scratch_path(spark, "pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(path)
    found = main_text(spark.read.parquet(path)).collect()
    assert sorted(r.text for r in found) == sorted([*own, "", "twice"])


def test_articles_lose_only_notices_that_nearly_all_of_their_site_have(spark):
    notice, line = "Our readers pay for this paper so please join them today", "The mayor said that the bridge will open again in spring"
    # All articles of h have the notice, half of them a line; i has the notice in too few articles to tell. Headings stay.
    own = {k: [f"Story {k}", "What happened", *[line] * (k % 2)] for k in range(40)}
    rows = [(k, f"http://{'h' if k < 30 else 'i'}.example/{k}", f"<article><p>{'<p>'.join([*b, notice])}</article>") for k, b in own.items()]
    rows += [(40, "http://h.example/40", None), (41, "http://h.example/41", "<article><p>Short</article>")]
    path = scratch_path(spark, "articles")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(path)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # the notice reaches over many batches
    found = {r.page_id: r.text for r in main_text(spark.read.parquet(path)).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: "\n\n".join([*b, *[notice] * (k >= 30)]) for k, b in own.items()} | {40: "", 41: "Short"}


def test_repeats_are_counted_over_all_pages_of_a_host(spark):
    notice = "Tickets for the summer concert are sold at the old mill"
    own = [" ".join(f"u{k}x{n}" for n in range(9)) for k in range(3000)]
    # Three pages of one large host have the notice; two pages of another host have it too, which is not enough there.
    rows = [(k, f"http://h.example/{k}", f"<p>{t}</p>" + f"<p>{notice}</p>" * (k % 1000 == 0)) for k, t in enumerate(own)]
    rows += [(k, f"http://i.example/{k}", f"<p>{notice}</p>") for k in (3000, 3001)]
    path = scratch_path(spark, "host-pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(path)
    assert {r.page_id: r.text for r in main_text(spark.read.parquet(path)).collect()} == dict(enumerate([*own, notice, notice]))


def test_documents_with_null_or_repeated_ids_are_kept_once(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(None, a, "s"), (None, b, "s"), (5, c, "s"), (5, c, "s"), (6, c, "s"), (None, None, "s"), (None, None, "s")]
    path, kept_path = scratch_path(spark, "keyed"), scratch_path(spark, "kept")
    spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    drop_near_copies(spark, spark.read.parquet(path), "").write.parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[1], rows[2], *rows[5:]]))
    mixed = Counter(map(tuple, mix_sources(spark, kept, "").collect()))
    assert sum(n for row, n in mixed.items() if row[1]) in (4, 5) and set(mixed) == {rows[0], rows[1], rows[2], rows[5]} and mixed[rows[5]] == 2


def test_encoded_mix_has_the_decoded_text(spark, docs):
    library = Tokenizer.from_file(word_tokenizer())
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in encode(spark, docs, "").collect())


def test_codec_that_remembers_few_words():
    """A codec starts its memory of words afresh beyond its limit, and encodes as one that remembers all."""
    texts = [" ".join(f"{a}{b}" for b in ("ing", "ed", "er", "est")) for a in ("walk", "talk", "jump", "cook", "paint", "read")]
    few, all_ = TextCodec(word_tokenizer(), 10), TextCodec(word_tokenizer())
    for text in texts:
        assert few.encode([text])[0].tolist() == all_.encode([text])[0].tolist()
        assert len(few._words) <= 10 + 4
    assert len(all_._words) == 24
