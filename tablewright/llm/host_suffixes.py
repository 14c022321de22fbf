"""A suffix array over the pages of every host: what stands on several different pages.

The token streams of all pages are one long text, and a row for each token stands for the suffix that starts
there. Spark sorts the suffixes by host and following tokens, over as many tasks as they need. Suffixes that begin
alike are neighbours then, so one look along the array tells which passages several pages share. Longer ones
show as many passages in a row.

Of articles only whole blocks can be boilerplate, so their array is sparse: it has the suffixes at the starts of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import ScratchTables

#: Tokens by which suffixes are compared, and different pages of a host that a repeated passage must be on.
PASSAGE, REPEATED_ON = 8, 3
#: Different articles of a host that a notice must be in, and their least share of all. Articles may quote or repeat each other.
NOTICE_ON, NOTICE_SHARE = 15, 0.75
_KEY_BYTES = 8 + 4 * PASSAGE


@lru_cache(1 << 18)
def _code(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little") | 1


def page_tokens(blocks: list[str]) -> list[list[int]]:
    """Codes of the words of each block; its end is a token too, 0."""
    return [[*map(_code, text.split()), 0] for text in blocks]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per token that has a whole passage after it: the page, the place, and the host with the passage."""
    for batch in batches:
        for page, look, host, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            codes = np.fromiter(chain.from_iterable(page_tokens(blocks)), np.uint64)
            n = max(0, len(codes) - PASSAGE + 1)
            keys = np.empty((n, 2 + PASSAGE), ">u4")
            keys[:, 0], keys[:, 1] = _code(host) >> 32, _code(host) & 0xFFFFFFFF
            for k in range(PASSAGE):
                keys[:, 2 + k] = (codes[k:k + n] >> np.uint64(16)).astype(np.uint32)
            offsets = np.arange(0, n * _KEY_BYTES + 1, _KEY_BYTES, dtype=np.int32)
            key = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(keys.tobytes())])
            yield pa.record_batch({"page": np.full(n, page, np.int64), "look": np.full(n, look, np.int64), "place": np.arange(n, dtype=np.int32), "key": key})


def _block_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block as long as a passage: the page, the place, and the host with the first words and the whole block."""
    for batch in batches:
        rows = []
        for page, look, site, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for place, block in enumerate(text.split("\n\n")):
                words = block.split(" ", PASSAGE - 2)
                if len(words) == PASSAGE - 1:
                    first = b"".join((_code(word) >> 32).to_bytes(4) for word in words[:PASSAGE - 2])
                    rows.append((page, look, place, site.to_bytes(8, signed=True) + first + blake2b(block.encode(), digest_size=8).digest(), site))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["page", "look", "place", "key", "site"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose passage is on enough pages, ``least`` of them.

    Of a passage at the edge of a batch only a part may be here. Its suffixes keep their key, with the number of
    pages that are new here beside the first, so that its parts can be added up.
    """
    last = None
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        look, key = batch.column(1).to_numpy(), batch.column(3)
        start = np.frombuffer(key.buffers()[1], np.int32)[key.offset]
        keys = np.frombuffer(key.buffers()[2], np.uint8)[start:start + n * _KEY_BYTES].reshape(n, _KEY_BYTES)
        new_key, new_look = np.ones(n, bool), np.ones(n, bool)
        new_key[1:] = (keys[1:] != keys[:-1]).any(1)
        new_look[1:] = new_key[1:] | (look[1:] != look[:-1])
        new_look[0] = last != (keys[0].tobytes(), look[0])
        last = keys[-1].tobytes(), look[-1]
        begin, least = np.flatnonzero(new_key), batch.column(4).to_numpy()
        group = np.cumsum(new_key) - 1
        pages = np.add.reduceat(new_look, begin, dtype=np.int64)
        edge = (group == 0) | (group == group[-1])
        kept = np.flatnonzero(edge | (pages[group] >= least))
        added = np.where(new_key & edge, pages[group], 0)[kept]
        parts = pa.array([k.as_py() if e else None for k, e in zip(key.take(pa.array(kept)), edge[kept], strict=True)], pa.binary())
        yield pa.record_batch([batch.column(0).take(pa.array(kept)), batch.column(2).take(pa.array(kept)), parts, pa.array(added), pa.array(least[kept])],
                              ["page", "place", "key", "pages", "least"])


def _shared_places(suffixes: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``page`` and ``places``: where the suffixes start whose passage is on ``least`` pages."""
    # Ranges may end between two pages of a passage, so one that is everywhere spans several tasks.
    array = suffixes.repartitionByRange("key", "look").sortWithinPartitions("key", "look")
    found = scratch.write(array.mapInArrow(_neighbours, "page long, place int, key binary, pages long, least long"), "suffix-neighbours")
    parts = found.where("key IS NOT NULL")
    whole = parts.groupBy("key").agg(F.sum("pages").alias("pages"), F.max("least").alias("least")).where("pages >= least").select("key")
    places = found.where("key IS NULL").select("page", "place").unionAll(parts.join(whole, "key", "left_semi").select("page", "place"))
    return places.groupBy("page").agg(F.collect_list("place").alias("places"))


def repeated_places(pages: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``page`` and ``places``: the tokens from which a passage starts that REPEATED_ON pages of the host have.

    ``pages`` has ``page``, ``host`` and ``blocks``. Copies of one page under several addresses count as one page.
    """
    looks = pages.select("page", F.xxhash64("blocks").alias("look"), "host", "blocks")
    suffixes = looks.mapInArrow(_suffixes, "page long, look long, place int, key binary")
    return _shared_places(suffixes.withColumn("least", F.lit(REPEATED_ON).cast("long")), scratch)


def notice_places(articles: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``page`` and ``places``: the blocks, counted from 0, that nearly all articles of the host have word for word.

    ``articles`` has ``page``, ``host`` and ``text``, blocks joined by an empty line. Copies of an article count as one.
    Blocks shorter than a passage, such as the headings that all recipes of a site have, are never notices.
    """
    looks = articles.select("page", F.xxhash64("text").alias("look"), F.xxhash64("host").alias("site"), "text")
    least = F.greatest(F.lit(NOTICE_ON), F.ceil(F.count_distinct("look") * NOTICE_SHARE)).cast("long")
    sites = scratch.write(looks.groupBy("site").agg(least.alias("least")), "site-sizes")
    starts = looks.mapInArrow(_block_starts, "page long, look long, place int, key binary, site long")
    return scratch.write(_shared_places(starts.join(sites, "site").drop("site"), scratch), "notices")
