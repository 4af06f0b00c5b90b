"""Passages that training documents share with benchmark items.

An item is matched by its windows of ten words in a row, or as a whole if it
has fewer.  Documents are indexed shard by shard: each task builds an FM-index
(:mod:`ledgerlens.llm.fm_index`) over a bounded part of them and looks up the
windows of all items in it.  The items lie in the shared storage and are read
in blocks, so their number is not limited by a worker's memory and nothing is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.batches import chunks, column_of
from ledgerlens.llm.files import read_parquet_parts
from ledgerlens.llm.fm_index import FmIndex

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

FOUND = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<long>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in a row and the number of words of each text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.
    """
    spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), NOT_IN_WORDS, " ")
    listed = pc.ascii_split_whitespace(spaced)
    words = listed.flatten()
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = listed.offsets.to_numpy()
    return words.filter(real), np.diff(before[offsets - offsets[0]])


def _item_windows(folder: str, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of all items in blocks: the item of each, and its word ids (-1: a word of no document)."""
    for part in read_parquet_parts(folder):
        words, sizes = split_words(column_of(part, "text"))
        ids = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy().astype(np.int64)
        items, begins = column_of(part, "item_id").to_numpy(), np.cumsum(sizes) - sizes
        for width in range(1, WINDOW_WORDS + 1):
            chosen = np.flatnonzero(sizes >= width if width == WINDOW_WORDS else sizes == width)
            counts = sizes[chosen] - width + 1
            ends = np.cumsum(counts)
            for low in range(0, int(ends[-1]) if len(ends) else 0, BLOCK_WINDOWS):
                number = np.arange(low, min(low + BLOCK_WINDOWS, int(ends[-1])))
                of = np.searchsorted(ends, number, side="right")
                start = begins[chosen[of]] + number - (ends - counts)[of]
                yield items[chosen[of]], ids[start[:, None] + np.arange(width)]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low`` to ``high`` in a row, and the range of each."""
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    return np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - low, counts), which


def _search_shard(texts: pa.Array, folder: str) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Word counts, merged spans of hit words and items found, for each text of a shard."""
    words, sizes = split_words(texts)
    coded = words.dictionary_encode()
    index = FmIndex(coded.indices.to_numpy().astype(np.int64), sizes, len(coded.dictionary), WINDOW_WORDS)
    ends = np.cumsum(sizes)
    edges = np.zeros(len(words) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for items, phrases in _item_windows(folder, coded.dictionary) if len(words) else ():
        low, high = index.search(phrases)
        # Equal windows have equal ranges: each is located once.
        hit = np.flatnonzero(low < high)
        _, first, same = np.unique(low[hit], return_index=True, return_inverse=True)
        rows, which = _ranges(low[hit][first], high[hit][first])
        places = index.locate(rows)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + phrases.shape[1], -1)
        found = np.unique(np.stack([which, np.searchsorted(ends, places, side="right")], axis=1), axis=0)
        windows = np.argsort(same, kind="stable")
        from_window = np.searchsorted(same[windows], found[:, 0], side="left")
        to_window = np.searchsorted(same[windows], found[:, 0], side="right")
        at, of = _ranges(from_window, to_window)
        pairs.append(np.unique(np.stack([found[of, 1], items[hit][windows[at]]], axis=1), axis=0))
    covered = np.cumsum(edges[:-1]) > 0
    # A span ends with its document, even if the next one begins with a hit word.
    filled = sizes > 0
    first, last = np.zeros(len(words), bool), np.zeros(len(words), bool)
    first[(ends - sizes)[filled]], last[ends[filled] - 1] = True, True
    starts = np.flatnonzero(covered & (first | ~np.r_[False, covered][:-1]))
    stops = np.flatnonzero(covered & (last | ~np.r_[covered, False][1:])) + 1
    document = np.searchsorted(ends, starts, side="right")
    begin = (ends - sizes)[document]
    spans = pa.StructArray.from_arrays(
        [pa.array((starts - begin).astype(np.int32)), pa.array((stops - begin).astype(np.int32))], names=["start", "end"]
    )
    pair = np.unique(np.concatenate(pairs), axis=0)
    every = np.arange(len(sizes) + 1)
    span_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(document, every).astype(np.int32)), spans)
    item_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(pair[:, 0], every).astype(np.int32)), pa.array(pair[:, 1]))
    return sizes, span_lists, item_lists


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items: ``doc_id, n_words, spans, items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  ``spans`` are the runs of words to remove, by word number (end
    exclusive), and ``items`` the ids of the items they come from.  Null texts
    and texts without words hold nothing and match nothing.  Items of equal
    text are all reported.
    """
    folder = session.run_dir(docs.sparkSession, "benchmark-items")
    items.where("item_id is not null and text is not null").select("item_id", "text").write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chunks(batches):
            sizes, spans, found = _search_shard(column_of(shard, "text"), folder)
            columns = [column_of(shard, "doc_id"), pa.array(sizes.astype(np.int64)), spans, found]
            table = pa.Table.from_arrays(columns, names=["doc_id", "n_words", "spans", "items"])
            yield from table.to_batches(max_chunksize=20_000)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)
