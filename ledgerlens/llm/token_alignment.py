"""Alignment of two tokenizers over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece BPE with byte
fallback.  Both report the characters that each token covers.  Where a token
covers whole single-byte characters, these offsets are its place.  Tokens that
hold part of a character, or stand for single bytes, are placed by the bytes
that they decode to.  Where tokens of both end at the same byte, a group ends.

Both tokenizers always part a text before the spaces behind a word, and before
most punctuation behind a letter.  Texts are cut there, so a worker encodes each
different cut once, whatever the number of its copies; all further work is on
whole arrays.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens import session
from ledgerlens.llm.batches import chunks, column_of
from ledgerlens.llm.files import read_parquet_parts

ENCODED_AT_ONCE = 5_000
CHUNK_BYTES = 3_000_000
KEPT_CUTS = 600_000
"""Encoded cuts that a worker keeps; beyond that it keeps those of its last texts."""

SPACE_MARK = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Serialised fields that turn off the model's own leading space: the normaliser's, number 3, in message 3.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "link_a array<int>, link_b array<int>, times array<int>"
)
LISTS = ("link_a", "link_b", "times")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _expand(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[i], begins[i] + 1, ...``, ``counts[i]`` numbers each, in a row."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts - begins, counts)


@dataclass
class Tokens:
    """Tokens of many cuts in a row: ids, number per cut, and the byte of its cut at which each ends."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray

    def take(self, cuts: np.ndarray) -> Tokens:
        """The tokens of the cuts with these numbers."""
        counts = self.counts[cuts].astype(np.int64)
        at = _expand((np.cumsum(self.counts, dtype=np.int64) - self.counts)[cuts], counts)
        return Tokens(self.ids[at].astype(np.int64), counts, self.ends[at].astype(np.int64))

    def joined(self, other: Tokens) -> Tokens:
        """Both in a row, in half the bytes, to be kept."""
        names = ("ids", "counts", "ends")
        return Tokens(*(np.concatenate([getattr(self, n), getattr(other, n)], dtype=np.int32, casting="unsafe") for n in names))


class Aligner:
    """Aligns texts by two tokenizers, given as the JSON text of A and the model bytes of B."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model + NO_LEADING_SPACE)
        letters = _byte_letters()
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        spelled = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("a piece goes on behind a space, so texts cannot be cut before spaces")
        decoded = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._spelling = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary()), pa.array(decoded, pa.binary())
        self._sizes = [pc.binary_length(spelling).to_numpy().astype(np.int64) for spelling in self._spelling]
        # ASCII characters that both always part from a letter before them: no letters, and in no piece of B behind one.
        behind = re.compile(f"(?<={LETTER})[\\x00-\\x7F]")
        joined = {c for piece in pieces for c in behind.findall(piece)}
        self._parts = np.array([b < 0x80 and not chr(b).isalnum() and chr(b) not in joined for b in range(256)])
        self._forget()

    def _forget(self) -> None:
        nothing = np.zeros(0, np.int64)
        self._cuts, self._whole = pa.array([], pa.string()), np.zeros(0, bool)
        self._tokens = [Tokens(nothing, nothing, nothing) for _ in range(2)]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All texts, each behind a space, as cuts in a row, and the number of cuts of each text.

        Null and empty texts have no cuts.
        """
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        bounds = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
        raw = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        begins = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1:
            small = raw | 0x20
            letter = (small >= 0x61) & (small <= 0x7A)
            # Characters from U+00C0 to U+07FF are no white space, and up to U+00FF letters but for two signs.
            solid = (raw > 0x20) & (raw < 0x7F)
            behind_lead = (raw[1:] >= 0x80) & (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
            solid[1:] |= behind_lead
            letter[1:] |= behind_lead & (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
            begins[1:-1] = (raw[1:] == 0x20) & solid[:-1] | self._parts[raw[1:]] & letter[:-1]
        begins[bounds] = True
        starts = np.flatnonzero(begins).astype(np.int32)
        cuts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw))
        return cuts, np.diff(np.searchsorted(starts, bounds))

    def _encode(self, cuts: pa.Array) -> tuple[list[Tokens], np.ndarray]:
        """Tokens of both tokenizers, and whether both give back all bytes of the cut."""
        found = []
        plain = pc.string_is_ascii(cuts).to_numpy(zero_copy_only=False)
        for low in range(0, len(cuts), ENCODED_AT_ONCE):
            part = cuts[low : low + ENCODED_AT_ONCE].to_pylist()
            ours = [(e.ids, e.offsets) for e in self._a.encode_batch(part, add_special_tokens=False)]
            theirs = [(c["ids"], c["offsets"]) for c in self._b.encode(part, return_type="offset_mapping", num_threads=1)]
            found.append([self._flat(side) for side in (ours, theirs)])
        sides, whole = [], np.ones(len(cuts), bool)
        for side, (spelling, sizes) in enumerate(zip(self._spelling, self._sizes, strict=True)):
            ids, counts, stops = (np.concatenate([[], *(f[side][k] for f in found)]).astype(np.int64) for k in range(3))
            total = np.concatenate([[0], np.cumsum(sizes[ids])])
            decoded = total[1:] - np.repeat(total[np.cumsum(counts) - counts], counts)
            sides.append(Tokens(ids, counts, np.where(np.repeat(plain, counts), stops, decoded)))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, spelling.take(pa.array(ids))), b"")
            whole &= pc.equal(joined, cuts.cast(pa.binary())).to_numpy(zero_copy_only=False)
        # Cuts that are not given back have no tokens.
        for tokens in sides:
            kept = np.repeat(whole, tokens.counts)
            tokens.ids, tokens.ends, tokens.counts = tokens.ids[kept], tokens.ends[kept], np.where(whole, tokens.counts, 0)
        return sides, whole

    @staticmethod
    def _flat(coded: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.array([len(ids) for ids, _ in coded], np.int64)
        total = int(counts.sum())
        ids = np.fromiter(chain.from_iterable(ids for ids, _ in coded), np.int64, total)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(offsets for _, offsets in coded)), np.int64, 2 * total)
        return ids, counts, spans[1::2]

    def tokens_of(self, cuts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of different cuts by both tokenizers, encoding those not seen before, and which are given back whole."""
        new = cuts.filter(pc.is_null(pc.index_in(cuts, self._cuts)))
        if len(self._cuts) + len(new) > KEPT_CUTS:
            self._forget()
            new = cuts
        if len(new):
            sides, whole = self._encode(new)
            self._cuts = pa.concat_arrays([self._cuts, new])
            self._whole = np.concatenate([self._whole, whole])
            self._tokens = [old.joined(more) for old, more in zip(self._tokens, sides, strict=True)]
        place = pc.index_in(cuts, self._cuts).to_numpy().astype(np.int64)
        a, b = (tokens.take(place) for tokens in self._tokens)
        return a, b, self._whole[place]

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Columns of :data:`ALIGNED`, but for the key, for all texts."""
        cuts, per_text = self.cut(texts)
        coded = cuts.dictionary_encode()
        which, different = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        a, b, whole = self.tokens_of(different)
        lengths = pc.binary_length(different).to_numpy().astype(np.int64)
        # From here on, bytes are counted over all cuts in a row.
        for tokens in (a, b):
            tokens.ends = tokens.ends + np.repeat(np.cumsum(lengths) - lengths, tokens.counts)
        common = a.ends[np.isin(a.ends, b.ends, assume_unique=True)]
        group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        n_groups = _sums(common[group_a] == a.ends, a.counts)
        written = self._written(a, b, group_a, group_b)

        # Links of a token of A: the tokens of B from the one holding its first byte to the one holding its last.
        from_b = np.searchsorted(b.ends, a.ends - self._sizes[0][a.ids], side="right")
        n_links = np.searchsorted(b.ends, a.ends, side="left") - from_b + 1
        link_a, link_b = np.repeat(a.ids, n_links), b.ids[_expand(from_b, n_links)]
        links_of = _sums(n_links, a.counts)

        # From different cuts back to texts.  A text with a cut that is not whole has no tokens at all.
        good = _sums(~whole[which], per_text) == 0
        which = which[np.repeat(good, per_text)]
        per_text = np.where(good, per_text, 0)
        text_links = _sums(links_of[which], per_text)
        at = _expand((np.cumsum(links_of) - links_of)[which], links_of[which])
        bits_a, bits_b = (len(sizes).bit_length() for sizes in self._sizes)
        code = (np.repeat(np.arange(len(per_text)), text_links) << bits_a | link_a[at]) << bits_b | link_b[at]
        code, times = np.unique(code, return_counts=True)
        lists = pa.array(np.searchsorted(code, np.arange(len(per_text) + 1) << bits_a + bits_b).astype(np.int32))
        ends = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
        groups = pc.binary_join(pa.ListArray.from_arrays(ends, written.take(pa.array(which))), ";")

        def lists_of(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(lists, pa.array(values.astype(np.int32)))

        return {
            "n_a": pa.array(_sums(a.counts[which], per_text)),
            "n_b": pa.array(_sums(b.counts[which], per_text)),
            "n_groups": pa.array(_sums(n_groups[which], per_text)),
            "n_links": pa.array(text_links),
            "groups": groups,
            "link_a": lists_of(code >> bits_b & 2**bits_a - 1),
            "link_b": lists_of(code & 2**bits_b - 1),
            "times": lists_of(times),
        }

    @staticmethod
    def _written(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
        """The groups of each cut as text: ``a1,a2|b1;a3|b2``."""
        group = np.concatenate([group_a, group_b])
        side = np.repeat([0, 1], [len(group_a), len(group_b)])
        order = np.argsort(group * 2 + side, kind="stable")
        place = (group * 2 + side)[order]
        last = np.r_[place[1:] != place[:-1], True] if len(place) else np.zeros(0, bool)
        cut = np.concatenate([np.repeat(np.arange(len(t.counts)), t.counts) for t in (a, b)])[order]
        ends_cut = np.r_[cut[1:] != cut[:-1], True] if len(cut) else np.zeros(0, bool)
        behind = np.where(ends_cut, 3, np.where(last, 1 + place % 2, 0))
        numbers = pa.array(np.concatenate([a.ids, b.ids])[order]).cast(pa.string())
        signs = pa.array([",", "|", ";", ""]).take(pa.array(behind))
        offsets = np.concatenate([[0], np.cumsum(a.counts + b.counts)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.binary_join_element_wise(numbers, signs, "")), "")


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python worker."""
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the two tokenizers on every text; columns as in :data:`ALIGNED`.

    ``groups`` lists the token ids of each group, A's before B's
    (``a1,a2|b1;a3|b2,b3``).  ``link_a``, ``link_b`` and ``times`` list the
    different id pairs whose tokens share bytes, with their number.  Null and
    empty texts, and texts that either tokenizer does not give back byte by
    byte, have no tokens: zeros, an empty text and empty lists.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, most=CHUNK_BYTES):
            columns = aligner(definition, model).align(column_of(chunk, "text"))
            table = pa.table({"doc_id": column_of(chunk, "doc_id"), **columns})
            yield from table.to_batches(max_chunksize=2000)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked: ``link_a, link_b, docs, best``.

    ``best`` tells whether no other pair of the same A id is in more documents.
    """
    pairs = aligned.select(F.inline(F.arrays_zip("link_a", "link_b")))
    counts = pairs.groupBy("link_a", "link_b").agg(F.count(F.lit(1)).alias("docs"))
    # An A id has at most as many partners as B has pieces.
    most = F.max("docs").over(Window.partitionBy("link_a"))
    return counts.withColumn("best", F.col("docs") == most)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, links that are the best of their A id, and ``count_sum`` over all links, in place of the lists.

    ``aligned`` is read twice and should be stored.  The counts of all pairs lie in the shared storage and are read part by
    part, so a task never holds all of them.
    """
    folder = session.run_dir(aligned.sparkSession, "link-counts")
    count_links(aligned).write.parquet(folder)
    kept = [field for field in aligned.schema.fields if field.name not in LISTS]
    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "link_a"):
            link_a, link_b, times = (column_of(chunk, name) for name in LISTS)
            sizes = pc.list_value_length(times).to_numpy().astype(np.int64)
            code = link_a.flatten().to_numpy().astype(np.int64) << 32 | link_b.flatten().to_numpy()
            different, place = np.unique(code, return_inverse=True)
            docs, best = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
            for part in read_parquet_parts(folder) if len(different) else ():
                listed = column_of(part, "link_a").to_numpy().astype(np.int64) << 32 | column_of(part, "link_b").to_numpy()
                at = np.minimum(np.searchsorted(different, listed), len(different) - 1)
                hit = different[at] == listed
                docs[at[hit]] = column_of(part, "docs").to_numpy()[hit]
                best[at[hit]] = column_of(part, "best").to_numpy(zero_copy_only=False)[hit]
            each = times.flatten().to_numpy().astype(np.int64)
            columns = {field.name: column_of(chunk, field.name) for field in kept}
            rated = {"n_best": _sums(each * best[place], sizes), "count_sum": _sums(each * docs[place], sizes)}
            yield from pa.table(columns | rated).to_batches()

    return aligned.mapInArrow(rate, schema)
