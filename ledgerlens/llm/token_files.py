"""Token files compressed by a Re-Pair grammar, readable at any position.

Texts are tokenized, put in key order and cut into files of a bounded number
of tokens.  In each file, pairs of neighbouring symbols that occur often are
replaced by new symbols, again and again.  A file holds the rules, how many
tokens each new symbol stands for, the remaining sequence and the documents'
keys and ends, so a run of tokens is decoded from the symbols that cover it.

Layout, little-endian: the magic bytes, nine 64-bit counts (first free symbol,
rules, symbols, documents, tokens, bits of a symbol above 16, three spare), then
rules (two uint32 each), expansion lengths (uint32), document keys (int64),
document ends (int64) and the sequence: the low 16 bits of all symbols, then a
packed array for each bit above.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlens import session
from ledgerlens.llm import files
from ledgerlens.llm.numbering import with_start
from ledgerlens.llm.storage import one_per_task, stored

FILE_TOKENS = 2_000_000
LEAST_COUNT = 16
"""Occurrences a pair needs; a rule costs about as much as three symbols."""

CACHED_WORDS = 500_000
_SLOT_BITS, _SPREAD = 18, np.uint64(0x9E3779B97F4A7C15)
_MAGIC = b"GRAMTOK2"
_COUNTS = struct.Struct("<9q")
_MARKS = r"([a-z])([,.;:!?])"
"""Where letters meet punctuation, texts are parted, so that fewer different words are left."""
_LETTERS = re.compile(r"([^\W\d_]+)")
_LATIN_END = 0x250


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Encodes texts word by word, remembering the words it has seen.

    Fits byte-level tokenizers that ignore case, drop white space and part
    runs of letters from all other characters, so that a text's ids are those
    of its runs in a row.  Runs of Latin letters go straight to the merges;
    anything else takes the tokenizer's whole way.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._before: dict[str, bytes] = {}
        self._merges = self._tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = filter(str.isalpha, map(chr, range(_LATIN_END)))
        self._bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        coded = self._before.get(word)
        if coded is None:
            coded = self._coded(word)
        self[word] = coded
        return coded

    def _coded(self, word: str) -> bytes:
        # Latin letters have a lower case of one letter each, but for the dotted I; contractions cross runs.
        if not (word.isascii() or max(word) < chr(_LATIN_END) and "\u0130" not in word) or "'" in word:
            return self._encoded(word)
        if not word.isalpha():
            runs = [run for run in _LETTERS.split(word) if run]
            return b"".join(map(self.__getitem__, runs)) if len(runs) > 1 else self._encoded(word)
        if (lower := word.lower()) != word:
            return self[lower]
        return _packed([token.id for token in self._merges.tokenize(word.translate(self._bytes))])

    def _encoded(self, word: str) -> bytes:
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as packed 32-bit integers; null texts have none."""
        if len(self) > CACHED_WORDS:
            # The words of the latest texts stay at hand.
            self._before = dict(self)
            self.clear()
        apart = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), _MARKS, r"\1 \2")
        listed = pc.ascii_split_whitespace(apart)
        words = listed.flatten().dictionary_encode()
        packed = pa.array(map(self.__getitem__, words.dictionary.to_pylist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(listed.offsets, packed.take(words.indices)), b"")


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per definition and Python worker."""
    return WordTokenizer(definition)


def _earlier_of_overlaps(at: np.ndarray) -> np.ndarray:
    """Which of the matching pair positions stay when overlaps go to the earlier pair."""
    begins = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    return (np.arange(len(at)) - np.repeat(begins, np.diff(np.r_[begins, len(at)]))) % 2 == 0


def _find(listed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted list, -1 if it is not there."""

    def slot(items: np.ndarray) -> np.ndarray:
        return (items.astype(np.uint64) * _SPREAD >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    table = np.zeros(2**_SLOT_BITS, np.int32)
    table[slot(listed)] = np.arange(len(listed))
    found = table[slot(values)].astype(np.int64)
    # A slot knows one of its items; the few values that meet another are searched for.
    other = np.flatnonzero(listed[found] != values)
    place = np.minimum(np.searchsorted(listed, values[other]), len(listed) - 1)
    found[other] = np.where(listed[place] == values[other], place, -1)
    return found


def compress(tokens: np.ndarray, first_free: int, least: int = LEAST_COUNT):
    """Re-Pair over whole arrays: each round replaces all frequent pairs at once, until none is left.

    Returns the rules (an array of symbol pairs), their expansion lengths and
    the remaining sequence.  Rule ``i`` defines symbol ``first_free + i`` from
    earlier symbols.
    """
    sequence = tokens.astype(np.int32)
    lengths = np.ones(first_free, np.int64)
    rules = [np.empty((0, 2), np.int64)]
    counted = np.arange(len(sequence) - 1)
    while len(counted) >= least:
        left, right = sequence[counted], sequence[counted + 1]
        # Pairs of symbols below 65536 fit into half the bytes, which sorts much faster.
        kind, bits = (np.uint32, 16) if len(lengths) <= 65536 else (np.uint64, 32)
        pairs = left.astype(kind) << kind(bits) | right.astype(kind)
        ordered = np.sort(pairs)
        # A pair is frequent if the same one stands so many places further on.
        often = ordered[least - 1 :] == ordered[: len(ordered) - least + 1]
        chosen = ordered[: len(often)][often]
        chosen = chosen[np.r_[True, chosen[1:] != chosen[:-1]]] if len(chosen) else chosen
        if not len(chosen):
            break
        begin, end = (chosen >> kind(bits)).astype(np.int64), (chosen & kind(2**bits - 1)).astype(np.int64)
        can_begin, can_end = np.zeros(len(lengths), bool), np.zeros(len(lengths), bool)
        can_begin[begin], can_end[end] = True, True
        maybe = np.flatnonzero(can_begin[left] & can_end[right])
        which = _find(chosen, pairs[maybe])
        hit = which >= 0
        at, which = counted[maybe[hit]], which[hit]
        stay = _earlier_of_overlaps(at)
        at = at[stay]
        sequence[at] = which[stay] + len(lengths)
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        rules.append(np.stack([begin, end], axis=1))
        lengths = np.concatenate([lengths, lengths[begin] + lengths[end]])
        # A replacement only makes pairs with its own symbol; all others have been counted.
        new = at - np.arange(len(at))
        beside = np.zeros(len(sequence) + 1, bool)
        beside[new], beside[new - 1] = True, True
        counted = np.flatnonzero(beside[: max(0, len(sequence) - 1)])
    return np.concatenate(rules), lengths[first_free:], sequence


def _high_bits(sequence: np.ndarray) -> list[np.ndarray]:
    """The bits of all symbols above the lowest 16, one packed array per bit in use."""
    used = int(sequence.max(initial=0)).bit_length()
    return [np.packbits((sequence >> bit & 1).astype(bool), bitorder="little") for bit in range(16, used)]


def pack(keys: list[int], ends: list[int], tokens: np.ndarray, first_free: int) -> bytes:
    """One file from documents' keys, their ends in ``tokens`` and the tokens."""
    rules, lengths, sequence = compress(tokens, first_free)
    high = _high_bits(sequence)
    counts = _COUNTS.pack(first_free, len(rules), len(sequence), len(keys), len(tokens), len(high), 0, 0, 0)
    arrays = (
        rules.astype("<u4"),
        lengths.astype("<u4"),
        np.array(keys, "<i8"),
        np.array(ends, "<i8"),
        (sequence & 0xFFFF).astype("<u2"),
        *high,
    )
    return b"".join([_MAGIC, counts, *(a.tobytes() for a in arrays)])


class TokenFile:
    """One opened file."""

    def __init__(self, data: bytes):
        if data[:8] != _MAGIC:
            raise ValueError("not a token file")
        first, rules, symbols, documents, self.tokens, high, *_ = _COUNTS.unpack_from(data, 8)
        at = 8 + _COUNTS.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            array = np.frombuffer(data, kind, count, at)
            at += array.nbytes
            return array

        self._first = first
        self._rules = take("<u4", 2 * rules).reshape(-1, 2)
        self._lengths = np.concatenate([np.ones(first, np.int64), take("<u4", rules)])
        self.keys, self.ends = take("<i8", documents), take("<i8", documents)
        self._sequence = take("<u2", symbols).astype(np.int64)
        for bit in range(16, 16 + high):
            packed = take("u1", -(-symbols // 8))
            self._sequence |= np.unpackbits(packed, count=symbols, bitorder="little").astype(np.int64) << bit
        self._until = np.cumsum(self._lengths[self._sequence])
        single = np.arange(first, dtype="<u4").tobytes()
        self._text = [single[i : i + 4] for i in range(0, len(single), 4)]
        for left, right in self._rules.tolist():
            self._text.append(self._text[left] + self._text[right])

    def read(self, start: int, end: int) -> bytes:
        """Tokens ``start`` to ``end`` (exclusive) as packed 32-bit integers."""
        if end <= start:
            return b""
        low = int(np.searchsorted(self._until, start, side="right"))
        high = int(np.searchsorted(self._until, end, side="left")) + 1
        skipped = start - (int(self._until[low - 1]) if low else 0)
        packed = b"".join(map(self._text.__getitem__, self._sequence[low:high].tolist()))
        return packed[4 * skipped : 4 * (skipped + end - start)]


def write_token_files(
    docs: DataFrame, definition: str, end_id: int, first_free: int, key: str = "doc_id", text: str = "text"
) -> tuple[str, DataFrame]:
    """Tokenize ``docs`` and write their ids in key order, each text followed by ``end_id``.

    Null texts count as empty.  Returns the folder and its files in a table:
    ``name, first_key, n_tokens``.  A file takes whole documents until it
    holds :data:`FILE_TOKENS` tokens.
    """
    folder = session.run_dir(docs.sparkSession, "tokens")
    ending = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        keys, ends, parts, total = [], [], [], 0

        def flush() -> pa.RecordBatch:
            data = pack(keys, ends, np.frombuffer(b"".join(parts), "<u4"), first_free)
            name = files.write_new(folder, data, ".tokens")
            return pa.RecordBatch.from_pydict({"name": [name], "first_key": keys[:1], "n_tokens": [total]})

        for batch in batches:
            for doc, coded in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                packed = coded.as_py() + ending
                total += len(packed) // 4
                keys.append(doc)
                ends.append(total)
                parts.append(packed)
                if total >= FILE_TOKENS:
                    yield flush()
                    keys, ends, parts, total = [], [], [], 0
        if keys:
            yield flush()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    written = ordered.mapInArrow(write, "name string, first_key long, n_tokens long")
    return folder, stored(written, "token-files")


def read_token_files(folder: str, listed: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id, start, tokens``.

    ``start`` counts the tokens of all documents before it in key order and
    ``tokens`` holds its ids as packed little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with files.open_file(folder, name) as source:
                    one = TokenFile(source.read())
                begins = np.concatenate([[0], one.ends[:-1]])
                for i in range(0, len(one.keys), 500):
                    spans = zip(begins[i : i + 500].tolist(), one.ends[i : i + 500].tolist(), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(one.keys[i : i + 500], pa.int64()),
                            pa.array(begins[i : i + 500] + start, pa.int64()),
                            pa.array([one.read(a, b) for a, b in spans], pa.binary()),
                        ],
                        names=["doc_id", "start", "tokens"],
                    )

    placed = with_start(listed, "first_key", "n_tokens").select("name", "start")
    return one_per_task(placed).mapInArrow(read, "doc_id long, start long, tokens binary")
