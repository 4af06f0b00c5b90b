"""Collocations: phrases of two to five words that occur more often together than apart.

Counts follow the stripes pattern.  A prefix (none to four words) keys an
associative counter of the words that follow it.  Tasks build stripes from
their texts and Spark merges them element by element.  The merged stripes hold
all that scoring needs: an entry counts a phrase, which is the prefix of longer
ones; the stripe of the empty prefix sums up to all words; and the largest entry
tells whether a longer phrase always takes the prefix's place.  On their way, a task's stripes are bundled by
the slice of the corpus-wide result that they belong to, and written as text.

Stripes are built for one prefix length after the other.  A phrase can only be
frequent if all phrases inside it are, so a fixed-size bit table of the
frequent phrases found so far spares the others the shuffle.  A wrong "maybe"
of that table costs a row; it never changes a count.  A stripe belongs to one
slice; those of very common prefixes are dealt over many by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import chunks, column_of
from ledgerlens.llm.storage import stored

MAX_WORDS = 5
MIN_COUNT = 100
NO_LANGUAGE = "und"
BOUNDARY = r"[.,;:!?\x0A-\x0D]+"

TABLE_BITS = 27
"""The bit table of frequent phrases has 2 to this power bits (16 MB), whatever the corpus."""
SEGMENT_BITS = 17
HOT_SHARE = 0.001
"""Share of all words from which a phrase counts as very common."""
SLICES = 1024
"""Slices that the stripes of each language and prefix length are merged in."""

BUNDLES = "lang string, slice int, stripes string"
TOTAL = "."
"""Stands for all words in the stripe of the empty prefix; punctuation and line ends are never part of a word."""
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _phrase_bits(language: str, hashes: list[np.ndarray]) -> np.ndarray:
    """The place of each phrase in the bit table, from the hashes of its words in order."""
    state = _hashes(pa.array([language]))[0]
    for one in hashes:
        state = (state ^ one) * _FACTOR
        state = state ^ (state >> np.uint64(29))
    return (state * _FACTOR >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word ids of all texts in a row, -1 where a piece ends, and the words by id."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), BOUNDARY, " . ")
    marked = pc.binary_join_element_wise(marked, ".", " ")
    coded = pc.ascii_split_whitespace(marked).flatten().dictionary_encode()
    ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    ids = ids[ids != pc.index(words, "").as_py()]
    return np.where(ids == pc.index(words, ".").as_py(), -1, ids), words


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.full(min(by, len(values)), -1, values.dtype)]) if by else values


def _stripes(
    texts: pa.Array, language: str, length: int, table: np.ndarray | None, common: pa.Array
) -> pa.RecordBatch | None:
    """Stripes of all prefixes of ``length`` words in texts of one language, as :data:`BUNDLES`.

    A bundle has a line ``prefix;word count,word count`` for each stripe.
    """
    ids, words = split_words(texts)
    hashes = _hashes(words)
    window = [_shifted(ids, k) for k in range(length + 1)]
    prefix_at = np.logical_and.reduce([w >= 0 for w in window[: max(1, length)]])
    if length:
        bits = _phrase_bits(language, [hashes[w] for w in window[:length]])
        prefix_at &= (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
        followed = prefix_at & np.append(prefix_at[1:], False) & (window[length] >= 0)
    else:
        followed = prefix_at
    at = np.flatnonzero(prefix_at)
    if not len(at):
        return None
    # A dense number for each prefix, and a place where it stands.
    code = np.zeros(len(at), np.int64)
    for k in range(length):
        _, code = np.unique(code << 32 | window[k][at], return_inverse=True)
    place = np.zeros(int(code.max()) + 1, np.int64)
    place[code] = at
    parts = [words.take(pa.array(window[k][place])) for k in range(length)]
    prefix = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""])
    # The slice depends on the prefix, and on the next word if the prefix is very common.
    home = _hashes(prefix) % np.uint64(SLICES)
    spread = pc.is_in(prefix, common).to_numpy(zero_copy_only=False) if length else np.array([True])
    goes_on = followed[at]
    if not goes_on.any():
        return None
    pairs, counts = np.unique(code[goes_on] << 32 | window[length][at][goes_on], return_counts=True)
    if not length:
        pairs, counts = np.append(pairs, len(words)), np.append(counts, len(at))
    of, word = pairs >> 32, pairs & 0xFFFFFFFF
    slices = np.where(spread[of], np.append(hashes, 0)[word] + home[of], home[of]) % np.uint64(SLICES)
    order = np.lexsort([of, slices])
    of, word, counts, slices = of[order], word[order], counts[order], slices[order]
    new_slice = np.r_[True, slices[1:] != slices[:-1]]
    new_stripe = new_slice | np.r_[True, of[1:] != of[:-1]]
    followers = pa.concat_arrays([words, pa.array([TOTAL], words.type)]).take(pa.array(word))
    entries = pc.binary_join_element_wise(followers, pa.array(counts).cast(pa.string()), " ")
    stripes = pc.binary_join_element_wise(prefix.take(pa.array(of[new_stripe])), _joined(entries, new_stripe, ","), ";")
    bundles = _joined(stripes, new_slice[new_stripe], "\n")
    return pa.RecordBatch.from_arrays(
        [pa.array([language] * len(bundles)), pa.array(slices[new_slice].astype(np.int32)), bundles],
        names=["lang", "slice", "stripes"],
    )


def _joined(texts: pa.Array, begins: np.ndarray, sign: str) -> pa.Array:
    """Consecutive texts joined to one wherever ``begins`` is true."""
    offsets = np.append(np.flatnonzero(begins), len(texts)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), texts), sign)


def count_stripes(
    docs: DataFrame, length: int, least: int, frequent: bytes | None, common: dict[str, list[str]]
) -> DataFrame:
    """Merged stripes of prefixes of ``length`` words: ``lang, prefix, word, count``.

    For the empty prefix, the row whose word is null counts all words.  Words
    counted fewer than ``least`` times are left out.  ``frequent`` is the bit table of the phrases of
    ``length`` words and ``common`` lists the very common ones by language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for chunk in chunks(batches):
            languages, texts = column_of(chunk, "lang"), column_of(chunk, "text")
            for language in languages.unique().to_pylist():
                hot = pa.array(common.get(language, []), pa.string())
                found = _stripes(texts.filter(pc.equal(languages, language)), language, length, table, hot)
                if found is not None:
                    yield found

    bundles = docs.mapInArrow(build, BUNDLES).repartition("lang", "slice")

    def entries_of(stripe: Column) -> Column:
        prefix = F.substring_index(stripe, ";", 1).alias("prefix")
        return F.transform(F.split(F.substring_index(stripe, ";", -1), ","), lambda e: F.struct(prefix, e.alias("entry")))

    entries = bundles.select("lang", "slice", F.inline(F.flatten(F.transform(F.split("stripes", "\n"), entries_of))))
    word, count = F.substring_index("entry", " ", 1), F.substring_index("entry", " ", -1).cast("long")
    merged = entries.groupBy("lang", "slice", "prefix", word.alias("word")).agg(F.sum(count).alias("count"))
    merged = merged.withColumn("word", F.nullif("word", F.lit(TOTAL)))
    return merged.where((F.col("count") >= least) | F.col("word").isNull()).drop("slice")


def _bit_table(phrases: DataFrame) -> bytes:
    """The bit table of ``lang, phrase`` rows; its size does not depend on their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, texts = batch.column(0), batch.column(1)
            for language in languages.unique().to_pylist():
                words = pc.split_pattern(texts.filter(pc.equal(languages, language)), " ")
                count = len(words[0])
                hashes = _hashes(words.flatten()).reshape(-1, count)
                bits = np.unique(_phrase_bits(language, list(hashes.T)))
                yield pa.RecordBatch.from_arrays([pa.array(bits)], names=["bit"])

    bits = phrases.mapInArrow(places, "bit long").distinct()
    # A segment has at most 2 ** SEGMENT_BITS different places.
    segments = bits.groupBy(F.shiftright("bit", SEGMENT_BITS).alias("segment")).agg(
        F.collect_list(F.col("bit").bitwiseAND(2**SEGMENT_BITS - 1).cast("int")).alias("places")
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for places_set in batch.column(1):
                flags = np.zeros(2**SEGMENT_BITS, bool)
                flags[places_set.values.to_numpy()] = True
                rows.append(np.packbits(flags, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["segment", "bits"])

    table = np.zeros(2 ** (TABLE_BITS - 3), np.uint8)
    width = 2 ** (SEGMENT_BITS - 3)
    for row in segments.mapInArrow(packed, "segment long, bits binary").toLocalIterator():
        table[row["segment"] * width : (row["segment"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return table.tobytes()


def _phrase(prefix: str = "prefix", word: str = "word"):
    return F.when(F.col(prefix) == "", F.col(word)).otherwise(F.concat_ws(" ", prefix, word))


def _exact(name: str):
    """A count as a decimal wide enough for exact products."""
    return F.col(name).cast("decimal(19,0)")


def find_collocations(
    docs: DataFrame, top: int = 2000, least: int = MIN_COUNT, covered_percent: int = 100, max_words: int = MAX_WORDS
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); null and empty texts
    hold no words.  Texts are lower-cased (A-Z), parted at punctuation and
    line ends, and phrases never cross such a boundary.  ``a`` counts the
    phrase, ``n`` all words of its language.  Cut in two, its parts occur
    ``l`` and ``r`` times and the score is ``floor(1000 a n / (l r))``; the
    cut with the lowest score counts, the earliest of equal ones.  Phrases
    found fewer than ``least`` times are left out, and so are those of which
    a longer phrase takes up ``covered_percent`` percent or more.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    levels, table, common = [], None, {}
    for length in range(max_words):
        level = stored(count_stripes(texts, length, least, table, common), f"stripes-{length}")
        levels.append(level)
        if length + 1 < max_words:
            frequent = level.where("word is not null").select("lang", _phrase().alias("phrase"), "count")
            table = _bit_table(frequent)
            if not length:
                n_words = level.where("word is null").agg(F.sum("count")).first()[0] or 0
            common = {}
            for row in frequent.where(F.col("count") >= HOT_SHARE * n_words).collect():
                common.setdefault(row["lang"], []).append(row["phrase"])

    sizes = levels[0].where("word is null").select(F.col("lang").alias("size_lang"), F.col("count").alias("n"))
    stripes = reduce(DataFrame.unionByName, levels).where("word is not null")
    totals = stripes.select("lang", _phrase().alias("part"), F.col("count").alias("f"))
    phrases = stripes.where("prefix <> ''").select("lang", "prefix", _phrase().alias("phrase"), F.col("count").alias("a"))

    # Phrases one word shorter that a phrase holds: without its last and without its first word.
    suffix = F.expr("substring_index(phrase, ' ', 1 - size(split(phrase, ' ')))")
    longer = phrases.where(F.col("prefix").contains(" "))
    longest = longer.select("lang", F.explode(F.array("prefix", suffix)).alias("phrase"), "a")
    covering = longest.groupBy("lang", "phrase").agg(F.max("a").alias("covering"))
    free = phrases.join(covering, ["lang", "phrase"], "left").where(
        F.col("covering").isNull() | (F.col("covering") * 100 < F.col("a") * covered_percent)
    )

    words = F.split("phrase", " ")
    cut = free.select("lang", "phrase", "a", words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w") - F.col("k")), " ").alias("tail"),
    )
    heads = totals.select("lang", F.col("part").alias("head"), F.col("f").alias("l"))
    tails = totals.select("lang", F.col("part").alias("tail"), F.col("f").alias("r"))
    sized = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    sized = sized.join(sizes, F.col("lang") == F.col("size_lang"))
    product, parts = F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"), _exact("l") * _exact("r")
    scored = sized.withColumns({"product": product, "parts": parts}).withColumn("score", F.expr("product div parts"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
