"""Mix sources to target weights from packed blocks of words.

Each source's texts, in key order, form one stream of words that is packed
into blocks of a fixed length.  A source's target fixes how many block slots
it fills; a multinomial draw deals these slots over the output shards.  Slots
map to blocks through a pseudorandom permutation of the source's block
indexes, a new one for each pass over the source, and a join by index then
fetches the blocks.  No text is used a (k+1)-th time before all others of its
source were used k times, and every source ends at its target to the word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import with_start
from ledgerlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
"""Weights of the sources in code-point order, repeating; a null source comes last."""


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: ``source, source_no, source_size, target``.

    Sources share the size of the whole by weight.  None gives more than
    ``max_repeats`` times what it holds; the excess goes to the others by
    weight.  That is ``min(cap, level * weight)`` for one common level: the
    largest of the levels found when the sources are capped one after another
    in order of ``cap / weight``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    numbered = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    weighted = numbered.withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1),
            "cap": F.col("source_size") * max_repeats,
            "whole": F.sum("source_size").over(everything),
        }
    )
    levels = weighted.withColumn(
        "level",
        (F.col("whole") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onwards),
    ).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Images of indexes below ``size`` under a pseudorandom permutation of them.

    Four Feistel rounds permute the next power of four; images outside the
    range are mapped again until they fall inside.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2) if size > 1 else 1
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64)

    def rounds(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << np.uint64(half) | right

    image = rounds(index.astype(np.uint64))
    while (outside := image >= size).any():
        image[outside] = rounds(image[outside])
    return image.astype(np.int64)


def deal_slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's slots over the shards by one multinomial draw.

    Returns ``source_no, shard, first_slot, n_slots`` and the source's plan.
    """
    plan = "source_no int, source_size long, words long"

    def draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = np.random.default_rng([seed, row.source_no]).multinomial(row.slots, np.full(shards, 1 / shards))
                yield pd.DataFrame(
                    {
                        "source_no": row.source_no,
                        "source_size": row.source_size,
                        "words": row.words,
                        "shard": np.arange(shards),
                        "first_slot": np.cumsum(counts) - counts,
                        "n_slots": counts,
                    }
                )

    return sources.mapInPandas(draws, f"{plan}, shard long, first_slot long, n_slots long")


def slot_blocks(dealt: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The block behind every slot: ``source_no, shard, slot, block, block_take``.

    A short last block keeps its place at the end of each pass, and the last
    slot of the last pass takes only the words still missing to the target.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch[batch.n_slots > 0].itertuples():
                full, short = divmod(row.source_size, block_words)
                per_pass = full + (short > 0)
                passes, rest = divmod(row.words, row.source_size)
                slots = np.arange(row.first_slot, row.first_slot + row.n_slots)
                turn, at = np.divmod(slots, per_pass)
                block = at.copy()
                for one in np.unique(turn):
                    moved = (turn == one) & (at < full)
                    if moved.any():
                        block[moved] = permuted(at[moved], full, [seed, row.source_no, int(one)])
                take = np.where(turn == passes, np.minimum(block_words, rest - at * block_words), block_words)
                yield pd.DataFrame(
                    {"source_no": row.source_no, "shard": row.shard, "slot": slots, "block": block, "block_take": take}
                )

    return dealt.mapInPandas(blocks, "source_no int, shard long, slot long, block long, block_take long")


def mix(
    sizes: DataFrame,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents given as ``doc_id, source, size`` (size in words).

    Returns the sources with their targets and the pieces of the mix:
    ``shard, source_no, slot, doc_id, first_word, n_words``.  A piece is a run
    of words of one document; a document may give several, a word at most
    :data:`MAX_REPEATS`.  Documents without words give none.  The same rows
    and seed always give the same mix.
    """
    sources = stored(source_targets(sizes), "sources")
    words = F.round("target").cast("long")
    size, rest = F.col("source_size"), F.col("words") % F.col("source_size")
    quotas = sources.where("source_size > 0").select("source_no", "source_size", words.alias("words"))
    slots = F.floor(F.col("words") / size) * F.ceil(size / block_words) + F.ceil(rest / block_words)
    quotas = quotas.withColumn("slots", slots.cast("long"))
    total = quotas.agg(F.sum("slots")).first()[0] or 0
    dealt = deal_slots(quotas, max(1, -(-total // shard_blocks)), seed)
    chosen = slot_blocks(dealt.repartition("source_no", "shard"), block_words, seed)

    named = sizes.join(sources.select(F.col("source").alias("named"), "source_no"), F.col("source").eqNullSafe(F.col("named")))
    placed = with_start(named.select("doc_id", "source_no", "size"), "doc_id", "size", ("source_no",))
    last = F.col("start") + F.col("size") - 1
    parts = placed.where("size > 0").select(
        F.col("source_no").alias("part_source"),
        "doc_id",
        "start",
        "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))).alias("part_block"),
    )
    joined = chosen.join(parts, (F.col("source_no") == F.col("part_source")) & (F.col("block") == F.col("part_block")))
    begin = F.greatest(F.col("block") * block_words, F.col("start"))
    end = F.least(F.col("block") * block_words + F.col("block_take"), F.col("start") + F.col("size"))
    pieces = joined.select(
        "shard",
        "source_no",
        "slot",
        "doc_id",
        (begin - F.col("start")).alias("first_word"),
        (end - begin).alias("n_words"),
    ).where("n_words > 0")
    return sources, pieces


def cut_runs(text: Column | str, first_words: Column | str, n_words: Column | str) -> Column:
    """Runs of a text's words, given as arrays of first words and of lengths, with the white space between them.

    The text is read once, however many runs it gives.  Words that it does not
    have are left out.
    """

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        find = re.compile(WORD).finditer
        out = []
        for text, starts, sizes in zip(texts.to_pylist(), firsts.to_pylist(), counts.to_pylist(), strict=True):
            runs = [(a, a + n - 1) for a, n in zip(starts, sizes, strict=True)]
            wanted = iter(sorted({word for run in runs for word in run if run[1] >= run[0]}))
            place, after, last = {}, next(wanted, None), 0
            for i, match in enumerate(find(text or "") if after is not None else ()):
                last = match.end()
                if i == after:
                    place[i] = match.span()
                    after = next(wanted, None)
                    if after is None:
                        break
            out.append([(text or "")[place[a][0] : place.get(b, (0, last))[1]] if a in place else "" for a, b in runs])
        return pa.array(out, pa.list_(pa.string()))

    return cut(text, first_words, n_words)


def cut_words(text: Column | str, first_word: Column | str, n_words: Column | str) -> Column:
    """``n_words`` words of a text from ``first_word`` on, with the white space between them."""
    return F.get(cut_runs(text, F.array(first_word), F.array(n_words)), F.lit(0))
