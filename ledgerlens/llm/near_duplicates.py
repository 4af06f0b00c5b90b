"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

Improved consistent weighted sampling draws, for each hash function, one
shingle of a text with a chance proportional to its weight; two texts draw the
same one with a chance equal to their weighted Jaccard similarity.  Draws are
banded, texts that agree in a band meet in a bucket, and their exact weighted
Jaccard similarity decides.

Inverse document frequencies come from a fixed-size count sketch over all
texts.  They run from 1 for a shingle in every text to 2 for a rare one: a
large group of near copies makes its shingles frequent, and a wider range
would drown what the copies share in their few differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import shingles
from ledgerlens.llm.components import components
from ledgerlens.llm.storage import stored

SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4
SKETCH_BITS = 18
RARE = 1000
"""A shingle in fewer than one of so many texts has the full weight."""

BUCKET_TEXTS = 1000
"""Different texts compared together; larger buckets are compared part by part."""

_PARAMETER_BITS = 13
_ELEMENTS = 1 << 13


def frequency_sketch(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Estimated number of texts per sketch cell, over all texts, less the cells' mean load.

    Only cells with a frequent shingle stand out from the mean.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for part in shingles.slices(batch, 0):
                hashes, bounds = shingles.shingle_hashes(part.column(0))
                elements = shingles.occurrences(hashes, bounds)
                first = elements[:, 0] == elements[:, 1]
                cells += np.bincount((elements[first, 1] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(cells))
        at = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], names=["cell", "texts"])

    counted = docs.select(text).mapInArrow(count, "cell long, texts long").groupBy("cell").agg(F.sum("texts").alias("texts"))
    table = np.zeros(1 << SKETCH_BITS)
    found = counted.toArrow()
    table[found["cell"].to_numpy()] = found["texts"].to_numpy()
    return np.maximum(table - np.median(table), 1)


def sketch_weights(sketch: np.ndarray, texts: int) -> np.ndarray:
    """Weight of the shingles of each sketch cell, from 1 to 2."""
    return (1 + np.clip(np.log(max(texts, 1) / sketch) / np.log(RARE), 0, 1)).astype(np.float32)


def weigh(texts: pa.Array, cell_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elements of all texts, their weights, and offsets of each text's elements."""
    hashes, bounds = shingles.shingle_hashes(texts)
    elements = shingles.occurrences(hashes, bounds)
    return elements[:, 0], cell_weights[(elements[:, 1] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], bounds


class Sampler:
    """Weighted MinHash draws for batches of texts."""

    def __init__(self, weights: np.ndarray, draws: int = BANDS * BAND_ROWS, seed: int = 11):
        random = np.random.default_rng(seed)
        shape = (1 << _PARAMETER_BITS, draws)
        self._scale = random.gamma(2, 1, shape).astype(np.float32)
        self._log_c = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self._shift = random.random(shape, np.float32)
        self._weights = weights

    def sample(self, texts: pa.Array) -> np.ndarray:
        """One row of draws per text.

        For an element of weight w and its random r, c and b the method takes
        t = floor(ln w / r + b) and ln a = ln c - r (t - b) - r; the element
        with the smallest a is drawn, together with t.
        """
        elements, weights, bounds = weigh(texts, self._weights)
        least = np.full((len(texts), self._scale.shape[1]), np.uint64(2**64 - 1))
        low = np.uint64((1 << _PARAMETER_BITS) - 1)
        for a in range(0, len(elements), _ELEMENTS):
            part = elements[a : a + _ELEMENTS]
            places = [(part >> np.uint64(k * _PARAMETER_BITS) & low).astype(np.int64) for k in range(3)]
            scale, shift = self._scale[places[0]], self._shift[places[1]]
            turn = np.floor(np.log(weights[a : a + _ELEMENTS])[:, None] / scale + shift)
            log_a = self._log_c[places[2]] - scale * (turn - shift + 1)
            # Floats in an order-preserving integer form, followed by the drawn element.
            order = log_a.view(np.int32).astype(np.int64)
            order = np.where(order < 0, -1 - (order & 0x7FFFFFFF), order) + 2**31
            drawn = (part >> np.uint64(32))[:, None] + turn.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)
            keys = order.astype(np.uint64) << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF)
            first = int(np.searchsorted(bounds, a, side="right")) - 1
            last = int(np.searchsorted(bounds, a + len(part), side="left"))
            rows = first + np.flatnonzero(np.diff(np.clip(bounds[first : last + 1], a, a + len(part))))
            begins = np.clip(bounds[rows], a, None) - a
            least[rows] = np.minimum(least[rows], np.minimum.reduceat(keys, begins, axis=0))
        return (least & np.uint64(0xFFFFFFFF)).astype(np.uint64)


def band_keys(draws: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per text and band."""
    keys = np.zeros((len(draws), draws.shape[1] // rows), np.uint64)
    for k in range(rows):
        keys = shingles.mix(keys + draws[:, k::rows] + np.uint64(k + 1))
    return keys


def linked_roots(ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, similarity: float) -> np.ndarray:
    """For each text the smallest id it is linked with, directly or through others.

    Texts are visited breadth first and compared only with those not reached
    yet, all at once.
    """
    names = np.unique(elements, return_inverse=True)[1]
    sizes = np.diff(bounds)
    totals = np.add.reduceat(np.r_[weights, np.float32(0)], bounds[:-1], dtype=np.float64) * (sizes > 0)
    weight_of = np.zeros(names.max(initial=0) + 1)
    weight_of[names] = weights
    roots, order = ids.copy(), np.argsort(ids)
    left = order
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            one = queue.pop()
            shared = np.zeros(len(weight_of))
            mine = names[bounds[one] : bounds[one + 1]]
            shared[mine] = weight_of[mine]
            # Similar texts have similar total weights.
            close = left[(totals[left] >= similarity * totals[one] - 1e-6) & (totals[one] >= similarity * totals[left] - 1e-6)]
            if not len(close):
                continue
            ends = np.cumsum(sizes[close])
            at = np.arange(ends[-1]) - np.repeat(ends - sizes[close] - bounds[close], sizes[close])
            sums = np.r_[0, np.cumsum(shared[names[at]])]
            common = sums[ends] - sums[ends - sizes[close]]
            near = close[common >= similarity * (totals[close] + totals[one] - common) - 1e-9]
            roots[near] = ids[start]
            queue += near.tolist()
            left = left[~np.isin(left, near)]
    return roots


def part_pairs(members: DataFrame) -> DataFrame:
    """Deal the texts of each bucket so that any two of them meet in some part.

    A bucket is halved until two pieces fit a comparison; every pair of pieces
    is a part.
    """
    pieces = F.ceil(2 * F.col("texts") / BUCKET_TEXTS)
    own = F.pmod(F.xxhash64("doc_id", "bucket"), pieces)
    others = F.sequence(F.lit(0).cast("long"), F.greatest(pieces - 1, F.lit(0)))
    paired = members.withColumn("own", own).withColumn("other", F.explode(others))
    # With several pieces, the pairs of different ones also compare each piece within itself.
    useful = paired.where((F.col("own") != F.col("other")) | (F.col("texts") <= BUCKET_TEXTS / 2))
    return useful.select(
        "bucket", "doc_id", "texts", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part")
    )


def unsettled_parts(found: DataFrame, linked: DataFrame) -> DataFrame:
    """Parts in which the pairs that a large bucket leaves open meet.

    ``found`` has the bucket's texts with the root of their part, ``linked``
    the groups known so far.  Texts of one part and roots of one bucket have
    been compared, and texts of one group need no further link.  What is left
    are pairs of a text outside the bucket's largest group and one that is in
    it or no root.
    """
    group = F.coalesce("component", "doc_id").alias("group")
    members = found.join(linked, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", "root", group)
    sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(F.col("bucket").alias("sized")).agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"),
        F.sum("size").alias("texts"),
        (F.sum("size") - F.max("size")).alias("outside"),
    )
    placed = members.join(largest.where("outside > 0"), F.col("bucket") == F.col("sized"))
    deal = F.xxhash64("doc_id", "bucket")
    rows, columns = (F.ceil(2 * F.col(n) / BUCKET_TEXTS) for n in ("outside", "texts"))

    def spread(side: DataFrame, own: Column, others: Column, part: str) -> DataFrame:
        dealt = side.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        return dealt.select("bucket", "doc_id", "texts", F.expr(part).alias("part"))

    outside, inside = F.col("group") != F.col("largest"), F.col("group") == F.col("largest")
    one = spread(placed.where(outside), F.pmod(deal, rows), columns, "concat_ws('-', own, other)")
    other = placed.where(inside | (F.col("doc_id") != F.col("root")))
    return one.union(spread(other, F.pmod(deal, columns), rows, "concat_ws('-', other, own)")).distinct()


def find_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, component_id, kept``, one row per document.

    ``component_id`` is the smallest id reachable over links of at least
    ``similarity``; the document that has it is kept.  Equal texts are always
    linked, null texts count as empty, and texts without words are linked only
    with equal ones.  Buckets of more than :data:`BUCKET_TEXTS` different
    texts are compared in parts, then every two of the parts' roots, then the
    pairs that could still join two groups.
    """
    table = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hashed = stored(table.select("doc_id", F.sha2("text", 256).alias("digest")), "digests")
    total = hashed.count()
    weights = sketch_weights(frequency_sketch(table), total)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(weights)
        for batch in batches:
            for part in shingles.slices(batch, 1):
                keys = band_keys(sampler.sample(part.column(1))).view(np.int64)
                ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "bands"])

    # One document stands for all with its text.
    classes = hashed.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("class_id"))
    members = stored(hashed.join(classes, F.col("digest") == F.col("same")).select("doc_id", "class_id"), "classes")
    worded = table.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    signed = stored(worded.mapInArrow(sign, "doc_id long, bands array<long>"), "bands")
    firsts = members.where("doc_id = class_id").select(F.col("doc_id").alias("first_id"))
    banded = signed.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi").select(
        "doc_id", F.posexplode("bands").alias("band", "band_key")
    )
    # Bands that bring the same texts together need one comparison.
    buckets = banded.groupBy("band", "band_key").agg(
        F.count("*").alias("texts"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("set"), F.min("doc_id").alias("least")
    )
    chosen = buckets.where("texts > 1").groupBy("texts", "set", "least").agg(F.min(F.struct("band", "band_key")).alias("bucket"))
    chosen = chosen.select(F.col("bucket.band").alias("b"), F.col("bucket.band_key").alias("k"), "texts")
    bucket = F.xxhash64("band", "band_key").alias("bucket")
    met = banded.join(chosen, (F.col("band") == F.col("b")) & (F.col("band_key") == F.col("k")))
    met = stored(met.select(bucket, "doc_id", "texts"), "buckets")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["doc_id"].to_numpy()
        roots = linked_roots(ids, *weigh(group["text"].chunk(0), weights), similarity)
        return group.select(["bucket", "texts", "doc_id"]).append_column("root", pa.array(roots))

    ids = met.select(F.col("doc_id").alias("met_id")).distinct()
    # Ids of similar texts grow with the table: merge, never broadcast them.
    texts = table.join(ids.hint("merge"), F.col("doc_id") == F.col("met_id"), "left_semi").withColumnRenamed("doc_id", "text_id")
    texts = stored(texts, "bucket-texts")

    def roots(dealt: DataFrame) -> DataFrame:
        read = dealt.join(texts, F.col("doc_id") == F.col("text_id"))
        grouped = read.select("bucket", "part", "texts", "doc_id", "text").groupBy("bucket", "part")
        return stored(grouped.applyInArrow(compare, "bucket long, texts long, doc_id long, root long"), "roots")

    place = F.pmod(F.xxhash64("doc_id", "bucket"), F.ceil(F.col("texts") / BUCKET_TEXTS))
    found = roots(met.withColumn("part", place.cast("string")))
    links = found.select("doc_id", "root")
    apart = found.where(F.col("texts") > BUCKET_TEXTS).select("bucket", F.col("root").alias("doc_id")).distinct()
    if not apart.isEmpty():
        counts = apart.groupBy(F.col("bucket").alias("counted")).agg(F.count("*").alias("texts"))
        sized = apart.join(counts, F.col("bucket") == F.col("counted")).select("bucket", "doc_id", "texts")
        links = links.union(roots(part_pairs(sized)).select("doc_id", "root"))
    linked = components(links)
    if not apart.isEmpty():
        open_parts = stored(unsettled_parts(found.where(F.col("texts") > BUCKET_TEXTS), linked), "open-parts")
        if not open_parts.isEmpty():
            linked = components(linked.union(roots(open_parts).select("doc_id", "root")))
    joined = members.join(linked, F.col("class_id") == F.col("node"), "left")
    component = F.coalesce("component", "class_id")
    return joined.select("doc_id", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
