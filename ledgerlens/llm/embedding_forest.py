"""Near-duplicate embeddings by a forest of random-projection trees with spill.

Each tree splits the vectors again and again by a random direction.  Vectors
close to a split go to both sides, so close neighbours seldom part.  Vectors
are compared only within leaves, by exact cosine, and a pair counts in the
first leaf that it shares.  The splits are fitted on a bounded sample; every
vector is then placed in every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.storage import stored

SIMILARITY = 0.93
TREES = 8
LEAF_ROWS = 1000
SAMPLE_ROWS = 50_000
SAMPLE_LEAF_ROWS = 8
"""A leaf keeps at least about as many sampled vectors."""

SPILL = 0.5
"""Half-width of the spill zone, in standard deviations of the projected difference of two vectors at the limit."""

MOST_SPILLED = 0.25
"""Share of a node's vectors that a cut may send to both sides.

A group of vectors about as narrow as the spill zone would otherwise go whole
to both sides at every level, and more of its links would part.
"""

SHIFTS = (0.0, -0.15, 0.15, -0.3, 0.3)
"""Where else to cut a node, as shares of its vectors, if too many lie around the first cut."""

BLOCK_ROWS = 2000
"""Vectors of a leaf compared in one task; larger leaves are compared block by block."""


class Tree:
    """One tree: a direction per level and a cut per node."""

    def __init__(self, sample: np.ndarray, depth: int, margin: float, random: np.random.Generator):
        self.directions = random.normal(size=(depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.margin = margin
        self.cuts: list[np.ndarray] = []
        rows, nodes = np.arange(len(sample)), np.zeros(len(sample), np.int64)
        for level in range(depth):
            projected = sample[rows] @ self.directions[level]
            order = np.lexsort((projected, nodes))
            bounds = np.searchsorted(nodes[order], np.arange(2**level + 1))
            counts = np.diff(bounds)
            # Not always the median: trees should differ in where they cut, too.
            shares = random.uniform(0.4, 0.6, 2**level)
            self.cuts.append(self._cuts(projected[order], bounds, counts, shares))
            rows, nodes = self._split(projected, rows, nodes, level)

    def _cuts(self, projected, bounds, counts, shares):
        """A cut per node with few vectors in its spill zone, near the wanted share; infinite where there is none.

        An infinite cut leaves the node whole at this level.
        """
        cuts = np.full(len(counts), np.inf)
        # Projections of unit vectors lie within one of zero, so nodes stay apart.
        apart = 4.0 * np.arange(len(counts))
        keys = np.repeat(apart, counts) + projected
        for shift in SHIFTS:
            left = np.flatnonzero(np.isinf(cuts) & (counts > 0))
            at = bounds[left] + ((shares[left] + shift) * counts[left]).astype(np.int64)
            cut = projected[at]
            ends = [np.searchsorted(keys, apart[left] + cut + side) for side in (-self.margin, self.margin)]
            few = ends[1] - ends[0] <= MOST_SPILLED * counts[left]
            cuts[left[few]] = cut[few]
        return cuts

    def _split(self, projected, rows, nodes, level):
        cut = self.cuts[level][nodes]
        left, right = projected <= cut + self.margin, projected > cut - self.margin
        return np.r_[rows[left], rows[right]], np.r_[2 * nodes[left], 2 * nodes[right] + 1]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a vector in spill zones lies in several leaves."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        projected = vectors @ self.directions.T
        for level in range(len(self.directions)):
            rows, nodes = self._split(projected[rows, level], rows, nodes, level)
        return rows, nodes


def fit_forest(sample: np.ndarray, total: int, similarity: float, trees: int = TREES, seed: int = 5) -> list[Tree]:
    """Trees deep enough to bring leaves to about :data:`LEAF_ROWS` of ``total`` vectors, as far as the sample allows."""
    wanted = np.log2(max(total / LEAF_ROWS, 1))
    able = np.log2(max(len(sample) / SAMPLE_LEAF_ROWS, 1))
    depth = int(np.ceil(min(wanted, able)))
    spread = np.sqrt(2 - 2 * similarity) / np.sqrt(max(sample.shape[1], 1))
    random = np.random.default_rng(seed)
    return [Tree(sample, depth, SPILL * spread, random) for _ in range(trees)]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from a list array of valid vectors of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_block(ids, copies, blocks, leaves, here: int, vectors, similarity: float):
    """Links within one part of a leaf: (links per vector, smallest linked id).

    Of two different blocks only pairs across them count.  A pair that also
    shares an earlier leaf is counted there.
    """
    near = vectors @ vectors.T >= similarity
    np.fill_diagonal(near, False)
    if len(np.unique(blocks)) > 1:
        near &= blocks[:, None] != blocks[None, :]
    linked = np.flatnonzero(near.any(axis=1))
    roots = ids.copy()
    counts = np.zeros(len(ids), np.int64)
    if len(linked):
        close = near[np.ix_(linked, linked)]
        earlier = [set(x for x in leaves[i] if x < here) for i in linked]
        names = {x: k for k, x in enumerate(sorted(set().union(*earlier)))}
        shared = np.zeros((len(linked), max(len(names), 1)), np.float32)
        for row, own in enumerate(earlier):
            shared[row, [names[x] for x in own]] = 1
        fresh = close & (shared @ shared.T == 0)
        counts[linked] = fresh @ copies[linked]
        # Smallest id reachable inside this part.
        own = ids[linked].copy()
        while True:
            least = np.minimum(own, np.where(close, own[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == own).all():
                break
            own = least
        roots[linked] = own
    return counts, roots


def link_embeddings(
    table: DataFrame, similarity: float = SIMILARITY, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links between vectors of equal label: ``vec_id, n_links, component_id, kept``, one row per vector.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``similarity``; ``component_id`` is the smallest id reachable over links.
    Vectors that are null, empty, zero or hold null or non-finite components,
    and vectors without a label, link with nothing.  Vectors of different
    length are never compared.  Equal vectors are placed and compared once.
    """
    values = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = values.where(
        F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    )
    whole = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vectors"
    )
    members = usable.join(whole, ["label", "embedding"]).select("vec_id", "class_id", "copies")
    forests: dict[int, list[Tree]] = {}
    for length, total in whole.groupBy(F.size("embedding")).count().collect():
        same = whole.where(F.size("embedding") == length).orderBy(F.xxhash64("class_id"), "class_id")
        sample = same.select("embedding").limit(SAMPLE_ROWS).toArrow()["embedding"].combine_chunks()
        forests[length] = fit_forest(unit_vectors(sample), total, similarity)

    schema = "class_id long, copies long, label string, embedding array<double>, leaves array<long>"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = unit_vectors(part["embedding"])
                rows, names = [], []
                for number, tree in enumerate(forests[int(length)]):
                    row, leaf = tree.leaves(vectors)
                    rows.append(row)
                    names.append((int(length) * TREES + number << 32) + leaf)
                rows, names = np.concatenate(rows), np.concatenate(names)
                order = np.lexsort((names, rows))
                ends = np.searchsorted(rows[order], np.arange(len(part) + 1)).astype(np.int32)
                dense = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, vectors.size + 1, length, dtype=np.int32)), pa.array(vectors.ravel())
                )
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(names[order]))
                yield pa.RecordBatch.from_arrays(
                    [part["class_id"], part["copies"], part["label"].cast(pa.string()), dense, found],
                    names=["class_id", "copies", "label", "embedding", "leaves"],
                )

    placed = stored(whole.select("class_id", "copies", "label", "embedding").mapInArrow(place, schema), "placed")
    leaf = placed.select("*", F.explode("leaves").alias("leaf"))
    crowded = leaf.groupBy("leaf", "label").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK_ROWS)
    crowded = stored(crowded.select(F.col("leaf").alias("l"), F.col("label").alias("b"), "rows"), "crowded")
    sized = leaf.join(crowded, (F.col("leaf") == F.col("l")) & (F.col("label") == F.col("b")), "left")
    blocks = F.coalesce(F.ceil(2 * F.col("rows") / BLOCK_ROWS), F.lit(1))
    own = sized.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("class_id"), "blocks"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    parts = paired.select(
        "leaf", "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "class_id", "copies", "embedding", "leaves",
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = {name: group[name].chunk(0) for name in group.column_names}
        ids = column["class_id"].to_numpy()
        vectors = column["embedding"].flatten().to_numpy().reshape(len(ids), -1)
        here = column["leaf"][0].as_py()
        counts, roots = link_block(
            ids, column["copies"].to_numpy(), column["own"].to_numpy(), column["leaves"].to_pylist(), here, vectors, similarity
        )
        some = np.flatnonzero(counts + (roots != ids))
        return pa.table({"node": ids[some], "links": counts[some], "root": roots[some]})

    compared = parts.groupBy("leaf", "label", "low", "high").applyInArrow(compare, "node long, links long, root long")
    compared = stored(compared, "leaf-links")
    linked = components(compared.select("node", "root"))
    links = compared.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    joined = members.join(links, F.col("class_id") == F.col("counted"), "left").join(
        linked, F.col("class_id") == F.col("node"), "left"
    )
    found = joined.select(
        F.col("vec_id").alias("found_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return values.join(found, F.col("vec_id") == F.col("found_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
