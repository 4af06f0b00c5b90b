"""Place rows on shards by a hierarchical weighted hash tree.

A row descends from region to rack to shard.  At each level every child draws
``-ln(u) / weight`` from a hash of the row's key and the child's place in the
tree, and the smallest draw wins.  A child is thus chosen in proportion to its
weight, and when weights change, rows move only into subtrees that gained
weight and out of subtrees that lost it; the draws below an unchanged subtree
stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Tree = dict[str, dict[str, dict[int, float]]]
"""Region name -> rack name -> shard number -> weight."""

BASE_REGIONS, BASE_RACKS, BASE_SHARDS = 2, 2, 2


def cluster(shards: int, weight: float = 1.0) -> Tree:
    """A tree of ``shards`` equal shards.

    The first eight fill two regions of two racks of two shards.  Every later
    shard opens a region of its own, so that adding one moves rows only into
    it: no older subtree gains weight.
    """
    tree: Tree = {}
    base = BASE_REGIONS * BASE_RACKS * BASE_SHARDS
    for shard in range(shards):
        if shard < base:
            region, rack = divmod(shard // BASE_SHARDS, BASE_RACKS)
        else:
            region, rack = BASE_REGIONS + shard - base, 0
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = weight
    return tree


def _draw(key: Column, place: str, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(place)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(weight)


def _choose(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The outcome of the child with the smallest draw; children: place -> (weight, outcome)."""
    able = {place: child for place, child in children.items() if child[0] > 0}
    if len(able) == 1:
        return next(iter(able.values()))[1]
    draws = F.array(
        *[F.struct(_draw(key, place, weight).alias("draw"), F.lit(i).alias("child")) for i, (place, (weight, _)) in enumerate(able.items())]
    )
    winner = F.array_min(draws)["child"]
    return F.element_at(F.array(*[outcome for _, outcome in able.values()]), winner + 1)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key; equal keys share a shard, null keys as well.

    Shards of weight 0 get no rows.  At least one shard needs a positive weight.
    """
    regions = {}
    for region, racks in tree.items():
        places = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s}": (w, F.lit(s)) for s, w in shards.items()}
            if (total := sum(shards.values())) > 0:
                places[f"{region}/{rack}"] = (total, _choose(key, leaves))
        if places:
            regions[region] = (sum(w for w, _ in places.values()), _choose(key, places))
    if not regions:
        raise ValueError("no shard has a positive weight")
    return _choose(key, regions)
