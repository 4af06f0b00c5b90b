"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

MOST_TURNS = 60


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``node, component``.

    ``links`` has two id columns; null ends, self links, repeats and either
    direction are fine.  Nodes without a link to another node are left out.
    Each turn points the larger neighbours of every node to its smallest one,
    then the node and its smaller neighbours; the number of turns grows with
    the logarithm of the longest path.  Every turn is written to the shared
    storage.
    """
    a, b = links.columns
    one, two = F.col(a).cast("long"), F.col(b).cast("long")
    current = stored(
        links.where(one != two).select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other")).distinct(),
        "links",
    )
    before = _state(current)
    for _ in range(MOST_TURNS):
        if not before[0]:
            break
        both = current.union(current.select("other", "node"))
        least = both.groupBy(F.col("node").alias("key")).agg(F.min("other").alias("least"))
        root = F.least("key", "least")
        # Larger neighbours of a node link to the smallest of its neighbourhood.
        large = current.join(least, F.col("other") == F.col("key")).select("node", root.alias("other"))
        large = large.where("node <> other").distinct()
        least = large.groupBy(F.col("node").alias("key")).agg(F.min("other").alias("least"))
        small = large.join(least, F.col("node") == F.col("key"))
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")
        current = stored(small.union(least.select("key", "least")).distinct(), "links")
        after = _state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("the components did not settle")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).union(roots)
