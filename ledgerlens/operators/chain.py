"""The one chain that landed blocks form, where feeds disagree about some of them.

Almost every block number has a single block, and every path down the chain
passes through it.  So which of several blocks is on the deepest branch is
settled between one such number and the next.  Only the blocks in these forks
are followed, by pointers that double their reach in every step: a fork of n
block numbers takes about log2(n) steps, however long the chain is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

BLOCK = ["block_num", "block_id", "previous"]


def _block(alias: str | None = None) -> Column:
    return F.struct(*[F.col(f"{alias}.{c}" if alias else c) for c in BLOCK])


def _is_parent(parent: str, child: str) -> Column:
    """Joins a block with those one number lower that it names as its previous one."""
    return (F.col(f"{parent}.block_num") == F.col(f"{child}.block_num") - 1) & (
        F.col(f"{parent}.block_id") == F.col(f"{child}.previous")
    )


def _lowest_reached(forked: DataFrame, nodes: DataFrame) -> DataFrame:
    """Forked blocks with ``lowest``: the lowest number their links lead to, down to the end of the fork.

    Of two blocks with one number, the one that reaches lower is deeper.
    """
    parents = nodes.join(forked.select("block_num").distinct().withColumn("fork", F.lit(True)), "block_num", "left")
    links = forked.alias("b").join(parents.alias("p"), _is_parent("p", "b"), "left")
    reach = links.select(
        _block("b").alias("block"),
        F.when(F.col("p.fork"), _block("p")).alias("at"),
        F.coalesce("p.block_num", "b.block_num").alias("lowest"),
    ).checkpoint()
    while not reach.where("at is not null").isEmpty():
        ended = reach.where("at is null")
        moved = reach.where("at is not null").alias("r").join(reach.alias("n"), F.col("r.at") == F.col("n.block"))
        further = moved.select("r.block", "n.at", "n.lowest")
        reach = ended.unionByName(further).groupBy("block", "at").agg(F.min("lowest").alias("lowest")).checkpoint()
    return reach.groupBy("block").agg(F.min("lowest").alias("lowest")).select("block.*", "lowest")


def _forks_on_chain(forked: DataFrame, nodes: DataFrame) -> DataFrame:
    """The block of each forked number that the chain passes through."""
    ranked = _lowest_reached(forked, nodes).checkpoint()
    order = F.struct("lowest", "block_id", "previous")
    best = ranked.groupBy("block_num").agg(F.min_by(_block(), order).alias("best"))
    named = ranked.groupBy("block_num", "block_id").agg(F.min_by(_block(), order).alias("parent"))

    # Every block right above a forked number, with the block it leads to: its parent, or else the best one there.
    above = nodes.alias("u").join(best.alias("d"), F.col("d.block_num") == F.col("u.block_num") - 1)
    leads = above.join(named.alias("p"), _is_parent("p", "u"), "left").select(
        _block("u").alias("block"), F.coalesce("p.parent", "d.best").alias("next")
    )
    in_fork = ranked.select(_block().alias("block"))
    jumps = leads.join(in_fork, "block", "left_semi").checkpoint()
    from_single = leads.join(in_fork, "block", "left_anti").select(F.col("next").alias("block"))
    # Nothing landed right above these numbers.
    landed_above = nodes.select((F.col("block_num") - 1).alias("block_num")).distinct()
    from_gap = best.join(landed_above, "block_num", "left_anti").select(F.col("best").alias("block"))
    chosen = from_single.unionByName(from_gap).checkpoint()
    while not jumps.isEmpty():
        chosen = chosen.unionByName(chosen.join(jumps, "block").select(F.col("next").alias("block"))).checkpoint()
        jumps = jumps.alias("a").join(jumps.alias("b"), F.col("a.next") == F.col("b.block")).select(
            "a.block", "b.next"
        ).checkpoint()
    return chosen.select("block.*")


def canonical_chain(blocks: DataFrame) -> DataFrame:
    """One block per landed number, from the newest down: ``block_num, block_id, previous, linked``.

    A block is a distinct (number, id, previous id) of any feed.  The chain
    follows the links downwards; where several blocks qualify it takes the one
    with the longest linked branch below, then the smallest id and previous
    id.  ``linked`` is false where no landed block is the one that a block
    builds on: at breaks, and at the lowest block.
    """
    shared_dir(blocks.sparkSession)  # checkpoints go there
    nodes = blocks.select(*BLOCK).distinct().checkpoint()
    crowded = nodes.groupBy("block_num").count().where("count > 1").select("block_num")
    forked = nodes.join(crowded, "block_num", "left_semi").checkpoint()
    chain = nodes
    if not forked.isEmpty():
        chain = nodes.join(crowded, "block_num", "left_anti").unionByName(_forks_on_chain(forked, nodes))
    parents = nodes.select((F.col("block_num") + 1).alias("block_num"), F.col("block_id").alias("previous")).distinct()
    found = chain.join(parents.withColumn("found", F.lit(True)), ["block_num", "previous"], "left")
    return found.select(*BLOCK, F.coalesce("found", F.lit(False)).alias("linked"))


def off_chain(blocks: DataFrame, chain: DataFrame) -> DataFrame:
    """Landed copies, with their transactions, of blocks that are not on ``chain``."""
    return blocks.join(chain.select(*BLOCK), BLOCK, "left_anti").select(*blocks.columns)
