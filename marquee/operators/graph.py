"""Graph search over person-title links.

People and titles form a bipartite graph: a person links to each title of
their known-for list. A few popular titles link to a large share of all
people, so every join against the link table keeps that table on the left of
a semi-join (the side adaptive execution can split when a key is hot) and
joins it with small, de-duplicated key sets.

Iterations cut their lineage with ``checkpoint()``, which writes to the
cluster's shared checkpoint folder, so a lost executor replays one iteration
rather than the whole search.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir, work_dir
from marquee.sources.sinks import save_table

SLICE = 100_000  # links that stay together in a random walk
SAVED = 4  # rounds of a random walk between saved ones; plans double in size until then


def hop_closure(links: DataFrame, seeds: DataFrame, max_hops: int = 3,
                node: str = "nconst", via: str = "tconst") -> DataFrame:
    """Breadth-first growth from ``seeds`` through shared ``via`` values.

    ``links`` holds ``(node, via)`` pairs; ``seeds`` holds ``node``. Hop 0 is the
    seeds; hop ``h+1`` is every node not reached yet that shares a ``via`` with a
    node of hop ``h``. Stops after ``max_hops`` or when a hop adds nobody.
    Returns ``(node, hop)``, one row per reached node.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(node, via).where(F.col(via).isNotNull()).distinct()
    reached = seeds.select(node).distinct().withColumn("hop", F.lit(0)).checkpoint()
    frontier = reached.select(node)
    for hop in range(1, max_hops + 1):
        vias = links.join(frontier, node, "left_semi").select(via).distinct()
        nodes = links.join(vias, via, "left_semi").select(node).distinct()
        new = nodes.join(reached.select(node), node, "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.withColumn("hop", F.lit(hop))).checkpoint()
        frontier = new
    return reached


def restart_walk(links: DataFrame, starts: DataFrame, restart: float = 0.15, precision: float = 1e-12,
                 node: str = "nconst", via: str = "tconst") -> DataFrame:
    """The share of steps of an endless random walk that end at each node.

    A step jumps to one of ``starts`` with probability ``restart``; otherwise it
    goes to one of the node's ``via`` values and on to one of that value's nodes.
    Returns ``(node, score)`` for every node that the walk can reach; starts
    without links are left out. Shares are right to about ``precision``, and
    always above 0.

    The shares solve a linear system whose eigenvalues lie between ``restart`` and
    1, as the walk is reversible and goes out and back over the same links. So
    Chebyshev's iteration (Saad, "Iterative Methods for Sparse Linear Systems",
    section 12.3) needs 35 rounds where following the walk step by step takes 170,
    and their number is known beforehand. A round sums along the links once each
    way. The links stay cached where those sums are needed, dealt by node and by
    ``via`` value, so that a round moves nothing but pairs of a number and a sum.
    Values with very many nodes are cut into slices of about ``SLICE`` links.
    """
    if not 0 < restart < 1:
        raise ValueError("restart must lie between 0 and 1")
    spark = links.sparkSession
    folder, tasks = work_dir(spark, "restart-walk"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = save_table(links.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct(), folder + "/links")
    starts = save_table(links.join(starts, node, "left_semi").select(node).distinct(), folder + "/starts")
    reached = hop_closure(links, starts, max_hops=links.count())
    nodes = save_table(links.groupBy(node).agg((1 / F.count("*")).alias("out")).join(reached, node)
                       .withColumn("n", F.monotonically_increasing_id()), folder + "/nodes")
    vias = save_table(links.groupBy(via).agg(F.count("*").alias("size")).withColumn("v", F.monotonically_increasing_id()), folder + "/vias")
    slices = F.ceil(F.col("size") / SLICE).cast("int")
    links = save_table(links.join(nodes, node).join(vias, via).select(
        "n", "v", "out", (1 / F.col("size")).alias("back"), slices.alias("slices"), F.pmod(F.xxhash64("n"), slices).cast("int").alias("slice")), folder + "/weighted")
    by_node = links.select("n", "v", "out", "slices").repartition(tasks, "n").persist()
    by_via = links.select("v", "slice", "n", "back").repartition(tasks, "v", "slice").persist()

    middle, radius = (1 + restart) / 2, (1 - restart) / 2
    sigma = middle / radius
    first = F.when(F.col("hop") == 0, F.lit(restart / max(1, starts.count()))).otherwise(F.lit(0.0))
    state = nodes.select("n", F.lit(0.0).alias("score"), first.alias("left"), (first / middle).alias("step")).repartition(tasks, "n").persist()
    kept = [state]
    rho = 1 / sigma
    for i in range(1, 1 + math.ceil(math.log(precision / 2) / math.log(sigma - math.sqrt(sigma ** 2 - 1)))):
        out = by_node.join(state.select("n", "step").hint("shuffle_hash"), "n").groupBy("v") \
            .agg(F.sum(F.col("step") * F.col("out")).alias("mass"), F.first("slices").alias("slices")) \
            .select("v", "mass", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
        back = by_via.join(out.hint("shuffle_hash"), ["v", "slice"]).groupBy("n").agg(F.sum(F.col("mass") * F.col("back")).alias("moved"))
        left = F.col("left") - F.col("step") + (1 - restart) * F.col("moved")
        after = 1 / (2 * sigma - rho)
        state = state.join(back.hint("shuffle_hash"), "n").select(
            "n", (F.col("score") + F.col("step")).alias("score"), left.alias("left"),
            (after * rho * F.col("step") + 2 * after / radius * left).alias("step"))
        if i % SAVED == 0:  # a lost executor repeats no round before this one
            state = save_table(state, f"{folder}/{i}").repartition(tasks, "n")
        kept.append(state.persist())
        state.count()
        kept.pop(0).unpersist()
        rho = after
    scores = save_table(state.join(nodes, "n").select(node, F.greatest(F.col("score"), F.lit(5e-324)).alias("score")), folder + "/scores")
    for df in (by_node, by_via, *kept):
        df.unpersist()
    return scores


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
    set stops changing; the steps converge in a logarithmic number of rounds.
    Every step is a grouped ``min`` (combined map-side) and a join, so a hub node
    with millions of links costs no more than its share of the shuffle. Returns
    ``(node, component)``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
         .where(F.col("u").isNotNull() & F.col("v").isNotNull()))
    # Undirected, without self loops; every node keeps at least one edge.
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    e = e.where(F.col("u") != F.col("v")).distinct().checkpoint()

    def large_star(ed: DataFrame) -> DataFrame:
        # Each node's smallest neighbour (or itself); larger neighbours link to it.
        m = ed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = (ed.where(F.col("v") > F.col("u")).join(m, "u")
               .select(F.col("v").alias("u"), F.col("m").alias("v")))
        return out.where(F.col("u") != F.col("v")).distinct()

    def small_star(ed: DataFrame) -> DataFrame:
        # Each node's smaller neighbours (and itself) all link to the smallest of them.
        down = ed.where(F.col("v") < F.col("u"))
        m = down.groupBy("u").agg(F.min("v").alias("m"))
        moved = down.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        keep = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
        out = moved.unionByName(keep).where(F.col("a") != F.col("b"))
        out = out.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
        return both_ways(out)

    def both_ways(ed: DataFrame) -> DataFrame:
        # Edges arrive oriented (larger, smaller), so they and their mirrors never overlap.
        return ed.unionByName(ed.select(F.col("v").alias("u"), F.col("u").alias("v")))

    directed, size = e, e.count()
    while True:
        ss = small_star(both_ways(large_star(directed))).checkpoint()
        new_size = ss.count()
        if new_size == size and ss.subtract(directed).isEmpty():
            break
        directed, size = ss, new_size
    # Converged: every node links to its component's minimum (or is it).
    labels = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return labels.select(F.col("u").alias("node"), "component")
