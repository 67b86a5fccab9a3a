"""Connected components and PageRank on graphs of stores or devices.

Both use iterative joins regardless of graph size, and checkpoint to the shared directory so that a
lost executor costs at most a few iterations.
"""

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetide.filesystem import ScratchDirectory
from storetide.functions.columns import ordered_pair
from storetide.operators.skew import join_aggregate
from storetide.session import materialize, make_scratch_path, working_space

STEPS_PER_CHECKPOINT = 8


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a connected leader whose seeded hash is no higher than any neighbour's.

    Each Arrow batch of edges emits the lowest-ranked node reachable within that batch as a
    candidate, like a map-side combiner. The lowest-ranked candidate per node becomes its leader.
    """

    def find_local_leaders(batches):
        for batch in batches:
            endpoint_ids, nodes = pd.factorize(pd.concat([batch["a"], batch["b"]]))
            src, dst = endpoint_ids.reshape(2, -1)
            ranks = np.empty(len(nodes), np.int64)
            ranks[src], ranks[dst] = batch["rank_a"], batch["rank_b"]
            rank_order = np.argsort(ranks)
            src, dst = np.argsort(rank_order)[[src, dst]]
            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                root_pairs = np.sort([parent[src], parent[dst]], axis=0)
                np.minimum.at(parent, root_pairs[1], root_pairs[0])
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            leaders = rank_order[parent]
            yield pd.DataFrame(
                {
                    "node": nodes[rank_order],
                    "leader": nodes[leaders],
                    "rank": ranks[leaders],
                }
            )

    ranked_edges = edges.select(
        *(F.col(endpoint).cast("binary") for endpoint in "ab"),
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidates = ranked_edges.mapInPandas(
        find_local_leaders, "node binary, leader binary, rank bigint"
    )
    leaders = candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader")).alias("best")
    )
    return leaders.select(
        F.col("node").cast("string"),
        F.col("best.leader").cast("string").alias("leader"),
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge every node into its leader, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = (
            edges.join(endpoint_leaders, endpoint)
            .withColumn(endpoint, F.col("leader"))
            .drop("leader")
        )
    return (
        edges.where(F.col("a") != F.col("b")).select(*ordered_pair("a", "b")).distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and component size for an edge list of two string columns.

    A component is labelled by its smallest node. The graph is reduced by randomised contraction
    (Bögeholz, Brand and Todor, 2020) until no edges remain, which takes a logarithmic number of
    iterations even on a long chain.
    """
    edges = materialize(edge_list.toDF("a", "b"))
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(materialize(_choose_leaders(edges, seed=len(leader_maps))))
        edges = materialize(_contract_edges(edges, leader_maps[-1]))

    roots = leader_maps.pop().withColumnRenamed("leader", "root")
    for leaders in reversed(leader_maps):
        leader_roots = leaders.join(
            roots.withColumnRenamed("node", "leader"), "leader", "left"
        )
        roots = materialize(
            leader_roots.select("node", F.coalesce("root", "leader").alias("root"))
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(roots, components, ["root"]).drop("root")


def _propagate_scores(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """Run one iteration of score = 1 + inflow.

    A shuffle hash join keeps the work on the executors. A broadcast join would collect the scores
    on the driver in every iteration.
    """
    contributions = shares.join(
        scores.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    inflow = F.sum(F.col("share") * F.col("score"))
    return contributions.groupBy(F.col("target").alias("node")).agg(
        (1 + inflow).alias("score")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from (source, target, weight) edges.

    Teleportation is uniform, so it only scales the result, which is the solution of
    score = 1 + damping × inflow, normalized to sum to 1. Each iteration is a join and an
    aggregation. Every few iterations the scores are checkpointed and the previous checkpoint is
    deleted, until no score's relative change between checkpoints exceeds ``tolerance``.
    """
    spark = nodes.sparkSession
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    shares = join_aggregate(edges, outflow, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    with working_space(spark) as persist_result:
        shares = materialize(shares.union(self_loops).hint("rebalance"))
        scores, previous_checkpoint = (
            nodes.select("node", F.lit(1 / (1 - damping)).alias("score")),
            None,
        )
        while True:
            updated_scores = functools.reduce(
                _propagate_scores, [shares] * STEPS_PER_CHECKPOINT, scores
            )
            previous_scores = scores.withColumnRenamed("score", "previous").hint(
                "shuffle_hash"
            )
            checkpoint = ScratchDirectory(spark, make_scratch_path(spark))
            updated_scores.write.parquet(f"{checkpoint.path}/scores")
            scores = spark.read.schema(updated_scores.schema).parquet(
                f"{checkpoint.path}/scores"
            )
            exceeds_tolerance = F.abs(
                F.col("score") - F.col("previous")
            ) > tolerance * F.col("score")
            if scores.join(previous_scores, "node").where(exceeds_tolerance).isEmpty():
                total = scores.agg(F.sum("score")).scalar()
                return persist_result(
                    scores.select("node", (F.col("score") / total).alias("score"))
                )
            if previous_checkpoint:
                previous_checkpoint.remove()
            previous_checkpoint = checkpoint
