"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized, so losing an executor only requires recomputing the current pass.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickrank.operators.joins import join_materialized_lookup
from clickrank.storage.workspace import materialize, temporary_folder

LINKS_PER_SHARD = 500_000

_STEPS_PER_PASS = 4
_EXTRAPOLATED_PASS = 2
# A hub sums so many contributions that floating-point error keeps its score from converging beyond this precision.
_FLOAT_NOISE = 1e-11


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each unique ``node`` from unique (``source``, ``target``, ``weight``) edges.

    Dangling nodes teleport uniformly to all nodes. The scores sum to 1, and each is within the relative ``tolerance``
    of its limit. This bound is checked explicitly: the limit solves ``score = teleport + inflow`` with one teleport
    term for all nodes, while any score vector solves it with a per-node term. If the per-node terms agree within the
    tolerance, the scores are within the tolerance too.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    with temporary_folder(nodes.sparkSession, "page-rank") as temp_dir:
        graph = _ShardedGraph(nodes, edges, damping, temp_dir)
        teleport_prob = when(F.col("shards") > 0, 1 - damping).otherwise(1.0)
        scores = graph.nodes.select("id", "shards", lit(1.0).alias("score"))
        teleport = scores.agg(avg(teleport_prob)).first()[0] or 1.0

        for pass_num in itertools.count():
            new_scores = materialize(
                graph.advance(scores, teleport), f"{temp_dir}/pass-{pass_num}"
            )
            delta = F.col("score") - F.col("previous")
            node_teleport = teleport - when(
                F.abs(delta) > F.col("score") * _FLOAT_NOISE, delta
            ).otherwise(0.0)
            min_teleport, max_teleport, total_score, next_teleport = new_scores.agg(
                F.min(node_teleport),
                F.max(node_teleport),
                F.sum("previous"),
                avg(teleport_prob * F.col("score")),
            ).first()
            if total_score is None or max_teleport <= min_teleport * (1 + tolerance):
                normalised_score = F.col("previous") / lit(total_score).cast("double")
                return materialize(
                    graph.nodes.join(new_scores, "id").select(
                        "node", normalised_score.alias("score")
                    )
                )
            if pass_num == _EXTRAPOLATED_PASS:
                scores = _extrapolate_scores(
                    scores, new_scores, damping**_STEPS_PER_PASS
                )
            else:
                scores, teleport = new_scores.drop("previous"), next_teleport


class _ShardedGraph:
    """A materialized graph with compact ids. Outgoing edges are split into ``shards`` to spread hubs across tasks."""

    def __init__(self, nodes: DataFrame, edges: DataFrame, damping: float, folder: str):
        edges = materialize(edges, f"{folder}/links")
        out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("out_weight"),
            ceil(count("*") / LINKS_PER_SHARD).alias("shards"),
        )
        node_stats = nodes.join(out_edge_stats, "node", "left").fillna(0, ["shards"])
        self.nodes = materialize(
            node_stats.withColumn("id", monotonically_increasing_id()),
            f"{folder}/nodes",
        )
        self._has_hubs = not self.nodes.filter(F.col("shards") > 1).isEmpty()

        targets = self.nodes.select(
            F.col("node").alias("target"), F.col("id").alias("target_id")
        )
        with_sources = join_materialized_lookup(
            edges, self.nodes.withColumnRenamed("node", "source"), ["source"]
        )
        transitions = join_materialized_lookup(
            with_sources, targets, ["target"]
        ).select(
            "id",
            pmod(xxhash64("target_id"), "shards").alias("shard"),
            "target_id",
            (F.col("weight") / F.col("out_weight") * damping).alias("probability"),
        )
        self._transitions = materialize(transitions, f"{folder}/transitions")

    def advance(self, scores: DataFrame, teleport: float) -> DataFrame:
        """Run one pass of power iteration, returning each node's ``score`` and its ``previous`` step's score."""
        for _ in range(_STEPS_PER_PASS - 1):
            scores = self._step(
                scores, teleport, keep=self.nodes.select("id", "shards")
            )
        return self._step(
            scores, teleport, keep=scores.withColumnRenamed("score", "previous")
        )

    def _step(self, scores: DataFrame, teleport: float, keep: DataFrame) -> DataFrame:
        join_keys = ["id"]
        if self._has_hubs:
            shard_id = explode(sequence(lit(0), F.col("shards") - 1))
            scores = scores.filter(F.col("shards") > 0).withColumn("shard", shard_id)
            join_keys = ["id", "shard"]
        contributions = scores.join(self._transitions, join_keys).select(
            F.col("target_id").alias("id"),
            (F.col("score") * F.col("probability")).alias("inflow"),
        )
        return (
            keep.withColumn("inflow", lit(teleport))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                *(F.max(name).alias(name) for name in keep.columns if name != "id"),
                F.sum("inflow").alias("score"),
            )
        )


def _extrapolate_scores(
    old_scores: DataFrame, new_scores: DataFrame, decay: float
) -> DataFrame:
    """Cancel the slowest-decaying error terms, which come from short closed cycles and scale by ``decay`` each pass.

    See Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003.
    """
    score = (F.col("score") - F.col("earlier") * decay) / (1 - decay)
    return new_scores.join(
        old_scores.select("id", F.col("score").alias("earlier")), "id"
    ).select("id", "shards", score.alias("score"))


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by one of its members.

    Each pass contracts every node into its minimum-hash neighbour, so the graph shrinks by a constant factor
    regardless of its diameter. See Bögeholz et al., "In-database connected component analysis", 2020.
    """
    with temporary_folder(raw_edges.sparkSession, "components") as temp_dir:
        mappings = []
        edges = materialize(_normalise_edges(raw_edges), f"{temp_dir}/edges")
        for pass_num in itertools.count():
            mappings.append(
                materialize(
                    _find_merge_targets(edges, seed=pass_num),
                    f"{temp_dir}/merges-{pass_num}",
                )
            )
            for column in ("source", "target"):
                relabelled = join_materialized_lookup(
                    edges, mappings[-1].withColumnRenamed("node", column), [column]
                )
                edges = relabelled.withColumn(column, F.col("component")).drop(
                    "component"
                )
            edges = materialize(_normalise_edges(edges), f"{temp_dir}/edges-{pass_num}")
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("component", "merged_into"), "component", "left"
            ).select("node", coalesce("merged_into", "component").alias("component"))
        return materialize(labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("end"))
        for col in edges.columns
    ]
    return (
        edges.select(
            explode(array(*edges.columns)).alias("node"),
            least(*endpoints).alias("lesser"),
        )
        .groupBy("node")
        .agg(F.min("lesser")["end"].alias("component"))
    )
