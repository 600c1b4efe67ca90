"""Graph algorithms built on iterative joins, checkpointed for cheap recovery from executor loss."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.constants import bit_mask, index_sequence
from showledger.toolkit.checkpoints import (
    checkpointed,
    coalesce_for_write,
    scratch_tables,
)
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.skew import lookup_join

_STEPS_PER_CHECKPOINT = 8
_EDGES_PER_CELL = 6_000_000
# The grid columns in which a node has edges are stored as a bitmask in a single long.
_MAX_GRID_COLUMNS = 63


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge (columns ``a``, ``b``) to another node.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node merges into
    the neighbor with the lowest hash, so the graph shrinks by a constant factor per iteration
    regardless of topology. Even a long chain needs only a logarithmic number of iterations.
    """
    with scratch_tables(edges.sparkSession, compact=True) as checkpoint:
        contractions: list[DataFrame] = []
        edges = checkpoint(_deduplicate_edges(edges))
        while not contractions or not edges.isEmpty():
            representatives = checkpoint(
                _select_representatives(edges, seed=len(contractions))
            )
            contractions.append(representatives)
            for endpoint in ("a", "b"):
                joined = lookup_join(
                    edges, representatives.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.withColumn(endpoint, F.col("component")).drop(
                    "component"
                )
            edges = checkpoint(_deduplicate_edges(edges))

        labels = contractions.pop()
        for mapping in reversed(contractions):
            resolved = lookup_join(
                mapping, labels.toDF("component", "final"), "component", "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return checkpointed(coalesce_for_write(labels))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(priority("a"), priority("b")).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("component"))
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and a positive ``weight``. Scores sum to 1.
    The teleport mass and the full score of dangling nodes (those with no outgoing edges) are
    redistributed uniformly. The L1 error of the result is below ``tolerance``.

    At each checkpoint, scores are rescaled so that the uniform term is 1. Iterations then need no
    global sum, and several can run as one query. Edges stay in place; only scores are shuffled.

    Edges use 2D grid partitioning with one task per cell: the source determines the row and the
    target the column. Each iteration therefore shuffles at most one score per column and one sum
    per row for each node, regardless of its degree, and the edges of a high-degree node are spread
    across a whole row or column.
    """
    edges = checkpointed(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_rows, num_columns = _grid_shape(
        max(parallelism, ceil(edges.count() / _EDGES_PER_CELL))
    )
    num_partitions = num_rows * num_columns
    cell = _hash_bucket("source", num_rows) * num_columns + _hash_bucket(
        "target", num_columns
    )
    edges = edges.select(
        "source", "target", F.col("weight").cast("double"), cell.alias("cell")
    )
    nodes = (
        _build_node_index(edges, num_columns)
        .repartition(num_partitions, "node")
        .persist()
    )
    partitioned_edges = edges.repartitionById(num_partitions, "cell").persist()
    score = F.col("score")
    out_weight = F.col("outgoing")

    def run_iteration(state: DataFrame) -> DataFrame:
        messages = (
            state.withColumn("column", F.explode(index_sequence(num_columns)))
            .filter(F.getbit("used_columns", "column") == 1)
            .select(
                (F.col("first_cell") + F.col("column")).alias("cell"),
                F.col("node").alias("source"),
                (score / out_weight).alias("per_weight"),
            )
            .repartitionById(num_partitions, "cell")
        )
        contributions = (
            partitioned_edges.join(messages.hint("shuffle_hash"), ["cell", "source"])
            .groupBy("cell", "target")
            .agg(F.sum(F.col("weight") * F.col("per_weight")).alias("inflow"))
            .select(F.col("target").alias("node"), "inflow")
            .repartition(num_partitions, "node")
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
        )
        return nodes.join(contributions.hint("shuffle_hash"), "node", "left").select(
            *nodes.columns,
            (1 + damping * F.coalesce("inflow", F.lit(0.0))).alias("score"),
        )

    teleport_mass = F.when(out_weight.isNull(), score).otherwise((1 - damping) * score)
    # Upper bound on the score change from one more exact iteration, which bounds the error.
    residual_expr = F.sum(F.abs(score - F.col("earlier"))) + F.abs(
        F.sum(teleport_mass - 1)
    )
    state = nodes.withColumns({"score": F.lit(1.0), "earlier": F.lit(0.0)})
    try:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            total, uniform_term, residual = state.agg(
                F.sum(score), F.avg(teleport_mass), residual_expr
            ).first()
            if total is None:
                return state.select("node", score)
            if residual < tolerance * total * (1 - damping):
                return state.select("node", (score / total).alias("score"))
            state = state.withColumn("score", score / uniform_term)
            for _ in range(_STEPS_PER_CHECKPOINT - 1):
                state = run_iteration(state)
            state = checkpointed(state)
            previous_scores = state.select("node", score.alias("earlier"))
            state = checkpointed(
                run_iteration(state).join(previous_scores.hint("shuffle_hash"), "node")
            )
    finally:
        partitioned_edges.unpersist()
        nodes.unpersist()
    raise RuntimeError(f"PageRank did not settle within {max_steps} steps")


def _grid_shape(min_cells: int) -> tuple[int, int]:
    """Return the (rows, columns) of a near-square grid with at least ``min_cells`` cells."""
    num_columns = min(isqrt(min_cells), _MAX_GRID_COLUMNS)
    return ceil(min_cells / num_columns), num_columns


def _hash_bucket(endpoint: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(endpoint), endpoint), F.lit(num_buckets)).cast("int")


def _build_node_index(edges: DataFrame, num_columns: int) -> DataFrame:
    """Return each ``node`` with its total ``outgoing`` weight and the grid cells of its out-edges.

    ``first_cell`` is the first cell of the node's grid row, and ``used_columns`` is a bitmask of the
    columns that hold its out-edges. All three values are null for dangling nodes.
    """
    cell = F.col("cell")
    grid_column = F.col("cell") % num_columns
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), "weight", "cell"),
        F.struct(
            F.col("target").alias("node"), *map(F.lit(None).alias, ("weight", "cell"))
        ),
    )
    return checkpointed(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            F.max(cell - grid_column).alias("first_cell"),
            F.bit_or(bit_mask(grid_column)).alias("used_columns"),
        )
    )
