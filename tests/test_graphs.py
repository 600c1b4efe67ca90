from __future__ import annotations

import numpy as np
import pytest

from showledger.queries import reports
from showledger.toolkit.graphs import connected_components, page_rank
from tests.support import assert_same_rows, make_df, sorted_rows, run_sql, settings
from tests.workload import recorded_tasks


def solve_page_rank(edges: list[tuple]) -> list[tuple]:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return list(zip(nodes, scores.tolist()))


def test_title_centrality_matches_exact_page_rank(spark, small_dataset):
    edges = sorted_rows(run_sql(small_dataset, "SELECT * FROM title_moves"))
    assert_same_rows(
        reports.title_centrality(spark, small_dataset), solve_page_rank(edges)
    )


def test_title_centrality_handles_skewed_titles(spark, awkward_dataset, large_tables):
    edges = sorted_rows(run_sql(awkward_dataset, "SELECT * FROM title_moves"))
    assert_same_rows(
        reports.title_centrality(spark, awkward_dataset), solve_page_rank(edges)
    )


def test_title_centrality_is_empty_without_transitions(spark, empty_dataset):
    assert reports.title_centrality(spark, empty_dataset).isEmpty()


def test_page_rank_handles_sink_and_source_nodes(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "b", 1)]
    edges += [("b", "sink", 9), ("source", "other sink", 1)]
    scores = page_rank(
        make_df(spark, "source string, target string, weight long", edges)
    )
    assert_same_rows(scores, solve_page_rank(edges))


def test_page_rank_raises_if_not_converged(spark):
    periodic_edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)]
    with pytest.raises(RuntimeError, match="did not settle"):
        page_rank(
            make_df(spark, "source string, target string, weight long", periodic_edges),
            max_steps=8,
        )


def test_page_rank_iteration_shuffle_scales_with_nodes_not_edges(spark, tmp_path):
    edges = [(a, b, 1 + a * b % 7) for a in range(200) for b in range(200) if a != b]
    graph = make_df(spark, "source long, target long, weight long", edges)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf), recorded_tasks(spark, tmp_path) as tasks:
        scores = page_rank(graph)
    assert_same_rows(scores, solve_page_rank(edges))
    assert sum(task.rows_sent for task in tasks) < 2 * len(edges)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    labels = connected_components(
        make_df(spark, "a long, b long", [*chain, *star, (7000, 7000)])
    )
    nodes_by_component = {}
    for node, component in labels.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(301)],
        [*range(1000, 1300)],
    ]
