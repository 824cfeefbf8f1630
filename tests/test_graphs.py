"""Test connected components, PageRank and name matching against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from tests.support import assert_rows_equal, run_reference_query
from wardbook.care.queries import doctor_flow_rank, patient_match_candidates
from wardbook.functions.text import WHITE_SPACE
from wardbook.operators import graphs
from wardbook.operators.graphs import connected_components, pagerank
from wardbook.operators.similarity import find_single_edit_pairs


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(2).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((2999, n) for n in range(2000, 2999)),
    ]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001)]
    components = [range(300), range(1000, 1300), range(2000, 3000), range(6000, 6002)]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        [(node, nodes[0]) for nodes in components for node in nodes[1:]],
    )


def exact_pagerank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    size = len(nodes)
    transition = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition.T, np.full(size, 0.15 / size)
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 1},
        {**dict.fromkeys(pairwise(range(12)), 1), (20, 21): 5, (21, 20): 1, (3, 20): 2},
    ],
    ids=["one edge", "chain, dead end and trap"],
)
def test_pagerank_is_within_tolerance(spark, monkeypatch, weights):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 2)
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "source int, target int, weight bigint")
    scores = dict(pagerank(edges).collect())
    assert scores == pytest.approx(exact_pagerank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_doctor_flow_rank(spark, odd_dir):
    visits = run_reference_query(
        "clean_appointments",
        odd_dir,
        "DISTINCT patient_id, appointment_date, appointment_time, doctor_id",
        "WHERE doctor_id != 'Unknown'",
    )
    edges = [
        (a[3], b[3])
        for a, b in pairwise(sorted(visits))
        if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*edges, strict=True)
    )
    scores = exact_pagerank(Counter(edges))

    ranked = doctor_flow_rank(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:3] for row in ranked], [(d, in_degree[d], out_degree[d]) for d in scores]
    )
    assert {row.doctor_id: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-3
    )


@pytest.mark.parametrize("query", [doctor_flow_rank, patient_match_candidates])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_find_single_edit_pairs_matches_brute_force(spark):
    alphabet = "ab\N{GRINNING FACE}"
    texts = sorted(
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    )
    rows = [(1, text) for text in texts] + [(2, "a")]
    assert_rows_equal(
        find_single_edit_pairs(
            spark.createDataFrame(rows, "block int, text string"), ["block"]
        ),
        [(1, a, b) for a, b in combinations(texts, 2) if edit_distance(a, b) == 1],
    )


def brute_force_matches(data_dir):
    patients = run_reference_query(
        "typed_patients", data_dir, "patient_id, born, first_name, last_name"
    )
    patients = sorted(
        (patient_id, birth_date, *(name.strip(WHITE_SPACE).lower() for name in names))
        for patient_id, birth_date, *names in patients
        if None not in (patient_id, birth_date, *names)
    )
    distances = {}
    for a, b in combinations(patients, 2):
        if a[0] != b[0] and a[1] == b[1]:
            distance = edit_distance(a[2], b[2]) + edit_distance(a[3], b[3])
            distances[a[0], b[0]] = min(distance, distances.get((a[0], b[0]), distance))
    return [(*pair, distance) for pair, distance in distances.items() if distance <= 1]
