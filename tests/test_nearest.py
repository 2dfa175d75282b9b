"""Tests comparing the nearest-neighbour join and city agglomerations with brute-force results."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlens.operators.agglomerations import find_agglomerations
from stationlens.operators.box_tree import BoxTree
from stationlens.operators.components import connected_components
from stationlens.operators.nearest import nearest_join, find_nearest_neighbours
from stationlens.session import BROADCAST_TARGETS_KEY
from tests import support
from tests.support import assert_rows_equal, make_df

CITIES_SCHEMA = "city string, lat double, lon double"
TARGETS_SCHEMA = "id bigint, lat double, lon double"

coordinates = st.one_of(st.integers(-3, 3).map(float), st.floats(-180, 180))
point_lists = st.lists(st.tuples(coordinates, coordinates), max_size=120)


def distance(a, b) -> float:
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


def make_skewed_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate duplicate points, a dense cluster, a grid with tied distances, sparse points and two outliers."""
    rng = random.Random(seed)
    samplers = [
        lambda: (10.0, 10.0),
        lambda: (rng.gauss(10, 0.001), rng.gauss(10, 0.001)),
        lambda: (rng.randint(0, 12) / 2, rng.randint(0, 12) / 2),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)] + [
        (seed * 1e4, 0.0),
        (0.0, -179.9),
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(point_lists, point_lists, st.integers(1, 10))
def test_box_tree_matches_brute_force(points, targets, k):
    tree = BoxTree.build(np.array(targets).reshape(-1, 2), np.arange(len(targets)), k)
    actual = list(
        zip(
            *[
                array.tolist()
                for array in tree.nearest(np.array(points).reshape(-1, 2), None)
            ]
        )
    )
    assert actual == [
        (point_index, target_id, dist)
        for point_index, point in enumerate(points)
        for dist, target_id in sorted(
            (distance(point, target), target_id)
            for target_id, target in enumerate(targets)
        )[:k]
    ]


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_join_matches_brute_force(spark, either_size, k):
    cities = [(f"c{i}", *point) for i, point in enumerate(make_skewed_points(1, 400))]
    targets = [(-7 * i, *point) for i, point in enumerate(make_skewed_points(2, 900))]
    joined_df = nearest_join(
        make_df(spark, CITIES_SCHEMA, [*cities, ("unplaced", None, None)]),
        make_df(spark, TARGETS_SCHEMA, targets),
        ["city"],
        "id",
        k,
    )
    expected = [
        (city, rank, target_id, dist)
        for city, *point in cities
        for rank, (dist, target_id) in enumerate(
            sorted((distance(point, target), key) for key, *target in targets)[:k], 1
        )
    ]
    assert_rows_equal(
        joined_df.select("city", "rank", "id", "distance"),
        [*expected, ("unplaced", None, None, None)],
    )


def test_distance_does_not_wrap_at_antimeridian_and_ties_break_by_lowest_id(spark):
    cities_df = make_df(
        spark, CITIES_SCHEMA, [("west", 0.0, -179.0), ("middle", 0.0, 0.0)]
    )
    targets_df = make_df(
        spark,
        TARGETS_SCHEMA,
        [(1, 0.0, 179.0), (2, 0.0, -170.0), (4, 1.0, 0.0), (3, 0.0, 1.0)],
    )
    assert_rows_equal(
        nearest_join(cities_df, targets_df, ["city"], "id").select("city", "id"),
        [("west", 2), ("middle", 3)],
    )


@pytest.mark.parametrize("targets", [2, 100])
def test_distances_round_half_up_regardless_of_broadcast_threshold(spark, targets):
    cities_df = make_df(
        spark,
        CITIES_SCHEMA,
        [("P", 0.0, 0.0), ("A", 0.0, 0.000976563), ("B", 0.0009765625, 0.0)],
    )
    with support.settings(spark, {BROADCAST_TARGETS_KEY: targets}):
        neighbours_df = find_nearest_neighbours(cities_df, "city", 2)
    assert_rows_equal(
        neighbours_df.filter("city = 'P'").select("rank", "neighbour"),
        [(1, "A"), (2, "B")],
    )


def test_nearest_neighbours_exclude_self_matches(spark, beyond_limits):
    cities = {f"c{i}": point for i, point in enumerate(make_skewed_points(3, 300))}
    expected = [
        (city, rank, neighbour)
        for city, point in cities.items()
        for rank, (_, neighbour) in enumerate(
            sorted(
                (round(distance(point, target), 9), name)
                for name, target in cities.items()
                if name != city
            )[:3],
            1,
        )
    ]
    neighbours_df = find_nearest_neighbours(
        make_df(
            spark, CITIES_SCHEMA, [(city, *point) for city, point in cities.items()]
        ),
        "city",
        3,
    )
    assert_rows_equal(neighbours_df.drop("distance"), expected)


def reference_components(nodes, is_adjacent) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for start in nodes:
        if start not in components:
            component, frontier = {start}, [start]
            while frontier:
                current = frontier.pop()
                frontier += (
                    neighbours := [
                        node
                        for node in nodes
                        if node not in component and is_adjacent(current, node)
                    ]
                )
                component.update(neighbours)
            components.update(dict.fromkeys(component, component))
    return components


def test_connected_components_merge_across_single_edge_blocks(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(70)],
        (7, 7),
    ]
    components = reference_components(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    actual_df = connected_components(
        make_df(
            spark,
            "block int, a int, b int",
            [(n, *edge) for n, edge in enumerate(edges)],
        )
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_agglomerations_match_brute_force(spark, either_size):
    rng = random.Random(5)
    points = [
        (rng.uniform(0.7, 1.1), rng.uniform(-0.2, 0.2)) for _ in range(450)
    ] + make_skewed_points(6, 150)
    cities = {f"c{i}": point for i, point in enumerate(points)}
    components = reference_components(
        cities, lambda a, b: round(distance(cities[a], cities[b]), 9) <= 0.02
    )
    actual_df = find_agglomerations(
        make_df(
            spark, CITIES_SCHEMA, [(city, *point) for city, point in cities.items()]
        )
    )
    assert_rows_equal(
        actual_df,
        [
            (city, min(component), len(component))
            for city, component in components.items()
        ],
    )
