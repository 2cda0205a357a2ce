"""Tests for spatial joins and the operators built on them, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import make_fields_df, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql
from tests.plain import geometry
from tests.plain.geometry import box_wkt
from verdance.operators.spatial import cell_cover, coverage, field_topology
from verdance.operators.spatial.shapes import SHAPE_COLUMNS, live_fields, with_shapes
from verdance.operators.spatial.spatial_join import BoxIndex, ZoneIndex
from verdance.queries import fields as field_queries
from verdance.queries.common_sql import INTERSECTIONS
from verdance.sources.tables import read_input


def make_random_polygons(
    seed: int, count: int, span: int, size: int, step: float = 0.1
) -> dict[int, str]:
    """Generate valid random WKT polygons on a coarse decimal grid, so many touch at a single point or along an edge."""
    rng, polygons = random.Random(seed), {}
    while len(polygons) < count:
        left, bottom = rng.randrange(-span, span), rng.randrange(-span, span)
        vertices = [
            (left + rng.randrange(size), bottom + rng.randrange(size))
            for _ in range(rng.randrange(3, 7))
        ]
        wkt = geometry.to_wkt(
            [
                [
                    [
                        (round(x * step, 6), round(y * step, 6))
                        for x, y in vertices + vertices[:1]
                    ]
                ]
            ]
        )
        if geometry.is_valid(geometry.parse_wkt(wkt)):
            polygons[len(polygons) - 5] = wkt
    return polygons


def wkt_to_trapezoids(wkt: str) -> list:
    if wkt.startswith("POINT"):
        return [[tuple(map(Fraction, wkt[6:-1].split()))]]
    return geometry.decompose_into_trapezoids(geometry.parse_wkt(wkt))


def expected_overlaps(geoms: dict, layers: dict) -> list[tuple]:
    shapes = {
        key: shape for key, wkt in geoms.items() if (shape := geometry.parse_wkt(wkt))
    }
    areas = {key: geometry.intersection_area(shape) for key, shape in shapes.items()}
    axes = {
        key: list(zip(*(v for rings in shape for ring in rings for v in ring)))
        for key, shape in shapes.items()
    }
    bounds = {
        key: [(float(min(axis)), float(max(axis))) for axis in coords]
        for key, coords in axes.items()
    }
    rows = []
    for a, b in combinations(sorted(shapes), 2):
        if all(
            range_a[0] < range_b[1] and range_b[0] < range_a[1]
            for range_a, range_b in zip(bounds[a], bounds[b])
        ):
            overlap_area = geometry.intersection_area(shapes[a], shapes[b])
            min_area = min(areas[a], areas[b])
            if overlap_area > min_area / 100:
                rows.append(
                    (
                        a,
                        b,
                        float(overlap_area),
                        float(overlap_area / min_area),
                        layers.get(a) == layers.get(b),
                    )
                )
    return rows


@pytest.mark.parametrize("bin_degrees", [0.3, 0.5, 2.0])
def test_zone_join_returns_exactly_the_intersecting_shapes(spark, bin_degrees):
    zones = make_random_polygons(1, 14, span=12, size=30)
    zones[100] = "POLYGON((-2 -2,3 -2,3 3,-2 3,-2 -2),(-1 -1,2 -1,2 2,-1 2,-1 -1))"
    rng = random.Random(2)
    points = {
        1000 + n: f"POINT({rng.randrange(-15, 30) / 10} {rng.randrange(-15, 30) / 10})"
        for n in range(150)
    }
    shapes = (
        make_random_polygons(3, 120, span=20, size=5)
        | make_random_polygons(4, 5, span=20, size=60)
        | points
    )
    joined_df = ZoneIndex(
        table(spark, "zone int, geom string", zones.items()), bin_degrees
    ).met_by(
        with_shapes(make_fields_df(spark, shapes)).select("field_id", *SHAPE_COLUMNS)
    )
    zone_trapezoids = {key: wkt_to_trapezoids(wkt) for key, wkt in zones.items()}
    expected = [
        (key, zone)
        for key, wkt in shapes.items()
        for zone in zone_trapezoids
        if geometry.convex_pieces_intersect(
            wkt_to_trapezoids(wkt), zone_trapezoids[zone]
        )
    ]
    assert collect_sorted_rows(
        joined_df.select("field_id", "zone").distinct()
    ) == sorted(expected)


def test_field_countries_handles_edge_cases(spark):
    country_wkt = "MULTIPOLYGON(((0 0,10 0,10 10,0 10,0 0),(2 2,6 2,6 6,2 6,2 2)),((20 0,21 0,21 1,20 0)))"
    countries = [
        ("XA", "EU", country_wkt),
        ("XA", "EU", country_wkt),
        ("XA", "AF", box_wkt(9, 9, 12, 12)),
    ]
    countries += [
        ("XE", None, box_wkt(4, 4, 5, 5)),
        (None, "EU", box_wkt(-9, -9, 30, 30)),
        ("XN", "EU", None),
    ]
    shapes = {
        1: box_wkt(-1, -1, 0, 0),
        2: box_wkt(2.5, 2.5, 3, 3),
        3: box_wkt(4.2, 4.2, 4.4, 4.4),
        4: box_wkt(-1, 7, 11, 7.5),
        5: box_wkt(19, -1, 22, 2),
        6: "POLYGON((-3 1,-2 1,5 1,-2 1,-2 2,-3 1))",
        7: box_wkt(4.5, 4.5, 9.5, 9.5),
    }
    result_df = coverage.field_countries(
        live_fields(make_fields_df(spark, shapes)), table(spark, "countries", countries)
    )
    assert collect_sorted_rows(result_df) == [
        (1, "XA", "EU", 1),
        (2, "none", None, 0),
        (3, "XE", None, 1),
        (4, "XA", "EU", 1),
        (5, "XA", "EU", 1),
        (6, "none", None, 0),
        (7, "XA", "AF", 2),
        (7, "XE", None, 2),
    ]


def test_persisted_zone_index_is_rebuilt_only_when_layer_changes(spark, tmp_path):
    shapes_df = live_fields(
        make_fields_df(spark, {1: box_wkt(1, 1, 2, 2), 2: box_wkt(7, 7, 8, 8)})
    ).select("field_id", *SHAPE_COLUMNS)
    west = ("west", box_wkt(0, 0, 3, 3))
    east = ("east", box_wkt(6, 6, 9, 9))

    def get_matches_and_table_count(*zone_rows: tuple) -> tuple[list, int]:
        zone_index = ZoneIndex(
            table(spark, "zone string, geom string", zone_rows), store_dir=str(tmp_path)
        )
        return collect_sorted_rows(
            zone_index.met_by(shapes_df).select("field_id", "zone").distinct()
        ), len([*tmp_path.rglob("_SUCCESS")])

    assert (
        get_matches_and_table_count(west, east)
        == get_matches_and_table_count(east, west)
        == ([(1, "west"), (2, "east")], 1)
    )
    assert get_matches_and_table_count(west, ("east", west[1])) == (
        [(1, "east"), (1, "west")],
        2,
    )


def test_bbox_join_returns_each_pair_once_for_all_box_sizes(spark):
    rng = random.Random(5)

    def make_random_bbox(key: int) -> tuple:
        x = rng.randrange(-40, 40) / 2048
        y = rng.randrange(-40, 40) / 2048
        size = rng.choice([0, 1, 4, 9, 99, 10**6])
        return key, x, y, x + size / 2048, y + size / 4096

    def intersects(a: tuple, b: tuple) -> bool:
        return a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]

    left = [make_random_bbox(n) for n in range(150)]
    right = [make_random_bbox(n) for n in range(90)]
    schema = "key int, xmin double, ymin double, xmax double, ymax double"
    left_index = BoxIndex(table(spark, schema, left))
    right_index = BoxIndex(table(spark, schema, right))
    joined_df = left_index.join(right_index).selectExpr("a.key AS a", "b.key AS b")
    assert collect_sorted_rows(joined_df) == [
        (a[0], b[0]) for a in left for b in right if intersects(a, b)
    ]
    self_joined_df = left_index.neighbours("key").selectExpr(
        "least(a.key, b.key)", "greatest(a.key, b.key)"
    )
    assert collect_sorted_rows(self_joined_df) == [
        (a[0], b[0]) for a, b in combinations(left, 2) if intersects(a, b)
    ]


def test_overlapping_fields_on_random_and_duplicate_polygons(spark):
    geoms = make_random_polygons(6, 70, span=12, size=7, step=0.001)
    geoms |= {200 + n: geoms[0] for n in range(3)} | {
        300: "POLYGON((0 0,0.01 0.01,0.01 0,0 0.01,0 0))"
    }
    overlaps_df = field_topology.overlapping_fields(
        live_fields(make_fields_df(spark, geoms))
    )
    assert_same_rows(overlaps_df, expected_overlaps(geoms, {}))


def test_overlapping_fields_on_input_dataset(spark, data_dir):
    active_df = read_input(spark, data_dir, "field_shapes").filter(
        "layer <> 'points' AND deleted = 'F'"
    )
    expected = expected_overlaps(
        dict(collect_sorted_rows(active_df, "field_id", "geom")),
        dict(collect_sorted_rows(active_df, "field_id", "layer")),
    )
    assert_same_rows(field_queries.overlapping_fields(spark, data_dir), expected)


@pytest.mark.parametrize("step", [0.01, 1.0])
def test_field_blocks_match_connected_components(spark, step):
    geoms = make_random_polygons(7, 110, span=16, size=6, step=step)
    geoms[500] = geoms[3]
    trapezoids = {key: wkt_to_trapezoids(wkt) for key, wkt in geoms.items()}
    blocks = geometry.components(
        trapezoids,
        [
            (a, b)
            for a, b in combinations(trapezoids, 2)
            if geometry.convex_pieces_intersect(trapezoids[a], trapezoids[b])
        ],
    )
    assert max(map(len, blocks)) > 10 and min(map(len, blocks)) == 1
    blocks_df = field_topology.field_blocks(live_fields(make_fields_df(spark, geoms)))
    assert collect_sorted_rows(blocks_df) == sorted(
        (key, min(block), len(block)) for block in blocks for key in block
    )


def test_dense_cluster_of_distinct_fields_avoids_pairwise_comparison(spark):
    rng = random.Random(9)
    corners = [
        (round(rng.uniform(0, 0.001), 6), round(rng.uniform(0, 0.001), 6))
        for _ in range(30_000)
    ]
    geoms = {
        n: box_wkt(x, y, x + 0.002, y + 0.002)
        for n, (x, y) in enumerate([*corners, (1, 1)])
    }
    blocks_df = (
        field_topology.field_blocks(live_fields(make_fields_df(spark, geoms)))
        .drop("field_id")
        .distinct()
    )
    assert collect_sorted_rows(blocks_df) == [(0, 30_000), (30_000, 1)]


def make_jittered_polygons(vertices: list[tuple], count: int, seed: int) -> list[str]:
    """Generate WKT copies of a polygon, each shifted by up to 0.0001 degrees per axis. Vertices are in millidegrees."""
    rng = random.Random(seed)
    offsets = [(rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for _ in range(count)]
    rings = (
        [(round((x + dx) / 1000, 9), round((y + dy) / 1000, 9)) for x, y in vertices]
        for dx, dy in offsets
    )
    return [geometry.to_wkt([[ring + ring[:1]]]) for ring in rings]


def test_nearby_disjoint_clusters_avoid_pairwise_comparison(spark, monkeypatch):
    lower_triangle = [(0, 0), (10, 0), (0, 10)]
    upper_triangle = [(10.3, 0), (10.3, 10), (0.3, 10)]
    geoms = dict(
        enumerate(
            make_jittered_polygons(lower_triangle, 5000, 1)
            + make_jittered_polygons(upper_triangle, 5000, 2)
        )
    )
    comparison_counts = []
    original_fn = field_topology._meeting

    def count_comparisons(candidates_df):
        comparison_counts.append(
            candidates_df.filter("seeks").count()
            * candidates_df.filter("NOT seeks").count()
        )
        return original_fn(candidates_df)

    monkeypatch.setattr(field_topology, "_meeting", count_comparisons)
    blocks_df = (
        field_topology.field_blocks(live_fields(make_fields_df(spark, geoms)))
        .drop("field_id")
        .distinct()
    )
    assert (
        collect_sorted_rows(blocks_df) == [(0, 5000), (5000, 5000)]
        and sum(comparison_counts) < 30 * 5000
    )


@pytest.mark.parametrize(
    ("reach", "blocks"), [(8.5, [(0, 301), (301, 300)]), (9.0, [(0, 601)])]
)
def test_single_touching_pair_merges_interlocking_clusters(spark, reach, blocks):
    def make_t_shape(tip_x: float) -> list[tuple]:
        return [
            (0, 0),
            (2, 0),
            (2, 4),
            (tip_x, 4),
            (tip_x, 6),
            (2, 6),
            (2, 10),
            (0, 10),
        ]

    def make_u_shape(notch_x: float) -> list[tuple]:
        return [
            (3, 0),
            (16, 0),
            (16, 10),
            (3, 10),
            (3, 7),
            (notch_x, 7),
            (notch_x, 3),
            (3, 3),
        ]

    def to_unjittered_wkt(vertices: list[tuple]) -> str:
        return geometry.to_wkt(
            [[[(x / 1000, y / 1000) for x, y in vertices + vertices[:1]]]]
        )

    polygons = [
        *make_jittered_polygons(make_t_shape(8.5), 300, 1),
        to_unjittered_wkt(make_t_shape(reach)),
    ]
    polygons += [
        *make_jittered_polygons(make_u_shape(9.2), 299, 2),
        to_unjittered_wkt(make_u_shape(9)),
    ]
    blocks_df = field_topology.field_blocks(
        live_fields(make_fields_df(spark, dict(enumerate(polygons))))
    )
    assert collect_sorted_rows(blocks_df.drop("field_id").distinct()) == blocks


def test_pairs_from_skewed_bin_are_balanced_across_partitions(spark):
    geoms = dict(enumerate(make_jittered_polygons([(1, 1), (3, 1), (2, 3)], 2000, 3)))
    pairs_df = BoxIndex(
        live_fields(make_fields_df(spark, geoms)).select("field_id", *SHAPE_COLUMNS)
    ).neighbours("field_id")
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and len(partition_sizes) >= 8
        and max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)
    )


def test_geometries_are_duplicates_only_if_type_and_coordinates_match(spark):
    ring = "(0 0,2 0,0 2,0 0)"
    geoms = [
        f"POLYGON({ring})",
        "polygon ((-0.0 0, 2e0 0, 0 2.00, 0 0))",
        f"MULTIPOLYGON(({ring}))",
    ]
    geoms += ["POLYGON((2 0,0 2,0 0,2 0))", box_wkt(7, 7, 8, 8), None]
    field_rows = [
        (n, ("sites", "production_fields")[n % 2], "F", None, geom)
        for n, geom in enumerate(geoms)
    ]
    countries_df = table(
        spark,
        "countries",
        [("XA", "EU", box_wkt(1, 1, 5, 5))] * 2 + [("XB", "AF", box_wkt(6, 6, 9, 9))],
    )
    aoi_df = coverage.area_of_interest(
        live_fields(table(spark, "field_shapes", field_rows)),
        countries_df,
        coverage.Region("EU"),
    )
    assert collect_sorted_rows(aoi_df.drop("geom")) == [
        (0, 2, 2, 2.0),
        (2, 1, 1, 2.0),
        (3, 1, 1, 2.0),
    ]


def test_area_of_interest_deduplicates_geometries(spark, data_dir):
    region_fields = run_sql(
        data_dir,
        f"""WITH {INTERSECTIONS} SELECT DISTINCT field_id, layer, geom FROM field_shapes JOIN in_country USING (field_id)
            WHERE continent IN ('EU', 'SA')""",
    )
    groups = defaultdict(list)
    for field_id, layer, geom in collect_sorted_rows(region_fields):
        groups["MULTI" in geom, str(geometry.parse_wkt(geom))].append(
            (field_id, layer, geom)
        )
    expected = [
        (
            rows[0][0],
            len(rows),
            len({row[1] for row in rows}),
            float(geometry.intersection_area(geometry.parse_wkt(rows[0][2]))),
        )
        for rows in groups.values()
    ]
    assert_same_rows(field_queries.build_area_of_interest(spark, data_dir), expected)


def assert_valid_cover(field_cells: list[tuple], cover: list[tuple]) -> None:
    for system in {row[1] for row in field_cells}:
        fields_by_cell = defaultdict(set)
        for field_id, _, cell in (row for row in field_cells if row[1] == system):
            fields_by_cell[cell].add(field_id)
        fields_to_cover = set().union(*fields_by_cell.values())
        selected_cells = {
            cell: n_fields for grid, cell, n_fields in cover if grid == system
        }
        assert selected_cells == {
            cell: len(fields_by_cell[cell]) for cell in selected_cells
        }
        assert (
            set().union(*(fields_by_cell[cell] for cell in selected_cells))
            == fields_to_cover
        )
        assert all(
            fields_by_cell[cell].difference(
                *(fields_by_cell[other] for other in selected_cells if other != cell)
            )
            for cell in selected_cells
        )
        greedy_cover = set()
        while fields_to_cover:
            greedy_cover.add(
                best_cell := min(
                    fields_by_cell,
                    key=lambda cell: (
                        -len(fields_by_cell[cell] & fields_to_cover),
                        cell,
                    ),
                )
            )
            fields_to_cover -= fields_by_cell[best_cell]
        assert set(selected_cells) <= greedy_cover


def compute_cell_cover(spark, field_cells: list[tuple]) -> list[tuple]:
    field_cells_df = table(
        spark, "field_id bigint, grid_system string, cell_id string", field_cells
    )
    cells_col = F.sort_array(F.collect_set(F.struct("grid_system", "cell_id"))).alias(
        "cells"
    )
    return collect_sorted_rows(
        cell_cover.minimal_cell_cover(field_cells_df.groupBy("field_id").agg(cells_col))
    )


def test_cell_cover_solves_long_chain_of_ties_in_one_pass(spark, monkeypatch):
    materialize_spy = Mock(wraps=cell_cover.materialize_and_measure)
    monkeypatch.setattr(cell_cover, "materialize_and_measure", materialize_spy)
    field_cells = [
        (n, "wrs", f"183{row:03d}") for n in range(200) for row in (n, n + 1)
    ]
    assert_valid_cover(field_cells, compute_cell_cover(spark, field_cells))
    assert sum("n_open" in call.kwargs for call in materialize_spy.call_args_list) == 1


def test_cell_cover_matches_greedy_set_cover_without_redundant_cells(spark):
    rng = random.Random(8)
    field_cells = [
        (n, "wrs", f"{cell:03d}")
        for n in range(300)
        for cell in rng.sample(range(n // 8, n // 8 + 5), 3)
    ]
    field_cells += [
        (n, "mgrs", cell)
        for cell, field_ids in dict(a=[1, 2, 3, 4], b=[0, 1, 2], c=[3, 4, 5]).items()
        for n in field_ids
    ]
    cover = compute_cell_cover(spark, field_cells)
    assert_valid_cover(field_cells, cover)
    assert [cell for system, cell, _ in cover if system == "mgrs"] == ["b", "c"]


def test_cell_cover_on_input_dataset(spark, data_dir):
    field_cells = run_sql(
        data_dir,
        f"WITH {INTERSECTIONS} SELECT field_id, grid_system, cell_id FROM in_cell WHERE is_field",
    )
    assert_valid_cover(
        collect_sorted_rows(field_cells),
        collect_sorted_rows(field_queries.small_cell_cover(spark, data_dir)),
    )
