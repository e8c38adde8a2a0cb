"""Tests for multi-level bill of materials (BOM) analysis."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import pairwise

import pytest

from lakemill.bom import analysis, sql
from tests.support.compare import assert_rows, by_name
from tests.support.lakes import make_records, write_lake

ANALYSES = [
    (analysis.bom_explosion, sql.EXPLOSION_SQL),
    (analysis.bom_where_used, sql.WHERE_USED_SQL),
    (analysis.bom_low_level_codes, sql.LOW_LEVEL_CODES_SQL),
    (analysis.bom_cycles, sql.LOOPS_SQL),
    (analysis.bom_weight_rollup, sql.WEIGHT_ROLLUP_SQL),
    (analysis.bom_lead_times, sql.LEAD_TIMES_SQL),
]


def make_bom_sources(edges):
    """Build approved BOM headers and lines from a mapping of (assembly, component) to quantity."""
    return {
        "tibom300": make_records(
            "bmdl mitm", *((parent, parent) for parent, _ in edges), bmrv="1", bmst=20
        ),
        "tibom310": make_records(
            "bmdl sitm qana",
            *((*edge, quantity) for edge, quantity in edges.items()),
            bmrv="1",
        ),
    }


def generate_random_bom_edges():
    """Generate edges for 40 small random item families, many with cycles, shared components or self-loops."""
    rng = random.Random(3)
    quantities = [Decimal(text) for text in ("0", "0.333333", "1", "2.5")]
    return {
        (
            f"{family}{rng.choice('abcdefg')}",
            f"{family}{rng.choice('abcdefg')}",
        ): rng.choice(quantities)
        for family in range(40)
        for _ in range(rng.randrange(4, 12))
    }


@pytest.fixture(scope="module")
def tangled_lake_dir(tmp_path_factory):
    edges = generate_random_bom_edges()
    weights = make_records(
        "item wght",
        *((child, quantity or None) for (_, child), quantity in edges.items()),
    )
    operations = (
        (parent, str(n % 2), n % 3, quantity)
        for n, ((parent, _), quantity) in enumerate(edges.items())
    )
    routings = make_records("mitm rorv opno rutm", *operations, prtm=5)
    sources = {**make_bom_sources(edges), "tcibd001": weights, "tirou401": routings}
    return write_lake(tmp_path_factory.mktemp("tangled"), sources)


@pytest.mark.parametrize(("query", "expected"), ANALYSES, ids=by_name)
def test_analysis_matches_reference_sql(
    check_against_sql, tangled_lake_dir, query, expected
):
    check_against_sql(query, expected, tangled_lake_dir)


def test_cycle_detection_excludes_items_between_two_cycles(spark, make_lake):
    edge_template = ["ab", "ba", "bx", "xc", "cd", "dc"]
    edges = {
        (f"{family}{parent}", f"{family}{child}"): 1
        for family in range(30)
        for parent, child in edge_template
    }
    cycles_df = analysis.bom_cycles(spark, make_lake(**make_bom_sources(edges)).path)
    members = ["aa", "ba", "cc", "dc"]
    assert_rows(
        cycles_df,
        *(
            (f"{n}{item}", f"{n}{min_item}", 2, False)
            for n in range(30)
            for item, min_item in members
        ),
    )


def test_cycle_detection_finds_all_items_in_long_cycle(spark, make_lake):
    items = [f"{number:03d}" for number in range(300)]
    cycles_df = analysis.bom_cycles(
        spark,
        make_lake(**make_bom_sources(dict.fromkeys(pairwise([*items, "000"]), 1))).path,
    )
    assert_rows(cycles_df, *((item, "000", 300, False) for item in items))


def test_where_used_counts_each_assembly_once_by_shortest_path(spark, make_lake):
    edges = dict.fromkeys(
        [
            ("bike", "wheel"),
            ("cart", "wheel"),
            ("wheel", "hub"),
            ("hub", "nut"),
            ("bike", "nut"),
        ],
        1,
    )
    where_used_df = analysis.bom_where_used(
        spark, make_lake(**make_bom_sources(edges)).path
    )
    assert_rows(
        where_used_df, ("wheel", 2, 2, 2, 1), ("hub", 1, 3, 2, 2), ("nut", 2, 4, 2, 3)
    )


def test_where_used_handles_large_cycle_with_many_cross_edges(spark, make_lake):
    offsets = [1, 2, 5, 10, 20, 50, 100, 200, 500]
    edges = {
        (str(item), str((item + offset) % 1000)): 1
        for item in range(1000)
        for offset in offsets
    }
    visited, max_depth = {0}, 0
    while len(visited) < 1000:
        visited, max_depth = (
            visited
            | {(item + offset) % 1000 for item in visited for offset in offsets},
            max_depth + 1,
        )
    where_used_df = analysis.bom_where_used(
        spark, make_lake(**make_bom_sources(edges)).path
    )
    assert_rows(
        where_used_df,
        *((str(item), len(offsets), 999, 0, max_depth) for item in range(1000)),
    )


def test_lead_time_adds_longest_component_lead_time_to_latest_routing(spark, make_lake):
    operations = [
        ("bike", "1", 90, 9),
        ("bike", "2", 10, 5),
        ("wheel", "1", 4, 3),
        ("frame", "1", 20, 10),
    ]
    edges = dict.fromkeys([("bike", "wheel"), ("bike", "frame"), ("wheel", "spoke")], 2)
    lake = make_lake(
        **make_bom_sources(edges),
        tirou401=make_records("mitm rorv prtm rutm", *operations, opno=10),
    )
    assert_rows(
        analysis.bom_lead_times(spark, lake.path), ("bike", 15, 45), ("wheel", 7, 7)
    )


def test_net_requirements_match_recursive_reference(spark, make_lake):
    rng = random.Random(5)
    edges = generate_random_bom_edges()
    items = sorted({item for edge in edges for item in edge}) + ["without a bill"]
    demand = Counter({item: rng.randrange(1, 20) for item in items[::-3]})
    stock = Counter({item: rng.randrange(1, 8) for item in items[::2]})
    parents = defaultdict(list)
    for parent, child in edges:
        parents[child].append(parent)

    def find_ancestors(item):
        ancestors = set(parents[item])
        while (
            frontier := {
                parent for ancestor in ancestors for parent in parents[ancestor]
            }
            - ancestors
        ):
            ancestors |= frontier
        return ancestors

    @cache
    def get_gross_requirement(item):
        dependent_demand = (
            get_net_requirement(parent) * edges[parent, item]
            for parent in parents[item]
            if item not in find_ancestors(parent)
        )
        return demand[item] + sum(
            quantity.quantize(Decimal("0.000001"), ROUND_HALF_UP)
            for quantity in dependent_demand
        )

    def get_net_requirement(item):
        return max(get_gross_requirement(item) - stock[item], 0)

    partially_delivered_lines = (
        make_records(
            "item qoor",
            *((item, quantity + 2) for item, quantity in demand.items()),
            qidl=1,
        )
        * 2
    )
    ignored_lines = make_records(
        "item qoor qidl", (None, 5, None), (items[0], 5, 9), orno="other"
    )
    lots = make_records("item qhnd", *stock.items(), (items[0], -4), (items[1], None))
    lake = make_lake(
        **make_bom_sources(edges),
        tdsls401=partially_delivered_lines + ignored_lines,
        whinr140=lots,
    )
    assert_rows(
        analysis.multilevel_net_requirements(spark, lake.path),
        *(
            (item, get_gross_requirement(item), stock[item], get_net_requirement(item))
            for item in items
            if get_gross_requirement(item) > 0
        ),
    )
