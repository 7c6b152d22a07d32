from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from stammwerk.bom.explosion import explode, material_costs
from stammwerk.bom.graph import BomGraph
from stammwerk.bom.spare_parts import spare_parts
from stammwerk.bom.structure import transitive_where_used
from stammwerk.operators.lineage import materialize
from tests.support import collect_row_multiset, rows, session_conf, measure_shuffle

BOM_LINES_SCHEMA = "mandant int, stueckliste string, element string, menge int"
NUM_SPOKES = 20_000


@pytest.fixture(scope="module")
def pump(frame) -> BomGraph:
    """Build a BOM with a pump that lists its motor twice and a kit that contains a self-referencing part."""
    lines = [
        ("pump", "motor", 1),
        ("pump", "motor", 1),
        ("pump", "screw", 4),
        ("pump", "label", -1),
    ]
    lines += [
        ("motor", "screw", 3),
        ("motor", None, 9),
        ("kit", "loop", 1),
        ("kit", "motor", 1),
        ("loop", "loop", 1),
    ]
    return BomGraph.of(frame(BOM_LINES_SCHEMA, [(1, *line) for line in lines]))


def test_explode_sums_quantities_over_all_paths(pump):
    assert sorted(rows(explode(pump).drop("mandant"))) == [
        ("motor", "screw", 3.0, 1, 1, True),
        ("pump", "label", 0.0, 1, 1, True),
        ("pump", "motor", 2.0, 1, 1, False),
        ("pump", "screw", 10.0, 1, 2, True),
    ]


def test_subassembly_cost_rolls_up_from_components_and_ignores_own_price(frame, pump):
    prices = [
        (1, "screw", Decimal("0.25")),
        (1, "screw", Decimal(0)),
        (1, "screw", Decimal(2)),
        (1, "motor", Decimal(90)),
    ]
    costs_df = material_costs(
        pump,
        frame("mandant int, artikelnummer string, einzelpreis decimal(19,4)", prices),
    )
    assert sorted(rows(costs_df.drop("mandant"))) == [
        ("kit", None, None),
        ("loop", None, None),
        ("motor", 0.75, True),
        ("pump", 2.5, False),
    ]


@pytest.fixture(scope="module")
def wheel(frame) -> BomGraph:
    """Build a product BOM containing a large hub-and-spoke strongly connected component (SCC)."""
    lines = [
        line
        for n in range(NUM_SPOKES)
        for line in (("hub", f"spoke {n}"), (f"spoke {n}", "hub"))
    ]
    lines += [("product", "spoke 7"), ("spoke 8", "screw")]
    return BomGraph.of(
        materialize(frame(BOM_LINES_SCHEMA, [(1, *line, 1) for line in lines]))
    )


def test_where_used_counts_large_scc_without_pairwise_expansion(wheel):
    assert collect_row_multiset(
        transitive_where_used(wheel),
        "direct_assemblies",
        "all_assemblies",
        "end_products",
    ) == {
        (1, NUM_SPOKES + 1, 1): NUM_SPOKES - 1,
        (2, NUM_SPOKES + 1, 1): 1,
        (NUM_SPOKES, NUM_SPOKES + 1, 1): 1,
        (1, NUM_SPOKES + 2, 1): 1,
    }


def test_where_used_shuffles_each_part_assembly_pair_once(spark, frame):
    """Use a synthetic BOM where each module belongs to its own 50 products and each pair of modules shares a part."""
    lines = [
        (f"product {module}/{n}", f"module {module}")
        for module in range(80)
        for n in range(50)
    ]
    lines += [
        (f"module {module}", f"part {pair}")
        for pair in combinations(range(80), 2)
        for module in pair
    ]
    graph = BomGraph.of(
        materialize(frame(BOM_LINES_SCHEMA, [(1, *line, 1) for line in lines]))
    )
    usage_counts = Counter()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, shuffle_conf):
        shuffle_metrics = measure_shuffle(
            spark,
            lambda: usage_counts.update(
                collect_row_multiset(
                    transitive_where_used(graph).drop("mandant", "element")
                )
            ),
        )
    assert usage_counts == {(50, 50, 50): 80, (2, 102, 100): 3160}
    assert 3160 * 102 < shuffle_metrics["rows"] < 1.4 * 3160 * 102


def test_finds_spare_part_reachable_through_large_scc(frame, wheel):
    articles_schema = "mandant int, artikelnummer string, istverkaufsartikel int, istersatzteil int, istverschleissteil int"
    articles_df = frame(
        articles_schema, [(1, "product", -1, 0, 0), (1, "screw", 0, -1, 0)]
    )
    successors_df = frame(
        "mandant int, old_number string, new_number string, status string", []
    )
    assert rows(spare_parts(wheel, articles_df, successors_df)) == [
        (1, "product", "screw", 4, False, "screw")
    ]
