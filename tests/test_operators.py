"""Test generic operators against native Spark or brute-force references, using random and skewed data."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tests.brute_force import edit_distance, least_connected
from tests.building import create_df, values
from wardhouse.model import Table
from wardhouse.operators import joins, sequences, similarity
from wardhouse.operators.constraints import (
    ConstraintViolation,
    count_violations,
    verify_constraints,
)
from wardhouse.operators.graphs import connected_components, find_reachable_nodes
from wardhouse.operators.keys import with_surrogate_keys
from wardhouse.operators.quantiles import compute_exact_quantiles
from wardhouse.operators.rows import get_last_row_per_key, update_from, update_where
from wardhouse.operators.sequences import SegmentedWindow
from wardhouse.operators.versions import build_versions_ignoring_nulls
from wardhouse.runtime import checkpoint


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with key 0 in a third of the rows, a null key in a sixth, and about 25% null values."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 199 END AS key",
        "id",
        "if(pmod(hash(id), 4) = 0, NULL, hash(id) % 50) AS value",
    )


def largest_task_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(F.hash(*df.columns) % 2))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, as_if_huge, how):
    df = create_skewed_df(spark, 600)
    lookup_df = spark.range(0, 199, 2).selectExpr("id AS key", "id * 10 AS detail")
    assert values(joins.lookup_join(df, lookup_df, "key", how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    df = create_skewed_df(spark, 200_000)
    lookup_df = spark.range(199).selectExpr("id AS key", "id AS detail")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(joins.lookup_join(df, lookup_df, "key")) < 0.15


def test_fits_broadcast_respects_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(1000))


@pytest.mark.parametrize(
    "stretch_rows, most_cuts", [(10**6, 8000), (1, 8000), (7, 8000), (2, 10)]
)
def test_segmented_window_matches_native_window_for_any_boundaries(
    spark, monkeypatch, stretch_rows, most_cuts
):
    monkeypatch.setattr(sequences, "STRETCH_ROWS", stretch_rows)
    monkeypatch.setattr(sequences, "MOST_CUTS", most_cuts)
    df = create_skewed_df(spark, 500)
    value_col = col("value")
    id_col = col("id")
    by_key = Window.partitionBy("key")
    ordered = by_key.orderBy("id")
    preceding = ordered.rowsBetween(Window.unboundedPreceding, -1)
    following = ordered.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "previous": (sequences.previous(id_col), lag(id_col).over(ordered)),
        "following": (sequences.following(id_col), lead(id_col).over(ordered)),
        "last_before": (
            sequences.last_before(value_col),
            last(value_col, True).over(preceding),
        ),
        "first_after": (
            sequences.first_after(value_col),
            first(value_col, True).over(following),
        ),
        "max_before": (
            sequences.max_before(value_col),
            F.max(value_col).over(preceding),
        ),
        "sum_before": (
            sequences.sum_before(value_col),
            coalesce(F.sum(value_col).over(preceding), lit(0)),
        ),
        "row_number": (sequences.row_number(), row_number().over(ordered)),
        "total": (sequences.total(value_col), F.sum(value_col).over(by_key)),
        "least": (sequences.least(value_col), F.min(value_col).over(by_key)),
    }
    scanned = SegmentedWindow.of(df, ["key"], ["id"]).scan(
        **{name: scan for name, (scan, _) in cases.items()}
    )
    assert values(scanned.rows) == values(
        df.withColumns({name: native for name, (_, native) in cases.items()})
    )


def test_segmented_window_distributes_hot_key_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(sequences, "STRETCH_ROWS", 1000)
    numbered = SegmentedWindow.of(
        create_skewed_df(spark, 200_000), ["key"], ["id"]
    ).scan(number=sequences.row_number())
    assert largest_task_share(numbered.rows) < 0.15


def test_quantiles_are_exact(spark, as_if_huge):
    rng = random.Random(3)
    groups = {
        "single": [5],
        "equal": [7] * 20,
        "dense": [10**8 + rng.randrange(500) for _ in range(203)],
        None: [rng.randrange(-(10**6), 10**6) for _ in range(150)],
    }
    rows = [
        (key, Decimal(cents) / 100) for key, group in groups.items() for cents in group
    ]
    rows = create_df(
        spark,
        "key string, value decimal(10,2)",
        *rows,
        ("single", None),
        ("only nulls", None),
    )
    probs = {
        f"q{n}": Decimal(prob) for n, prob in enumerate(("0", "0.25", "0.95", "1"))
    }

    def quantile(group, prob):
        ordered, (index, fraction) = sorted(group), divmod(prob * (len(group) - 1), 1)
        lower = ordered[int(index)]
        upper = ordered[int(index) + bool(fraction)]
        return (lower + (upper - lower) * fraction) / 100

    actual = {
        key: quantiles
        for key, *quantiles in compute_exact_quantiles(
            rows, ["key"], "value", probs
        ).collect()
    }
    assert actual == {
        key: [quantile(group, prob) for prob in probs.values()]
        for key, group in groups.items()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = {
        node: root for node, root in least_connected(edges).items() if node != root
    }
    assert values(
        connected_components(create_df(spark, "node int, other int", *edges))
    ) == sorted(expected.items())


def test_find_reachable_nodes_follows_edges_transitively(spark):
    edges = create_df(
        spark, "node int, next int", *((node, node + 3) for node in range(40))
    )
    assert values(find_reachable_nodes(create_df(spark, "node int", (1,)), edges)) == [
        (node,) for node in range(1, 41, 3)
    ]


@pytest.mark.parametrize("crowd", [10**6, 1], ids=["split once", "split to the end"])
def test_similar_pairs_match_brute_force_within_edit_distance_two(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "TILE_IDS", 2)
    rng = random.Random(7)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "é", "😀"])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = (0, 1, 2, 3, 4, 5, 9, 14, 38, 39, 40, 41, 60)
    originals = ["".join(rng.choices("abcdé😀", k=length)) for length in lengths]
    texts = [
        (str(block // 2), add_typos(text))
        for block, text in enumerate(originals)
        for _ in range(25)
    ]
    records = [(record_id, *text) for record_id, text in enumerate(texts)]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    actual = similarity.find_similar_pairs(
        create_df(spark, "id int, block string, text string", *records)
    )
    assert values(actual) == [pair for pair in distances if pair[2] <= 2]


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(9)
    original_compare = similarity._compared
    candidate_counts = []
    suffixes = [
        "".join(rng.choices("abcdefghij", k=rng.randrange(9, 12))) for _ in range(500)
    ]
    suffixes += [suffix[1:] + "x" for suffix in suffixes[:20]]
    names = [f"unidentified emergency patient of ward {suffix}" for suffix in suffixes]

    def compare_spy(entries):
        bucket_counts = entries.groupBy("bucket").agg(
            expr("count_if(indexed) * count_if(NOT indexed)").alias("pairs")
        )
        candidate_counts.append(bucket_counts.agg(F.sum("pairs")).first()[0])
        return original_compare(entries)

    monkeypatch.setattr(similarity, "_compared", compare_spy)
    records = create_df(spark, "id int, text string", *enumerate(names)).withColumn(
        "block", lit("one")
    )
    all_pairs = records.join(
        records.toDF("other_id", "other_text", "block"), "block"
    ).where("id < other_id")
    expected = all_pairs.selectExpr(
        "id", "other_id", "levenshtein(text, other_text) AS edits"
    ).where("edits <= 2")
    assert values(similarity.find_similar_pairs(records)) == values(expected) != []
    assert candidate_counts[0] < 20 * len(names)


def test_signatures_and_ids_are_not_broadcast_even_for_small_files(spark):
    records = [
        (record_id, str(max(record_id // 2, 15)), f"name {record_id * 37}")
        for record_id in range(60)
    ]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    actual = similarity.find_similar_pairs(
        create_df(spark, "id int, block string, text string", *records)
    )
    assert values(actual) == [pair for pair in distances if pair[2] <= 2]
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not re.findall("BroadcastHashJoin.*(bucket|tile_)", plan)


def test_versions_ignoring_nulls_match_sequential_reference(spark, as_if_huge):
    rng = random.Random(11)
    start = datetime(2024, 1, 1)
    states = [
        (
            rng.choice([0, rng.randrange(30)]),
            start + timedelta(hours=n),
            *rng.choices([None, None, 1, 2], k=3),
        )
        for n in range(500)
    ]
    expected = defaultdict(list)
    for state in states:
        versions = expected[state[0]]
        if not versions or any(
            a and b and a != b for a, b in zip(state[2:], versions[-1][2:])
        ):
            versions.append(state)

    df = create_df(spark, "id int, time timestamp_ntz, a int, b int, c int", *states)
    actual = build_versions_ignoring_nulls(df, "id", "time", ["a", "b", "c"])
    numbered = [
        (key, n, state[1])
        for key, versions in expected.items()
        for n, state in enumerate(versions, 1)
    ]
    assert values(actual, "id", "version_number", "effective_start_date") == sorted(
        numbered
    )


def test_surrogate_keys_are_unique_above_offset_and_deterministic(spark):
    keyed = with_surrogate_keys(
        checkpoint(create_skewed_df(spark, 1000).repartition(7)).where("value > 0"),
        "new",
        above=2**40,
    )
    keys = dict(values(keyed, "id", "new"))
    assert len(set(keys.values())) == len(keys) > 300
    assert 2**40 < min(keys.values()) and max(keys.values()) < 2**40 + 2 * len(keys)
    assert dict(values(keyed.union(keyed).where("id < 500"), "id", "new")) == {
        n: keys[n] for n in keys if n < 500
    }


def test_last_row_per_key_keeps_entire_row_and_orders_nulls_first(spark):
    df = create_df(
        spark,
        "id int, a int, b int",
        (1, None, 9),
        (1, 1, 5),
        (1, 2, None),
        (2, None, None),
    )
    assert values(get_last_row_per_key(df, ["id"], ["a", "b"], seen=count("*"))) == [
        (1, 2, None, 3),
        (2, None, None, 1),
    ]


def test_updates_read_original_values_and_can_set_nulls(spark):
    df = create_df(spark, "id int, a int, b int", (1, 1, 2), (2, 3, 4), (None, 5, 6))
    swapped = update_where(df, col("id") == 1, {"a": col("b"), "b": col("a")})
    assert values(swapped) == [(None, 5, 6), (1, 2, 1), (2, 3, 4)]
    cleared = update_from(
        df, create_df(spark, "id int, b int", (2, None), (7, 7)), "id"
    )
    assert values(cleared) == [(None, 5, 6), (1, 1, 2), (2, 3, None)]


def test_checks_primary_key_foreign_key_and_not_null_constraints(spark):
    parent = Table("parent", {"id": "int"}, key="id")
    child = Table(
        "child",
        {"id": "bigint", "name": "string", "up": "int"},
        "id",
        ("name",),
        {"up": parent},
    )
    tables = {parent: create_df(spark, parent, (1,), (2,))}
    valid_rows = [(1, "a", 1), (2, "b", None)]
    verify_constraints(child, create_df(spark, child, *valid_rows), tables.get)

    invalid_df = create_df(
        spark, child, *valid_rows, (2, None, 9), (3, "c", 9), (4, "d", 8)
    )
    violations = dict(count_violations(child, invalid_df, tables.get).collect())
    assert violations == {"primary key id": 2, "foreign key up": 3, "not null name": 1}
    with pytest.raises(ConstraintViolation, match="foreign key up"):
        verify_constraints(child, invalid_df, tables.get)
