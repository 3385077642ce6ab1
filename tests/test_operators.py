"""Tests comparing DataFrame operators with brute-force references on skewed keys, cycles and long chains."""

import random
from collections import Counter, defaultdict
from itertools import groupby, permutations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import overlap
from shelfmark.operators.components import connected_components_by_label
from shelfmark.operators.dedup import latest_per_key
from shelfmark.operators.hierarchy import ancestor_pairs, resolve_roots
from shelfmark.operators.history import build_scd2_history
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ranking import number_rows, paginate, top_per_group
from shelfmark.operators.substring import substring_join
from shelfmark.session import default_setting
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to get cluster-like plans on small inputs."""
    with (
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def test_latest_per_key_keeps_entire_latest_row_regardless_of_input_order(spark, rng):
    rows = [
        ("a", 10, 1, "old"),
        ("a", 11, 2, "tie"),
        ("a", 11, 3, None),
        ("a", None, 9, "undated"),
        (None, None, 4, "x"),
    ]
    rows = rng.sample(rows * 2 + [(None, None, 5, "y")], 11)
    latest_df = latest_per_key(
        create_df(spark, "key string, time int, number int, text string", rows),
        ["key"],
        ["time", "number"],
    )
    assert collect_sorted_rows(latest_df) == [(None, None, 5, "y"), ("a", 11, 3, None)]
    assert collect_sorted_rows(
        latest_per_key(latest_df, ["key"], ["time", "number"])
    ) == collect_sorted_rows(latest_df)


def test_rows_are_numbered_across_range_partitions(spark, rng, many_tasks):
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), value)
        for value in rng.sample(range(9000), 3000)
    ]
    df = create_df(spark, "key string, value int", rows)
    global_ranks = {}
    group_ranks = {}
    key_counts = Counter()
    for row_number, (key, value) in enumerate(sorted(rows, key=lambda row: -row[1]), 1):
        key_counts[key] += 1
        global_ranks[value], group_ranks[value] = row_number, key_counts[key]

    order_by = [F.desc("value")]
    assert (
        dict(collect_sorted_rows(number_rows(df, order_by, "place"), "value", "place"))
        == global_ranks
    )
    top_n_df = top_per_group(df, ["key"], order_by, 1200)
    assert dict(collect_sorted_rows(top_n_df, "value", "rank")) == {
        value: rank for value, rank in group_ranks.items() if rank <= 1200
    }
    for page in (2, 30):
        expected = {
            value: rank
            for value, rank in global_ranks.items()
            if (rank - 1) // 50 == page - 1
        }
        assert (
            dict(collect_sorted_rows(paginate(df, order_by, 50, page), "value", "rank"))
            == expected
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 50 END AS key", "id"
    )
    right_df = create_df(
        spark,
        "key bigint, label string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, "key", "id", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks, hot_key):
    left_df = spark.range(60_000).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id) AS key", "id"
    )
    joined_df = salted_join(
        left_df, spark.range(60_000).toDF("key"), "key", "id", "left"
    )
    assert (
        max(
            collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        < 20_000
    )


def test_hierarchy_operators_handle_cycles_and_long_chains(spark, rng):
    parents = {node: rng.choice([None, 999, *range(40)]) for node in range(40)}
    parents |= {node: node - 1 for node in range(100, 170)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 52,
        60: 60,
    }
    expected_roots, expected_pairs = {}, set()
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected_roots[node] = (
            (None, None) if parents[path[-1]] in path else (path[-1], len(path) - 1)
        )
        expected_pairs |= {(node, ancestor) for ancestor in path}

    nodes_df = create_df(spark, "id int, parent int", parents.items())
    assert {
        node: (root, depth)
        for node, root, depth in collect_sorted_rows(resolve_roots(nodes_df))
    } == expected_roots
    assert collect_sorted_rows(ancestor_pairs(nodes_df)) == sorted(expected_pairs)


def test_scd2_history_merges_hot_key_periods_across_range_partitions(
    spark, rng, many_tasks
):
    series = {
        "flickering": [rng.choice([None, "a", "a", "A"]) for _ in range(150)],
        "steady": ["a"] * 200 + ["b"] * 100 + ["a"],
        "single": [None],
    }
    expected = []
    for key, values in series.items():
        starts = [
            (value, next(run)[0])
            for value, run in groupby(enumerate(values), key=lambda pair: pair[1])
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [
            (key, version, *start, end)
            for version, (start, end) in enumerate(zip(starts, ends), 1)
        ]
    rows = [
        (key, time, value)
        for key, values in series.items()
        for time, value in enumerate(values)
    ]
    history_df = build_scd2_history(
        create_df(spark, "key string, time int, value string", rows),
        "key",
        "time",
        ["value"],
    )
    assert collect_sorted_rows(history_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_substring_join_matches_brute_force(
    spark, rng, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "shelfmark.operators.substring.MAX_BROADCAST_BYTES", broadcast_bytes
    )

    def make_random_string(length_limit: int) -> str:
        return "".join(rng.choices("aAbÉé%.\n😀", k=rng.randrange(length_limit)))

    texts = [
        None,
        "x" * 50_000 + "needle",
        *(make_random_string(30) for _ in range(60)),
    ]
    terms = [
        None,
        "",
        "NEEDLE",
        *(make_random_string(7) for _ in range(80)),
        *(text[2:11] for text in texts[2:12]),
    ]
    matches_df = substring_join(
        create_df(spark, "text_id int, text string", enumerate(texts)),
        "text",
        create_df(spark, "term_id int, term string", enumerate(terms)),
        "term",
    )
    assert collect_sorted_rows(matches_df, "term_id", "text_id") == [
        (term_id, text_id)
        for term_id, term in enumerate(terms)
        for text_id, text in enumerate(texts)
        if term and text and term.lower() in text.lower()
    ]


def test_connected_components_handle_long_chains_and_hubs(spark, rng):
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 400)]
    chain_nodes = nodes[:64]
    hub_nodes = nodes[64:200]
    random_nodes = nodes[200:]
    rows = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in hub_nodes] + [
        (node, str(rng.randrange(500))) for node in random_nodes * 2
    ]
    component_ids, changed = {node: node for node in nodes}, True
    while changed:
        min_id_by_label = {}
        for node, label in rows:
            min_id_by_label[label] = min(
                component_ids[node], min_id_by_label.get(label, component_ids[node])
            )
        changed = {
            node: min_id_by_label[label]
            for node, label in rows
            if min_id_by_label[label] < component_ids[node]
        }
        component_ids |= changed

    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        components_df = connected_components_by_label(
            create_df(spark, "node string, label string", rows), edges_per_batch=2
        )
    assert collect_sorted_rows(components_df) == sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )


@pytest.mark.parametrize(
    ("prolific_above", "dominant_share"), [(5, 1), (5, 0.4), (2, 0), (500, 0)]
)
def test_top_overlaps_are_exact_with_high_degree_members(
    spark, rng, monkeypatch, prolific_above, dominant_share
):
    monkeypatch.setattr(overlap, "PROFILES_PER_TILE", 16)
    monkeypatch.setattr(overlap, "LARGEST_GATHERED", 20)
    members_by_item = defaultdict(set)
    for member, degree in enumerate(
        [110, 90, 60, 60, 30, 12, 8, 6, *rng.choices(range(1, 5), k=40)]
    ):
        for item in [0, *rng.sample(range(1, 120), degree - 1)]:
            members_by_item[item].add(member)
    candidates = defaultdict(list)
    for item, other_item in permutations(members_by_item, 2):
        if shared_count := len(members_by_item[item] & members_by_item[other_item]):
            jaccard = shared_count / len(
                members_by_item[item] | members_by_item[other_item]
            )
            candidates[item].append(
                ((-jaccard, -shared_count), other_item, shared_count, jaccard)
            )
    expected = [
        (item, rank, *candidate[1:])
        for item in sorted(candidates)
        for rank, candidate in enumerate(sorted(candidates[item])[:3], 1)
    ]

    rows = [
        (item, member) for item in members_by_item for member in members_by_item[item]
    ] * 2
    overlaps_df = overlap.top_overlaps(
        create_df(spark, "item int, member int", rows),
        3,
        prolific_above,
        dominant_share,
    )
    assert (
        collect_sorted_rows(overlaps_df, "item", "rank", "other", "shared", "jaccard")
        == expected
    )


def test_pair_count_is_linear_when_all_items_share_members(spark, monkeypatch):
    num_items = 20_000
    pair_counts = []
    original_count_cooccurrences = overlap._count_meetings

    def count_cooccurrences_spy(*args):
        pairs_df = original_count_cooccurrences(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "_count_meetings", count_cooccurrences_spy)
    overlaps_df = overlap.top_overlaps(
        spark.range(num_items).selectExpr(
            "id AS item", "explode(array(1, 2)) AS member"
        ),
        10,
    )
    assert (
        overlaps_df.filter("shared = 2 AND jaccard = 1 AND other <= 10").count()
        == num_items * 10
    )
    assert pair_counts[0] <= num_items * 11


def test_pair_count_is_linear_when_each_member_is_in_a_third_of_items(
    spark, monkeypatch
):
    pair_counts = []
    original_sum_pairs = overlap._summed

    def sum_pairs_spy(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_sum_pairs(pairs_df)

    monkeypatch.setattr(overlap, "_summed", sum_pairs_spy)
    for num_items in (1500, 6000):
        memberships_df = spark.range(num_items).selectExpr(
            "id AS item", "explode(sequence(1, 20)) AS member"
        )
        overlap.top_overlaps(
            memberships_df.filter("xxhash64(item, member) % 3 = 0"), 10
        )
        assert 10 * num_items < max(pair_counts) < 100 * num_items
