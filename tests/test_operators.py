"""Compare each operator with a naive reference implementation that would not scale under key skew."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, count

import numpy as np
import pytest
from pyspark.sql.functions import desc

from playmart.functions.times import bucket_index
from playmart.operators.communities import find_communities
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.edit_distance import find_nearest_within_two_edits
from playmart.operators.graphs import connected_components, pagerank
from playmart.operators.joins import (
    ROWS_PER_SALT_SETTING,
    find_hot_keys,
    skew_join,
    salted_join,
    find_unmatched,
)
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.relational import count_per_key
from playmart.operators.sequences import (
    RunningAggregate,
    asof_join,
    with_lag_lead,
    with_global_row_number,
    with_running_aggregates,
    with_next_values,
)
from playmart.warehouse import Snapshots
from tests.helpers import row_multiset, edit_distance, make_df


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, draw, how):
    keys = ["hot"] * 6 + ["lonely"] * 3 + [None] * 3 + ["a", "b"]
    left_rows = [
        (draw.choice(keys), draw.randrange(2), draw.randrange(50)) for _ in range(500)
    ]
    left_df = make_df(spark, left_rows, "k string, j int, x int")
    right_rows = [
        ("hot", 0, 1),
        ("hot", 0, 1),
        ("hot", 1, 2),
        ("a", 0, 3),
        (None, 0, 4),
        ("z", 0, 5),
    ]
    right_df = make_df(spark, right_rows, "k string, j int, y int")
    hot_keys_df = find_hot_keys(left_df, None, ["k", "j"], rows_per_lane=30)
    assert hot_keys_df.count() == 6
    assert row_multiset(
        salted_join(left_df, right_df, ["k", "j"], how, hot_keys_df, "x")
    ) == row_multiset(left_df.join(right_df, ["k", "j"], how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, no_broadcasts, how
):
    left_counts = {"both": 40, "copies": 2, "left only": 30, "cool": 1, None: 9}
    right_rows = [("both", y) for y in range(30)] + [
        ("copies", 0),
        ("right only", 0),
        (None, 0),
    ] * 25
    left_df = make_df(
        spark,
        [(k, x) for k, n in left_counts.items() for x in range(n)],
        "k string, x int",
    )
    right_df = make_df(spark, [*right_rows, ("cool", 1)], "k string, y int").coalesce(1)
    hot_keys_df = find_hot_keys(left_df, right_df, ["k"], rows_per_lane=8)
    assert hot_keys_df.filter("_shards > 1").count() == 3
    assert row_multiset(
        salted_join(left_df, right_df, ["k"], how, hot_keys_df, "x")
    ) == row_multiset(left_df.join(right_df, "k", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_with_hot_key_broadcast_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SALT_SETTING, "20")
    left_counts = {
        "hit": 40,
        "repeated": 20,
        "shared": 30,
        "unknown": 30,
        "": 15,
        "rare": 1,
        "rare unknown": 1,
        None: 50,
    }
    right_rows = [
        ("hit", 1),
        ("", None),
        ("rare", 2),
        ("unasked", 3),
        (None, 4),
        ("repeated", 5),
        ("repeated", 5),
    ]
    left_df = make_df(
        session,
        [(k, x % 7) for k, n in left_counts.items() for x in range(n)],
        "k string, x int",
    )
    right_df = make_df(
        session, right_rows + [("shared", y) for y in range(30)], "k string, y int"
    )
    for df in (left_df, left_df.filter("x < 0")):
        result_df = skew_join(
            df, right_df, "k", how, spread_by="x", fans_out=True, broadcast_popular=True
        )
        assert row_multiset(result_df) == row_multiset(df.join(right_df, "k", how))


def test_skew_join_rejects_join_types_unsafe_for_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_find_unmatched_uses_null_safe_equality(spark):
    counts_df = count_per_key(
        make_df(spark, [("a",), ("b",), ("b",), (None,)], "k string"), ["k"], "n"
    )
    reference_df = make_df(spark, [("a",), ("a",), (None,)], "k string")
    assert row_multiset(find_unmatched(counts_df, reference_df, ["k"])) == {("b", 2): 1}


@pytest.fixture
def timeline(spark, draw):
    points = {
        (draw.choice("aaab"), draw.randrange(-300, 300), draw.choice([1, 2, None]))
        for _ in range(250)
    }
    rows = [
        (*point, draw.choice([None, *range(9)])) for point in sorted(points, key=str)
    ]
    return make_df(spark, [*rows, ("c", 0, 1, 1)], "k string, t bigint, tie int, v int")


@pytest.mark.parametrize("span", [1, 10, 10_000])
def test_with_lag_lead_matches_window_functions(timeline, span):
    window = "OVER (PARTITION BY k ORDER BY t, tie NULLS LAST)"
    expected_df = timeline.selectExpr(
        "*", f"lag(v) {window}", f"lead(t) {window}", f"lead(v) {window}"
    )
    result_df = with_lag_lead(
        timeline, ["k"], ["t", "tie"], previous=["v"], following=["t", "v"], span=span
    )
    assert row_multiset(result_df) == row_multiset(expected_df)


@pytest.mark.parametrize("span", [1, 25])
def test_with_next_values_matches_lead_at_each_offset(timeline, span):
    lead_exprs = (
        f"lead(v, {offset}) OVER (PARTITION BY k ORDER BY t, tie NULLS LAST)"
        for offset in (1, 2, 3)
    )
    result_df = with_next_values(timeline, ["k"], ["t", "tie"], "v", 3, span)
    unpacked_df = result_df.selectExpr(
        *timeline.columns, "upcoming[0]", "upcoming[1]", "upcoming[2]"
    )
    assert row_multiset(unpacked_df) == row_multiset(
        timeline.selectExpr("*", *lead_exprs)
    )


def test_running_aggregates_match_window_functions(timeline):
    expected_df = timeline.selectExpr(
        "*",
        "coalesce(sum(v) OVER (PARTITION BY k ORDER BY t), 0)",
        "max(v * t) OVER (PARTITION BY k ORDER BY t)",
        "min(v * t) OVER (PARTITION BY k ORDER BY t DESC)",
    )
    result_df = with_running_aggregates(
        timeline,
        ["k"],
        bucket_index("t", 10),
        "t",
        total=RunningAggregate("sum", "v"),
        most=RunningAggregate("max", "v * t"),
        least=RunningAggregate("min", "v * t", from_here_on=True),
    )
    assert row_multiset(result_df) == row_multiset(expected_df)


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(session.range(0, 1000, 1, 5), [desc("id")])
    assert row_multiset(numbered_df.selectExpr("id + position")) == {(1000,): 1000}


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, draw, forward):
    left_rows = [(key, t) for key in "abc" for t in range(-100, 100)]
    right_rows = [
        (key, t, t * t) for key in "ab" for t in draw.sample(range(-100, 100), 40)
    ]

    def find_nearest(key, t):
        sign = 1 if forward else -1
        candidates = [
            (u, v) for k, u, v in right_rows if k == key and 0 <= sign * (u - t) <= 3
        ]
        return min(candidates, key=lambda candidate: sign * candidate[0], default=None)

    result_df = asof_join(
        make_df(spark, left_rows, "k string, t bigint"),
        make_df(spark, right_rows, "k string, t bigint, v int"),
        ["k"],
        "t",
        tolerance=3,
        forward=forward,
    )
    assert row_multiset(result_df) == Counter(
        (*row, find_nearest(*row)) for row in left_rows
    )


def test_exact_percentiles_match_nearest_rank_method(spark, draw):
    groups = {
        1: [draw.randrange(-500, 500) for _ in range(333)],
        2: [7] * 100 + [2**62],
        3: [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = [1, 50, 99, 100]
    result_df = exact_percentiles(
        make_df(spark, [*rows, (4, None)], "k int, v bigint"), "k", "v", percents, 16
    )
    assert row_multiset(result_df) == Counter(
        (key, percent, sorted(values)[math.ceil(len(values) * percent / 100) - 1])
        for key, values in groups.items()
        for percent in percents
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_edit_distance_search_matches_brute_force(spark, draw, crowd):
    def generate_text(length):
        return "".join(draw.choices("ab c😀é", k=length))

    def add_typos(text):
        for _ in range(draw.randint(0, 3)):
            pos = draw.randint(0, len(text))
            text = (
                text[:pos]
                + generate_text(draw.randint(0, 1))
                + text[pos + draw.randint(0, 1) :]
            )
        return text

    targets = [generate_text(draw.randrange(14)) for _ in range(200)]
    targets += [f"episode {generate_text(3)}" for _ in range(80)]
    targets += [f"aaab{generate_text(2)}ababbbb" for _ in range(40)] + [
        f"{generate_text(2)}cccccccc" for _ in range(40)
    ]
    probes = [add_typos(draw.choice(targets)) for _ in range(900)] + [
        "xy",
        "xyz",
        "episode xy",
    ]
    targets.append("ABCDEFGHIJKL")
    probes.append("ABDEFCGHIJKL")
    nearest_matches = [
        (
            probe_id,
            *min((edit_distance(probe, text), i) for i, text in enumerate(targets)),
        )
        for probe_id, probe in enumerate(probes)
    ]
    result_df = find_nearest_within_two_edits(
        *(
            make_df(spark, enumerate(texts), "id int, text string")
            for texts in (probes, targets)
        ),
        crowd,
    )
    assert row_multiset(result_df, "probe", "distance", "target") == Counter(
        m for m in nearest_matches if m[1] <= 2
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(spark, draw, min_shared):
    baskets = [draw.sample(range(40), draw.choice([1, 2, 5, 5, 9])) for _ in range(60)]
    baskets += [range(40), range(35), range(5, 40), range(0, 40, 2)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_pairs(
        make_df(spark, rows + rows[:50], "basket int, item int"), min_shared, tile=4
    )
    assert row_multiset(result_df) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    )


def test_frequent_pairs_avoid_join_explosion_on_large_baskets(spark):
    """Enumerating all item pairs in the two large baskets would produce forty billion rows."""
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = make_df(spark, [(2, 5), (2, 77)], "basket bigint, item bigint")
    assert row_multiset(
        find_frequent_pairs(large_baskets_df.union(small_basket_df), 3)
    ) == {(5, 77, 3, 3, 3): 1}


def test_connected_components_handle_long_chains(spark, draw):
    nodes = draw.sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    ring = nodes[390:399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (nodes[-1], nodes[-1]),
    ]
    edges += zip(ring, ring[1:] + ring[:1])
    result_df = connected_components(
        make_df(spark, edges + edges[:9], "src int, dst int")
    )
    assert row_multiset(result_df) == Counter(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, draw):
    weights = Counter(
        (draw.randrange(150), int(draw.random() ** 4 * 190)) for _ in range(700)
    )
    for sink_cycle in ([180, 181], [182, 183, 184, 185]):
        weights.update(zip(sink_cycle, sink_cycle[1:] + sink_cycle[:1]))
    transition_matrix = np.zeros((200, 200))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(200) - 0.85 * transition_matrix.T, np.full(200, 0.15 / 200)
    )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    result_df = pagerank(
        spark.range(200).toDF("node"),
        make_df(spark, edges, "src int, dst int, weight int"),
    )
    scores = [score for _, score in sorted(result_df.collect())]
    assert scores == pytest.approx(expected.tolist(), rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_recovers_planted_communities_despite_hub_node(spark, draw):
    edges = [
        (a, b, draw.randint(1, 3))
        for a, b in combinations(range(120), 2)
        if draw.random() < (0.4 if a % 4 == b % 4 else 0.03)
    ]
    edges += [(500, node, 2) for node in range(120)] + [(600, 601, 1)]
    members = defaultdict(set)
    for node, community in find_communities(
        make_df(spark, edges, "src int, dst int, weight int")
    ).collect():
        members[community].add(node)
    actual = {frozenset(nodes - {500}) for nodes in members.values()}
    assert actual == {
        *(frozenset(range(first, 120, 4)) for first in range(4)),
        frozenset([600, 601]),
    }


def reference_louvain_level(adjacency, skip_schedule):
    """Run one Louvain level on a weighted adjacency map and return the final labels and modularity."""
    degree = {node: weights.total() for node, weights in adjacency.items() if node}
    total_degree = sum(weights.total() for weights in adjacency.values())
    labels = {node: node for node in degree}
    prev_labels = None
    prev_modularity = -math.inf
    for iteration in count():
        volume, next_labels, modularity = Counter(), {}, 0
        for node, current_label in labels.items():
            volume[current_label] += degree[node]
        for node, current_label in labels.items():
            label_weights = Counter()
            degree_share = degree[node] / total_degree
            for neighbor in adjacency[node].keys() - {node, None}:
                label_weights[labels[neighbor]] += adjacency[node][neighbor]
            modularity += (
                label_weights[current_label]
                + adjacency[node][node]
                - degree_share * volume[current_label]
            ) / total_degree
            candidates = [
                (
                    label_weights[current_label]
                    - degree_share * (volume[current_label] - degree[node]),
                    True,
                    current_label,
                )
            ]
            for label in label_weights.keys() - {current_label}:
                if (
                    not skip_schedule[node][iteration]
                    if iteration
                    else (volume[label], current_label) > (degree[node], label)
                ):
                    candidates.append(
                        (
                            label_weights[label] - degree_share * volume[label],
                            False,
                            label,
                        )
                    )
            next_labels[node] = max(candidates)[2]
        if modularity < prev_modularity + 0.005:
            return (
                (labels, modularity)
                if modularity >= prev_modularity
                else (prev_labels, prev_modularity)
            )
        labels, prev_labels, prev_modularity = next_labels, labels, modularity


def reference_communities(edges, skip_schedule):
    membership, prev_modularity = {node: node for node in skip_schedule}, -math.inf
    while True:
        adjacency = defaultdict(Counter)
        for src, dst, weight in edges:
            adjacency[membership.get(src)][membership.get(dst)] += weight
            adjacency[membership.get(dst)][membership.get(src)] += weight
        labels, modularity = reference_louvain_level(adjacency, skip_schedule)
        if modularity > prev_modularity:
            membership = {node: labels[label] for node, label in membership.items()}
        if modularity < prev_modularity + 0.005:
            return membership
        prev_modularity = modularity


def test_communities_match_reference_louvain_with_hubs_self_loops_and_null_endpoints(
    spark, draw
):
    salted_session = spark.newSession()
    salted_session.conf.set(ROWS_PER_SALT_SETTING, "10")
    edges = [
        (f"n{n % 150}", f"n{int(draw.random() ** 3 * 150)}", draw.randint(1, 2))
        for n in range(400)
    ]
    edges += [
        *edges[:20],
        ("n7", "n7", 3),
        ("n8", None, 2),
        (None, "alone", 1),
        (None, None, 4),
    ]
    nodes_df = make_df(
        spark, [("alone",), *((f"n{n}",) for n in range(150))], "name string"
    )
    skip_schedule = dict(
        nodes_df.selectExpr(
            "name", "transform(sequence(0, 99), n -> pmod(hash(name, n), 4) = 0)"
        ).collect()
    )
    result_df = find_communities(
        make_df(salted_session, edges, "src string, dst string, weight int")
    )
    assert row_multiset(result_df) == Counter(
        reference_communities(edges, skip_schedule).items()
    )


def shuffled_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_louvain_iteration_shuffles_under_ten_bytes_per_edge(
    spark, no_broadcasts, monkeypatch
):
    original_save, shuffle_sizes = Snapshots.save, []

    def measure_shuffle_and_save(self, df, **metrics):
        df.collect()
        shuffle_sizes.append(shuffled_bytes(df._jdf.queryExecution().executedPlan()))
        return original_save(self, df, **metrics)

    monkeypatch.setattr(Snapshots, "save", measure_shuffle_and_save)
    cliques_df = (
        spark.range(600 * 600)
        .selectExpr("id div 600 AS a", "id % 600 AS b")
        .filter("a < b AND a % 2 = b % 2")
    )
    edges_df = cliques_df.selectExpr(
        "md5(string(a)) AS src", "md5(string(b)) AS dst", "1 AS weight"
    )
    assert sorted(row_multiset(find_communities(edges_df), "community").values()) == [
        300,
        300,
    ]
    assert 0 < max(shuffle_sizes) < 10 * edges_df.count()
