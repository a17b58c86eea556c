import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from podium.operators import similarity
from podium.operators.components import connected_components
from podium.operators.frequent_items import frequent_rows
from podium.operators.one_edit import find_one_edit_edges
from podium.operators.ordered_groups import OrderedGroups, rank_overall
from podium.operators.profile import profile_columns
from podium.operators.reachability import hops_from_roots
from tests.support.plain_graphs import reference_components, within_one_edit
from tests.support.tables import assert_same_rows, make_dataframe, to_tuples


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def tiny_slices(configure):
    """Disable AQE coalescing so that small test inputs span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("large_group_rows", [1000, 10])
def test_change_detection_and_lag_lead_are_independent_of_partitioning(
    spark, rng, tiny_slices, large_group_rows
):
    rows = [
        (rng.choice("hhhhhhabc"), time, rng.choice(["x", "x", "y", None]))
        for time in range(300)
    ]
    df = make_dataframe(spark, rows, "key string, time int, value string")
    groups = OrderedGroups.of(df, ["key"], ["time"], large_group_rows)
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        times = [
            None,
            *(next(run)[1] for _, run in groupby(group, lambda row: row[2])),
            None,
        ]
        expected += [
            (key, pos, *times[pos - 1 : pos + 2]) for pos in range(1, len(times) - 1)
        ]

    result_df = (
        groups.changes("value")
        .linked()
        .select("key", "position", "previous.time", "time", "following.time")
    )

    assert groups.sliced == (large_group_rows == 10)
    assert (
        groups.rows.filter("key = 'h'").select("slice").distinct().count() > 1
    ) == groups.sliced
    assert_same_rows(result_df.collect(), expected)


def test_ties_share_rank_across_partitions(spark, rng, tiny_slices):
    rows = [(row_id, rng.choice([5] * 8 + [1, 2, 7, 9])) for row_id in range(200)]
    df = make_dataframe(spark, rows, "id int, score int")

    ranked_df = rank_overall(df, [-col("score")], ["id"], "rank", large_group_rows=10)

    assert_same_rows(
        ranked_df,
        [(*row, 1 + sum(score > row[1] for _, score in rows)) for row in rows],
    )


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    members = defaultdict(set)

    for node, component in to_tuples(
        connected_components(make_dataframe(spark, edges, "node bigint, other bigint"))
    ):
        members[component].add(node)

    assert set(map(frozenset, members.values())) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark, rng):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("abc😀", repeat=length)
    ]
    texts = [
        (block, word)
        for block in range(60)
        for word in rng.choices(words, [4 ** -len(w) for w in words], k=6)
    ]
    long_text = "".join(rng.choices("abcdef ", k=1500))
    texts += [
        (99, long_text),
        (99, long_text[:-1] + "!"),
        (99, long_text[:700] + long_text[701:]),
        (99, "?" + long_text + "?"),
    ]
    matching_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if texts[a][0] == texts[b][0] and within_one_edit(texts[a][1], texts[b][1])
    ]
    df = make_dataframe(
        spark,
        [(node, *text) for node, text in enumerate(texts)],
        "node bigint, block int, text string",
    )

    edges = to_tuples(find_one_edit_edges(df, ["block"]))

    assert {tuple(sorted(edge)) for edge in edges} <= set(matching_pairs)
    assert reference_components(range(len(texts)), edges) == reference_components(
        range(len(texts)), matching_pairs
    )


def test_one_edit_edge_count_is_linear_in_cluster_size(spark):
    texts = [(node, 0, f"Li {chr(0x4E00 + node)}") for node in range(2000)]
    df = make_dataframe(spark, texts, "node bigint, block int, text string")

    assert find_one_edit_edges(df, ["block"]).count() == 1999


def test_one_edit_edges_handle_hot_keys_detected_by_sampling(spark):
    texts = [(node, 0, f"Li {chr(0x20000 + node)}") for node in range(30_000)]
    df = make_dataframe(
        spark,
        [*texts, (-1, 0, "Lo xy"), (-2, 1, "Li x")],
        "node bigint, block int, text string",
    )

    assert set(to_tuples(find_one_edit_edges(df, ["block"]))) == {
        (node, 0) for node in range(1, 30_000)
    }


def test_one_edit_edges_shuffle_texts_once(spark, configure, rng):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [rng.randbytes(500).hex() for _ in range(500)]
    texts.append(texts[0][1:])
    df = make_dataframe(
        spark,
        [(node, 0, text) for node, text in enumerate(texts)],
        "node bigint, block int, text string",
    )

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()

    assert set(to_tuples(find_one_edit_edges(df, ["block"]))) == {(500, 0)}
    assert get_shuffle_write_bytes() - bytes_before < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_hops_from_roots_are_independent_of_graph_partitioning(
    spark, rng, links_per_task
):
    random_graph = {
        f"t{n:02}": [f"t{rng.randrange(45):02}" for _ in range(3)] for n in range(40)
    }
    chain = {f"c{n:02}": [f"c{n + 1:02}"] for n in range(25)}
    graphs = {
        "large": {**random_graph, **chain, "island": ["t00"]},
        "small": {"t00": ["x"], "x": ["t00"]},
        "rootless": {"x": []},
    }
    roots = {"t00", "t01", "c00"}
    expected = []
    for graph, adjacency in graphs.items():
        visited = {node: (0, None) for node in roots & adjacency.keys()}
        for depth, node in product(range(len(adjacency)), sorted(adjacency)):
            if visited.get(node, (None,))[0] == depth:
                visited = {
                    target: (depth + 1, node) for target in adjacency[node]
                } | visited
        expected += [
            (graph, node, *visited.get(node, (None, None))) for node in adjacency
        ]
    rows = [
        (graph, node, node in roots, targets)
        for graph, adjacency in graphs.items()
        for node, targets in adjacency.items()
    ]
    nodes_df = make_dataframe(
        spark, rows, "graph string, node string, is_root boolean, targets array<string>"
    )

    assert_same_rows(hops_from_roots(nodes_df, links_per_task), expected)


def test_cosine_similarities_are_exact_across_batches_and_tiles(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(similarity, "_TILE", 4)
    matrix = np.random.default_rng(1).poisson(0.3, (11, 30))
    entries = [
        (str(item), feature, int(value))
        for (item, feature), value in np.ndenumerate(matrix)
        if value
    ]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    result_df = similarity.cosine_similarities(
        make_dataframe(spark, entries, "name string, f int, n int"), "name", ["f"], "n"
    )

    expected = [
        (str(a), str(b), float(value))
        for (a, b), value in np.ndenumerate(normalized @ normalized.T)
        if a != b and value
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "arrange", [sorted, lambda values: sorted(values, reverse=True), list]
)
def test_frequent_rows_error_bounds_hold_for_any_input_order(
    spark, configure, rng, arrange
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "250"})
    # Multiplicative hashing interleaves rare and frequent values, so sorted input also exhausts the counters.
    values = arrange(
        [int(rng.paretovariate(0.25)) * 618_033_989 % 10**9 for _ in range(5000)]
    )
    true_counts = Counter(values)
    df = make_dataframe(spark, [(value,) for value in values], "value bigint").coalesce(
        2
    )

    estimates = dict(to_tuples(frequent_rows(df, share=0.03, error=0.02)))

    assert {
        value for value, count in true_counts.items() if count >= 150
    } <= estimates.keys()
    assert all(
        50 <= estimate <= true_counts[value] <= estimate + 100
        for value, estimate in estimates.items()
    )
    assert any(estimate < true_counts[value] for value, estimate in estimates.items())


def test_profile_columns_includes_empty_datasets(spark):
    datasets = {
        "empty": make_dataframe(spark, [], "a int"),
        "full": make_dataframe(spark, [("",), ("",), (None,)], "b string"),
    }

    assert_same_rows(
        profile_columns(datasets),
        [("empty", "a", 1, 0, 0, 0), ("full", "b", 1, 3, 1, 1)],
    )
