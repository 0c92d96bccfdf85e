"""Tests for the generic operators, checked against brute-force results on skewed inputs."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, spark_partition_id

from playtally.functions.times import floor_div
from playtally.operators import graphs, ranking, similarity, skew, timelines
from playtally.schemas import PLAYS, columns
from tests.support import at, multiset, make_df, rows, session_settings

KEYED_SCHEMA = columns(user_id="long", value="long")


def random_keyed_rows(count=600):
    rng = Random(0)
    return [
        (rng.choice([1, 1, rng.randrange(30)]), value)
        for value in rng.sample(range(-900, 900), count)
    ]


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


pytestmark = pytest.mark.usefixtures("many_tasks")


def test_group_totals_match_window_aggregation(spark):
    data = random_keyed_rows()
    groups = {user: [value for key, value in data if key == user] for user, _ in data}
    result = skew.with_group_totals(
        make_df(spark, KEYED_SCHEMA, data),
        ["user_id"],
        "value",
        total=(F.sum, "value"),
        least=(F.min, "value"),
    )
    assert rows(result) == multiset(
        *((user, value, sum(groups[user]), min(groups[user])) for user, value in data)
    )


@pytest.mark.parametrize("max_broadcast", [100, 2])
@pytest.mark.parametrize("listed", [range(0, 30, 2), range(1, 30, 2)])
def test_flags_unmatched_keys_with_and_without_broadcast(
    spark, monkeypatch, listed, max_broadcast
):
    monkeypatch.setattr(skew, "HOT_KEYS", 3)
    data = [*random_keyed_rows(), (None, 0), (None, 0)]
    lookup_df = make_df(spark, columns(user_id="long"), zip(listed))
    result = skew.flag_unmatched_keys(
        make_df(spark, KEYED_SCHEMA, data), lookup_df, "flag", max_broadcast
    )
    assert rows(result) == multiset(
        *(
            (user, value, user is not None and user not in listed)
            for user, value in data
        )
    )


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    df = make_df(spark, KEYED_SCHEMA, [(1, 0), (2, 0), (None, 0)])
    keys_df = make_df(spark, columns(user_id="long"), [(1,), (1,), (None,)])
    assert rows(skew.prefilter_by_keys(df, keys_df, max_broadcast=2)) == multiset(
        (1, 0), (None, 0)
    )
    assert skew.prefilter_by_keys(df, keys_df, max_broadcast=1) is df


@pytest.mark.parametrize("by", [[], ["user_id"]])
def test_row_numbers_are_consecutive_across_range_partitions(spark, by):
    data = random_keyed_rows()
    row_counts = Counter()
    expected = []
    for user, value in sorted(data, key=lambda row: -row[1]):
        row_counts[user if by else None] += 1
        expected.append((user, value, row_counts[user if by else None]))
    assert rows(
        ranking.add_row_numbers(
            make_df(spark, KEYED_SCHEMA, data), by, [desc("value")], "n"
        )
    ) == multiset(*expected)


@pytest.fixture(params=[1000, 20], ids=["roomy", "crowded"])
def slice_limit(request, monkeypatch):
    monkeypatch.setattr(timelines, "MAX_SLICE_ROWS", request.param)


@pytest.mark.usefixtures("slice_limit")
def test_running_aggregates_carry_across_slices(spark):
    data = random_keyed_rows()
    df = make_df(spark, KEYED_SCHEMA, data).withColumn("weight", pmod("value", 97))
    preceding = {
        row: [value % 97 for user, value in data if user == row[0] and value < row[1]]
        for row in data
    }
    reference_aggs = {
        timelines.with_earlier_sum: sum,
        timelines.with_earlier_max: lambda weights: max(weights, default=None),
    }
    for operator, agg_fn in reference_aggs.items():
        result = operator(
            df, floor_div(col("value"), 100), ["value"], "weight", "folded"
        )
        assert rows(result, "user_id", "value", "folded") == multiset(
            *((*row, agg_fn(preceding[row])) for row in data)
        )


def test_find_skewed_users_returns_only_users_above_threshold(spark, monkeypatch):
    df = make_df(spark, KEYED_SCHEMA, random_keyed_rows())
    assert skew.find_skewed_users(df) == []
    monkeypatch.setattr(skew, "HEAVY_ROWS", (0, 1000))
    assert skew.find_skewed_users(df) == [1]


@pytest.fixture(params=[1000, 200], ids=["ordinary", "heavy"])
def weight_limit(request, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", (request.param, request.param))


def random_timeline():
    rng = Random(1)
    start = at("1969-12-31")
    times = [
        start + timedelta(minutes=10 * step, microseconds=offset)
        for step in range(300)
        for offset in (0, 1)
    ]
    return [
        (rng.choice([1, 1, 2, 3]), "Song", rng.choice(times), None, rng.choice("ABC"))
        for _ in range(500)
    ]


@pytest.mark.usefixtures("slice_limit", "weight_limit")
@pytest.mark.parametrize(
    "width", [timedelta(minutes=7), timedelta(hours=1), timedelta(days=9)]
)
def test_transitions_are_independent_of_slice_width(spark, width):
    sorted_plays = sorted(
        {(user, time, artist) for user, _, time, _, artist in random_timeline()}
    )
    expected = [
        (user, artist, next_artist)
        for (user, time, artist), (next_user, next_time, next_artist) in pairwise(
            sorted_plays
        )
        if user == next_user
        and artist != next_artist
        and next_time - time <= timelines.SESSION_GAP
    ]
    assert rows(
        timelines.moves(
            make_df(spark, PLAYS, random_timeline()), ["artist_name"], width=width
        )
    ) == multiset(*expected)


@pytest.mark.usefixtures("weight_limit")
def test_sessions_split_only_when_gap_is_exceeded(spark):
    sessionised = []
    for user, time in sorted(
        (user, time) for user, _, time, _, _ in set(random_timeline())
    ):
        same_session = (
            sessionised
            and sessionised[-1][0] == user
            and time - sessionised[-1][1] <= timelines.SESSION_GAP
        )
        sessionised.append((user, time, sessionised[-1][2] if same_session else time))
    expected = Counter((user, start) for user, _, start in sessionised)
    result = timelines.sessionise(
        make_df(spark, PLAYS, random_timeline()), [F.count("*")]
    )
    assert rows(result) == multiset(
        *((*session, play_count) for session, play_count in expected.items())
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(60, 120), 60)),
        *((leaf, 219) for leaf in range(120, 220)),
        *((rng.randrange(220, 300), rng.randrange(220, 300)) for _ in range(50)),
    ]
    components = {node: {node} for node in range(300)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_df(spark, columns(a="long", b="long"), edges)
    result = graphs.connected_components(spark.range(300).toDF("node"), edges_df)
    assert rows(result, "node", "component", "component_size") == multiset(
        *(
            (node, min(component), len(component))
            for node, component in components.items()
        )
    )


@pytest.mark.parametrize("links", [0, 150])
@pytest.mark.parametrize("hub_edges", [2, 1000])
def test_page_rank_converges_with_dangling_nodes_and_closed_cycles(
    spark, monkeypatch, links, hub_edges
):
    monkeypatch.setattr(graphs, "HUB_EDGES", hub_edges)
    rng, n_nodes = Random(3), 60
    adjacency = np.zeros((n_nodes, n_nodes))
    for _ in range(links):
        adjacency[rng.randrange(2, 45), rng.choice([2, rng.randrange(55)])] += 1
    adjacency[0, 1] = adjacency[1, 0] = links
    transition_probs = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    edges = [
        (int(src), int(dst), float(transition_probs[src, dst]))
        for src, dst in zip(*adjacency.nonzero())
    ]
    transition_probs[adjacency.sum(axis=1) == 0] = 1 / n_nodes
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_probs.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    edges_df = make_df(
        spark, columns(source="long", target="long", share="double"), edges
    )
    scores = dict(
        graphs.page_rank(spark.range(n_nodes).toDF("node"), edges_df).collect()
    )
    assert sum(abs(scores[node] - expected[node]) for node in range(n_nodes)) < 1e-8


@pytest.mark.parametrize("crowd", [2, 100])
def test_similar_sets_with_identical_sets_and_oversized_buckets(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "TILE", 3)
    rng = Random(4)
    pool_sizes = [20] * 20 + [22] * 15 + [999] * 25
    sets = {
        user: {(str(n), None) for n in rng.sample(range(pool_size), 20)}
        for user, pool_size in enumerate(pool_sizes)
    }
    sets[60] = {(None, name) for name, _ in sets[0]}
    sets[61] = sets[62] = {("small", None)}
    members = [
        (user, *member) for user, user_set in sets.items() for member in user_set
    ] * 2
    overlaps = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(61), 2)
    }

    members_df = make_df(
        spark, columns(user_id="long", title="string", artist="string"), members
    )
    result = similarity.find_similar_sets(
        members_df, ["title", "artist"], 0.5, 10, bands=60, band_size=4
    )
    expected = [
        (*pair, shared, shared / union)
        for pair, (shared, union) in overlaps.items()
        if 2 * shared >= union
    ]
    assert rows(result) == multiset(*expected)


@pytest.mark.parametrize("threshold", [0.5, 0.6])
def test_bucket_splitting_preserves_all_pairs(spark, monkeypatch, threshold):
    rng = Random(5)
    members = [
        (user, n)
        for user in range(150)
        for n in rng.sample(range(24), rng.randrange(6, 22))
    ]
    members_df = make_df(spark, KEYED_SCHEMA, members)
    results = []
    for max_bucket_size in (1, 1000):
        monkeypatch.setattr(similarity, "CROWD", max_bucket_size)
        results.append(
            rows(
                similarity.find_similar_sets(
                    members_df, ["value"], threshold, 1, bands=16, band_size=4
                )
            )
        )
    assert results[0] == results[1] and any(pair[3] == threshold for pair in results[0])


def test_candidate_pairs_are_bounded_when_all_users_share_items(spark):
    members = [
        (user, n if n < 16 else 100 * (user + 1) + n)
        for user in range(1500)
        for n in range(30)
    ]
    with mock.patch.object(
        similarity, "_bucket_mates", wraps=similarity._bucket_mates
    ) as candidates_spy:
        assert similarity.find_similar_sets(
            make_df(spark, KEYED_SCHEMA, members), ["value"], 0.5, 10, 64, 4
        ).isEmpty()
    assert (
        similarity._bucket_mates(*candidates_spy.call_args.args).count()
        <= 64 * similarity.CROWD**2 / 2
    )


def test_recall_is_high_at_similarity_threshold(spark):
    members = [
        (user, 100 * (user // 2) + 5 * (user % 2) + n)
        for user in range(1000)
        for n in range(15)
    ]
    actual = rows(
        similarity.find_similar_sets(
            make_df(spark, KEYED_SCHEMA, members),
            ["value"],
            0.5,
            10,
            bands=64,
            band_size=4,
        )
    )
    assert set(actual) <= {(user, user + 1, 10, 0.5) for user in range(0, 1000, 2)}
    assert len(actual) >= 480


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_identical_set_pairs_are_distributed_across_partitions(spark):
    members_df = make_df(
        spark,
        KEYED_SCHEMA,
        [(user, value) for user in range(2000) for value in range(10)],
    )
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        sizes = get_partition_sizes(
            similarity.find_similar_sets(
                members_df, ["value"], 0.5, 10, bands=8, band_size=4
            )
        )
    assert sum(sizes) == 1_999_000 and max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_matches_plain_join_and_distributes_hot_key(spark, many_tasks, how):
    skewed_df = make_df(
        spark,
        KEYED_SCHEMA,
        [(1 if n % 10 else n % 7 or None, n) for n in range(20_000)],
    )
    lookup_df = make_df(
        spark,
        columns(user_id="long", label="string"),
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")],
    )
    joined_df = skew.split_join(skewed_df, lookup_df, ["user_id"], "value", how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "user_id", how))
    assert max(get_partition_sizes(joined_df)) < joined_df.count() / 2


def test_hub_edges_are_distributed_across_partitions(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(graphs, "HUB_EDGES", 100)
    send_messages = graphs.sender(
        spark.range(5000).select(lit(0).alias("id"), col("id").alias("to"))
    )
    sizes = get_partition_sizes(send_messages(spark.range(3)))
    assert sum(sizes) == 5000 and max(sizes) < 2500


def test_detect_communities_separates_bridged_cliques(spark):
    edges = [
        (a, b, 5)
        for clique in ([1, 3, 5, 7], [2, 4, 6, 8])
        for a, b in combinations(clique, 2)
    ] + [(7, 8, 1)]
    actual = rows(
        graphs.detect_communities(
            make_df(spark, columns(a="long", b="long", weight="long"), edges)
        )
    )
    assert actual == multiset(*((node, 2 - node % 2) for node in range(1, 9)))


def test_false_positive_candidates_are_pruned_before_exact_comparison(spark):
    rng = Random(6)
    sets = [set(rng.sample(range(400), rng.randrange(50, 140))) for _ in range(200)]
    # Boundary case: a half-size subset with a half-width bitmap, so Jaccard similarity equals the threshold.
    sets += [set(range(64)), set(range(128))]
    members_df = make_df(
        spark,
        KEYED_SCHEMA,
        [(user, n) for user, user_set in enumerate(sets) for n in user_set],
    )
    with mock.patch.object(similarity, "split_join", wraps=skew.split_join) as join_spy:
        actual = rows(
            similarity.find_similar_sets(
                members_df, ["value"], 0.5, 10, bands=64, band_size=3
            )
        )
    assert actual == multiset((200, 201, 64, 0.5))
    compared_members_df, compared_pairs_df = join_spy.call_args.args[:2]
    assert compared_pairs_df.count() == 1 and compared_members_df.count() == 64
