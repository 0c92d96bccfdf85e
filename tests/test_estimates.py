"""Tests for queries with no SQL equivalent, checked against exact brute-force results or a holdout week."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from playtally.functions.times import DAY, WEEK
from playtally.models.recommendations import Recommender
from playtally.operators import graphs, skew
from playtally.queries import catalogue, estimates, listeners
from playtally.schemas import SONG_KEY
from tests.awkward_export import write_edge_case_export
from tests.support import multiset, connect_duckdb, play, rows, write_export

CUTOFF = pd.Timestamp(estimates.TRAINING_CUTOFF, tz="UTC")


@pytest.fixture(scope="module")
def typical(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["typical", "awkward"])
def export(request):
    return request.getfixturevalue(request.param)


def read_history(export):
    return pd.read_parquet(f"{export}/play_history.parquet")


def read_distinct_plays(export):
    """Return deduplicated plays with a non-null user_id and played_at."""
    return (
        read_history(export)
        .dropna(subset=["user_id", "played_at"])
        .drop_duplicates()
        .astype({"user_id": int})
    )


def filter_with_artist(plays):
    return plays[plays.artist_name.fillna("") != ""]


def read_model_scores(warehouse):
    return dict(rows(warehouse.model_scores.read(), "metric", "value").keys())


def test_approx_artist_reach_is_within_tolerance(spark, export):
    plays = filter_with_artist(
        read_history(export).dropna(subset=["user_id", "played_at"])
    )
    daily_users = (
        plays.groupby(["artist_name", plays.played_at.dt.date])
        .user_id.agg(list)
        .to_dict()
    )
    expected = {
        (artist, day, len(users)): len(
            {
                user
                for lag in range(7)
                for user in daily_users.get((artist, day - lag * DAY), ())
            }
        )
        for (artist, day), users in daily_users.items()
    }
    actual = {
        row[:3]: row[3] for row in rows(estimates.approx_artist_reach(spark, export))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - exact) <= max(1, 0.05 * exact)
        for key, exact in expected.items()
    )


def test_high_cardinality_reach_ignores_row_order_and_duplicates(spark, tmp_path):
    history = [
        play(300 * day + user, time=f"2024-01-{day:02}")
        for day in range(1, 10)
        for user in range(500)
    ]
    original, duplicated = (
        rows(estimates.approx_artist_reach(spark, export), "play_date", "listeners_7d")
        for export in (
            write_export(tmp_path / "once", play_history=history),
            write_export(tmp_path / "twice", play_history=history[::-1] * 2),
        )
    )
    assert original == duplicated
    assert all(
        reach == pytest.approx(200 + 300 * min(day.day, 7), rel=0.05)
        for day, reach in original
    )


def test_finds_heavy_hitters_when_songs_exceed_sketch_capacity(spark, tmp_path):
    counts = {(f"rare {n}", "Ana", None): 1 for n in range(80_000)}
    counts |= {(f"hit {n}", "Bo", "Gold"): n for n in range(20, 200, 2)}
    counts |= {("", None, ""): 300, ("", "", None): 400, ("-,🎸", "-", None): 10_000}
    history = [
        play(None, name, None, album, artist)
        for (name, artist, album), n in counts.items()
        for _ in range(n)
    ]
    np.random.default_rng(0).shuffle(history)
    export = write_export(tmp_path, play_history=history + [play(name=None)] * 500)

    result = rows(estimates.approx_heavy_songs(spark, export))
    actual = {row[:3]: row[3] for row in result}
    total = len(history)
    assert {row[4] for row in result} == {total}
    assert all(song in actual for song, n in counts.items() if n >= total / 1000)
    assert all(
        counts[song] >= total / 2000 >= abs(counts[song] - estimate)
        for song, estimate in actual.items()
    )


def test_approx_play_quantiles_are_within_rank_tolerance(spark, export):
    plays = read_distinct_plays(export)
    week_ends = (
        plays.played_at.dt.ceil("D").dt.tz_localize(None).dt.to_period("W-SUN")
    ).dt.end_time.dt.date
    counts = plays.groupby([week_ends, "user_id"]).size()
    result = rows(estimates.approx_play_quantiles(spark, export))
    assert {row[0] for row in result} == set(week_ends)
    for week, n_listeners, *quantiles in result:
        assert n_listeners == len(counts[week])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in counts[week].values
            assert (
                (counts[week] < estimate).mean() - 0.005
                <= q
                <= (counts[week] <= estimate).mean() + 0.005
            )


def test_similar_listeners_approximates_exact_jaccard_pairs(spark, export):
    plays_by_user = read_history(export).dropna(subset=["name"]).groupby("user_id")
    songs_by_user = {
        user: set(plays[list(SONG_KEY)].itertuples(index=False))
        for user, plays in plays_by_user
    }
    song_sets = {
        user: songs for user, songs in songs_by_user.items() if len(songs) >= 10
    }
    overlaps = (
        (a, b, len(song_sets[a] & song_sets[b])) for a, b in combinations(song_sets, 2)
    )
    all_pairs = {
        (a, b, shared, shared / (len(song_sets[a]) + len(song_sets[b]) - shared))
        for a, b, shared in overlaps
    }
    expected = {pair for pair in all_pairs if pair[3] >= 0.5}
    actual = set(rows(listeners.similar_listeners(spark, export)))
    assert actual <= expected
    assert len(expected - actual) <= np.ceil(len(expected) / 10) and all(
        pair[3] < 0.8 for pair in expected - actual
    )


def test_artist_flow_rank_matches_exact_pagerank(spark, export):
    plays = filter_with_artist(read_distinct_plays(export)).sort_values(
        ["user_id", "played_at", "artist_name"]
    )
    plays["artist"], names = pd.factorize(plays.artist_name)
    next_plays = plays.groupby("user_id")[["played_at", "artist"]].shift(-1)
    is_transition = (
        next_plays.played_at - plays.played_at <= pd.Timedelta(minutes=30)
    ) & (next_plays.artist != plays.artist)
    n_artists = len(names)
    transitions = np.zeros((n_artists, n_artists))
    np.add.at(
        transitions,
        (plays.artist[is_transition], next_plays.artist[is_transition].astype(int)),
        1,
    )
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0, transitions / np.maximum(out_degree, 1), 1 / n_artists
    )
    expected = np.linalg.solve(
        np.eye(n_artists) - 0.85 * transition_probs.T,
        np.full(n_artists, 0.15 / n_artists),
    )

    result = (
        catalogue.artist_flow_rank(spark, export).toPandas().set_index("artist_name")
    )
    assert len(result) == n_artists
    np.testing.assert_array_equal(result.moves_in[names], transitions.sum(axis=0))
    np.testing.assert_array_equal(result.moves_out[names], transitions.sum(axis=1))
    np.testing.assert_allclose(result.score[names], expected, rtol=1e-6)


def test_recommendations_beat_popularity_baseline(spark, typical, warehouse):
    plays = filter_with_artist(read_distinct_plays(typical))
    train, holdout = (
        set(zip(split.user_id, split.artist_name))
        for _, split in plays.groupby(plays.played_at > CUTOFF)
    )
    listener_counts = pd.Series([artist for _, artist in train]).value_counts()
    popular = sorted(
        listener_counts.index, key=lambda artist: (-listener_counts[artist], artist)
    )
    train_users = {user for user, _ in train}
    baseline = {
        (user, artist)
        for user in train_users
        for artist in [a for a in popular if (user, a) not in train][:10]
    }

    result = (
        estimates.recommend_artists(spark, typical, warehouse.root)
        .toPandas()
        .sort_values("rank")
    )
    recommended = set(zip(result.user_id, result.artist_name))
    assert (
        len(result) == len(recommended) == 10 * len(train_users)
        and not recommended & train
    )
    assert result.groupby("user_id").score.is_monotonic_decreasing.all()
    assert len(recommended & holdout) >= 1.2 * len(baseline & holdout)
    assert read_model_scores(warehouse) == {
        "hits": len(recommended & holdout),
        "baseline_hits": len(baseline & holdout),
    }


def test_recommends_all_unplayed_artists_when_candidates_are_few(spark, tmp_path):
    user_artists = {1: "ABC", 2: "B", 3: "BC"}
    history = [
        play(user, time="2024-01-01", artist=artist)
        for user in user_artists
        for artist in user_artists[user]
    ]
    result = estimates.recommend_artists(
        spark, write_export(tmp_path, play_history=history)
    )
    assert rows(result, "user_id", "rank", "artist_name") == multiset(
        (2, 1, "C"), (2, 2, "A"), (3, 1, "A")
    )


def test_segments_reduce_variance_and_centroids_are_stored(spark, typical, warehouse):
    plays = read_distinct_plays(typical)
    profiles = pd.crosstab(plays.user_id, plays.played_at.dt.hour, normalize="index")
    result = (
        estimates.listener_segments(spark, typical, warehouse.root)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.segment).mean()
    squared_distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert result.plays.to_dict() == plays.user_id.value_counts().to_dict()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).values.sum()
    assert (
        squared_distances[range(len(result)), result.segment].sum()
        <= 0.85 * total_sum_of_squares
    )
    stored = (
        warehouse.segment_centres.read()
        .toPandas()
        .pivot(index="segment", columns="hour", values="share")
    )
    np.testing.assert_allclose(stored, centroids, atol=0.01)


def test_idle_listener_classifier_meets_auc_threshold(spark, typical, warehouse):
    plays = read_distinct_plays(typical)
    result = (
        estimates.predict_idle_listeners(spark, typical, warehouse.root)
        .toPandas()
        .set_index("user_id")
    )
    is_active = result.index.isin(
        plays.user_id[plays.played_at.between(CUTOFF, CUTOFF + WEEK, inclusive="right")]
    )
    auc = (
        np.sign(
            result.p_idle[~is_active].values[:, None] - result.p_idle[is_active].values
        ).mean()
        + 1
    ) / 2
    assert (
        result.past_plays.to_dict()
        == plays.user_id[plays.played_at <= CUTOFF].value_counts().to_dict()
    )
    assert result.p_idle.between(0, 1).all() and auc >= 0.72
    assert read_model_scores(warehouse) == {"area_under_roc": pytest.approx(auc)}


def test_forecast_beats_naive_last_week_baseline(spark, typical, warehouse):
    plays = filter_with_artist(read_distinct_plays(typical))
    result = (
        estimates.forecast_artist_plays(spark, typical, warehouse.root)
        .toPandas()
        .set_index("artist_name")
    )
    last_week, next_week = (
        plays.artist_name[
            plays.played_at.between(start, start + WEEK, inclusive="right")
        ]
        .value_counts()
        .reindex(result.index, fill_value=0)
        for start in (CUTOFF - WEEK, CUTOFF)
    )
    error = (result.forecast - next_week).abs().sum()
    baseline_error = (last_week - next_week).abs().sum()
    assert set(result.index) == set(plays.artist_name[plays.played_at <= CUTOFF])
    assert (result.last_week_plays == last_week).all() and (result.forecast >= 0).all()
    assert error <= 0.95 * baseline_error
    assert read_model_scores(warehouse) == pytest.approx(
        {"error": error, "baseline_error": baseline_error}
    )


@pytest.mark.parametrize(
    "model",
    [
        estimates.recommend_artists,
        estimates.predict_idle_listeners,
        estimates.forecast_artist_plays,
    ],
)
def test_plays_after_cutoff_do_not_leak_into_training(
    spark, data_root, tmp_path, model
):
    full_export = f"{data_root}/sf0.001"
    train_plays = (
        connect_duckdb(full_export)
        .sql(f"FROM play_history WHERE played_at <= '{CUTOFF}'")
        .fetchall()
    )
    with_holdout, without_holdout = (
        model(spark, export)
        .toPandas()
        .pipe(lambda result: result.sort_values(list(result)[:2], ignore_index=True))
        for export in (full_export, write_export(tmp_path, play_history=train_plays))
    )
    pd.testing.assert_frame_equal(with_holdout, without_holdout, check_exact=True)


@pytest.mark.parametrize(
    "model",
    [
        estimates.listener_segments,
        estimates.predict_idle_listeners,
        estimates.forecast_artist_plays,
    ],
)
def test_models_handle_single_distinct_play(spark, tmp_path, model):
    (prediction,) = rows(
        model(spark, write_export(tmp_path, play_history=[play(time="2024-01-20")] * 2))
    )
    assert prediction[1] == 1 and 0 <= prediction[2] <= 1


def test_forecast_uses_full_play_history(spark, tmp_path):
    rng = np.random.default_rng(0)
    counts = {
        (f"Steady {n}", week): rng.poisson(6) for n in range(40) for week in range(30)
    }
    counts |= {("Older", 28): 50, ("Old", 14): 50}
    history = [
        play(user, time=str(estimates.TRAINING_CUTOFF - week * WEEK), artist=artist)
        for (artist, week), count in counts.items()
        for user in range(count)
    ]
    result = estimates.forecast_artist_plays(
        spark, write_export(tmp_path, play_history=history)
    )
    forecast = dict(rows(result, "artist_name", "forecast").keys())
    assert forecast["Old"] > forecast["Older"] > 0
    assert np.mean([forecast[f"Steady {n}"] for n in range(40)]) == pytest.approx(
        6, rel=0.15
    )


def test_recommendations_match_exact_top_k_with_and_without_salting(
    spark, data_root, monkeypatch
):
    history_df = spark.read.parquet(f"{data_root}/sf0.001/play_history.parquet")
    model = Recommender.fit(history_df)
    recommended = (
        model.suggest().toPandas().sort_values(["user_id", "rank"], ignore_index=True)
    )
    groups = model.groups.toPandas().set_index("artist")
    for user, played in model.tastes.toPandas().set_index("artist").groupby("user_id"):
        affinities = np.log1p(played.plays).groupby(groups.group).sum()
        scores = (groups.share * groups.group.map(affinities).fillna(0)).drop(
            played.index
        )
        np.testing.assert_allclose(
            recommended.score[recommended.user_id == user],
            scores.nlargest(10),
            rtol=1e-5,
        )

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graphs, "HUB_EDGES", 5)
    salted = (
        Recommender.fit(history_df)
        .suggest()
        .toPandas()
        .sort_values(["user_id", "rank"], ignore_index=True)
    )
    pd.testing.assert_frame_equal(salted, recommended, check_exact=True)
