"""Test the ML models for optimality where it can be verified, and for holdout accuracy otherwise."""

from collections import Counter, defaultdict
from dataclasses import astuple
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, year

from cohortlens.models import difficulty, dropout, recommendations, segments
from cohortlens.queries import engagement, tasks
from cohortlens.session import run_concurrently
from cohortlens.sources.tables import read_members_and_activity, read_table
from cohortlens.sources.versions import get_current_version_dir
from tests.support import assert_matches_sql, frame, read_records, rows, run_sql


def fit_reference_rasch(solved):
    """Return Rasch difficulties, fitted jointly with abilities by Newton's method on the full outcome matrix."""
    num_accounts = len(solved)
    params = np.zeros(sum(solved.shape))
    for _ in range(40):
        probs = 1 / (
            1 + np.exp(params[None, num_accounts:] - params[:num_accounts, None])
        )
        residuals = probs - solved
        variance = probs * (1 - probs)
        gradient = np.concatenate([residuals.sum(1), -residuals.sum(0)]) + params
        hessian = np.block(
            [
                [np.diag(variance.sum(1) + 1), -variance],
                [-variance.T, np.diag(variance.sum(0) + 1)],
            ]
        )
        params -= np.linalg.solve(hessian, gradient)
    return params[num_accounts:]


def test_difficulties_match_reference_rasch_fit(spark, data_dir):
    sql = "SELECT DISTINCT link, regexp_extract(label, 'Problème ?#([0-9]+)', 1) AS n FROM raw_activity WHERE n <> ''"
    _, pairs = run_sql(sql, data_dir)
    (_, account_idx), (problems, problem_idx) = (
        np.unique(column, return_inverse=True) for column in zip(*pairs)
    )
    solved = np.zeros((account_idx.max() + 1, len(problems)))
    solved[account_idx, problem_idx] = 1
    actual = rows(
        difficulty.estimate_problem_difficulty(
            read_table(spark, str(data_dir), "raw_activity")
        )
    )
    assert [row[:2] for row in actual] == list(zip(problems, solved.sum(0)))
    assert [row[2] for row in actual] == pytest.approx(
        fit_reference_rasch(solved), abs=1e-5
    )


@pytest.mark.parametrize("copies", [1, 10**4, 10**9])
def test_difficulty_fit_converges_for_any_number_of_accounts(copies):
    """Nested histories, where solving a problem implies solving all easier ones, are the hardest to fit."""
    counts = np.arange(1, 101)
    fitted = difficulty.fit_difficulties(
        counts, np.full(100, copies), counts * copies, np.ones(100)
    )
    assert (np.diff(fitted) < 0).all()


def test_segments_are_compact_stable_and_ordered_by_points(spark, sample_dir):
    segments_df = segments.segment_members(
        read_table(spark, str(sample_dir), "activity")
    )
    totals_sql = """
        SELECT link, sum(points)::BIGINT AS points, count(*) FILTER (event_type = 'exercise') AS exercises,
            count(*) FILTER (event_type = 'problem') AS problems, count(DISTINCT event_date) AS active_days
        FROM activity GROUP BY link"""
    assert_matches_sql(segments_df.drop("segment"), totals_sql, sample_dir)

    data = np.array(rows(segments_df.drop("link")))
    log_features = np.log1p(data[:, :4])
    labels = data[:, 4] - 1
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array(
        [scaled_features[labels == cluster].mean(0) for cluster in range(5)]
    )
    nearest_centroid = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.2 * (
        scaled_features**2
    ).sum()
    assert (
        np.diff([data[labels == cluster, 0].mean() for cluster in range(5)]) > 0
    ).all()


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([0] * 200 + [1, 2, 3, 900], [1] * 200 + [2, 3, 4, 5]),
        ([-5, 0, 7], [1, 1, 2]),
        ([7, 7, 7], [1, 1, 1]),
    ],
    ids=["five kinds", "two kinds", "all alike"],
)
def test_low_cardinality_input_gets_one_segment_per_feature_vector(
    spark, points, expected
):
    activity = frame(
        spark,
        "activity",
        ({"link": f"{n:03}", "points": p} for n, p in enumerate(points)),
    )
    assert [
        segment
        for _, segment in rows(segments.segment_members(activity), "link", "segment")
    ] == expected


def test_dropout_risk_beats_constant_baseline_on_holdout_year(spark, sample_dir):
    scored = dropout.backtest_dropout_risk(
        *read_members_and_activity(spark, str(sample_dir))
    )
    outcomes_sql = """
        SELECT DISTINCT link, link NOT IN (SELECT link FROM activity WHERE year = 2025) AS dropped_out
        FROM activity WHERE year = 2024"""
    assert_matches_sql(scored.drop("risk"), outcomes_sql, sample_dir)

    risk, dropped_out = map(np.array, zip(*rows(scored, "risk", "dropped_out")))
    auc = (np.sign(risk[dropped_out, None] - risk[None, ~dropped_out]).mean() + 1) / 2
    brier_score = ((risk - dropped_out) ** 2).mean()
    assert auc >= 0.75 and brier_score < dropped_out.var()
    expected_metrics = (
        pytest.approx(auc, abs=1e-3),
        pytest.approx(brier_score),
        pytest.approx(dropped_out.var()),
    )
    assert dropout.evaluate_backtest(scored) == dropout.BacktestMetrics(
        len(risk), *expected_metrics
    )


def test_dropout_risk_does_not_leak_future_data(spark, data_dir):
    members, activity = read_members_and_activity(spark, str(data_dir))
    as_of_tables = members.filter(year("signup_date") <= 2024), activity.filter(
        col("year") <= 2024
    )
    full_data_risks = dict(rows(dropout.predict_dropout(members, activity, 2024)))
    assert full_data_risks == pytest.approx(
        dict(rows(dropout.predict_dropout(*as_of_tables, 2024))), abs=1e-6
    )
    assert all(0 <= risk <= 1 for risk in full_data_risks.values())


def test_dropout_risk_defaults_to_half_without_training_data(spark):
    activity = frame(spark, "activity", [{"link": "u1", "year": 2024}])
    assert rows(
        dropout.backtest_dropout_risk(frame(spark, "members", []), activity)
    ) == [("u1", 0.5, True)]


def make_holdout_split(data_dir):
    """Return the held-out task of each eligible account and the training tasks of every account."""
    records = [row for row in read_records(data_dir, "raw_activity") if row["label"]]
    records.sort(key=lambda row: (row["fetched_at"], row["fetch_id"], -row["row_pos"]))
    solved = defaultdict(set)
    for row in records:
        solved[row["link"]].add(row["label"])
    holdout = {
        row["link"]: row["label"] for row in records if len(solved[row["link"]]) >= 10
    }
    return holdout, {
        link: labels - {holdout.get(link)} for link, labels in solved.items()
    }


def assert_valid_recommendations(recommendations_df, hit_rates, data_dir):
    holdout, training = make_holdout_split(data_dir)
    solver_counts = Counter(label for labels in training.values() for label in labels)
    by_popularity = sorted(
        solver_counts, key=lambda label: (-solver_counts[label], label)
    )
    recommended = defaultdict(list)
    for link, rank, label, is_held_out in rows(recommendations_df):
        recommended[link].append(label)
        assert (rank, is_held_out) == (len(recommended[link]), label == holdout[link])
    candidates = {
        link: [label for label in by_popularity if label not in training[link]]
        for link in holdout
    }
    for link, labels in candidates.items():
        assert (
            len(recommended[link])
            == len(set(recommended[link]) & set(labels))
            == min(10, len(labels))
        )
    assert hit_rates == recommendations.HitRates(
        len(holdout),
        model_hits=sum(label in recommended[link] for link, label in holdout.items()),
        most_solved_hits=sum(
            label in candidates[link][:10] for link, label in holdout.items()
        ),
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommendations_df, hit_rates = recommendations.back_test(
        read_table(spark, str(sample_dir), "raw_activity")
    )
    assert_valid_recommendations(recommendations_df, hit_rates, sample_dir)
    assert hit_rates.model_hits >= 1.1 * hit_rates.most_solved_hits


def test_recommendations_cover_all_blocks_and_shards(scattered, odd_dir, monkeypatch):
    monkeypatch.setattr(recommendations, "ACCOUNTS_PER_SHARD", 2)
    raw_activity = read_table(scattered, str(odd_dir), "raw_activity")
    assert_valid_recommendations(
        *recommendations.back_test(raw_activity, tasks_per_block=1), odd_dir
    )


def test_recommendations_are_independent_of_block_size(spark, sample_dir):
    raw_activity = read_table(spark, str(sample_dir), "raw_activity")
    num_tasks = len(set().union(*make_holdout_split(sample_dir)[1].values()))
    trials = [
        partial(
            recommendations.back_test, raw_activity, tasks_per_block=-(-num_tasks // n)
        )
        for n in (1, 4, 13)
    ]
    results = run_concurrently(spark, trials)
    for recommendations_df, hit_rates in results:
        assert rows(recommendations_df) == rows(results[0][0])
        assert hit_rates.model_hits >= 1.1 * hit_rates.most_solved_hits


def test_backtest_metrics_are_written_as_tables(spark, odd_dir, tmp_path):
    def read_metrics(name):
        (row,) = spark.read.parquet(
            get_current_version_dir(spark, str(tmp_path / name), "table")
        ).collect()
        return row

    scored = engagement.dropout_risk(spark, str(odd_dir), str(tmp_path / "dropout"))
    assert tuple(read_metrics("dropout")) == pytest.approx(
        astuple(dropout.evaluate_backtest(scored))
    )
    hits = (
        tasks.task_recommendations(spark, str(odd_dir), str(tmp_path / "tasks"))
        .filter("held_out")
        .count()
    )
    metrics = read_metrics("tasks")
    assert (metrics.model_hits, metrics.model_hit_rate) == (
        hits,
        hits / len(make_holdout_split(odd_dir)[0]),
    )
    assert metrics.most_solved_hit_rate == metrics.most_solved_hits / metrics.accounts
