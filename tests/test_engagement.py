"""Tests for engagement metrics with non-default parameters, on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from cohortlens.operators import engagement, metrics
from tests.support import assert_same_rows, frame, rows


def january_date(day):
    return date(2024, 1, day)


def solves(spark, *events):
    records = (
        {"link": link, "event_date": january_date(day), "points": points}
        for link, day, points in events
    )
    return frame(spark, "activity", records)


def test_rolling_window_counts_distinct_accounts(spark):
    activity = solves(
        spark, ("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("b", 2, 10), ("a", 6, 100)
    )
    assert rows(engagement.rolling_active_members(activity, windows=(2, 3), by=())) == [
        (january_date(1), 1, 1, 1),
        (january_date(2), 2, 2, 15),
        (january_date(3), 2, 2, 15),
        (january_date(4), 0, 2, 14),
        (january_date(5), 0, 0, 0),
        (january_date(6), 1, 1, 100),
    ]


def test_milestone_is_reached_once_despite_negative_points(spark):
    activity = solves(spark, ("a", 1, 12), ("a", 2, -9), ("a", 3, 30))
    members = frame(spark, "members", [{"link": "a", "signup_date": january_date(2)}])
    assert rows(
        engagement.compute_points_milestones(
            members, activity, milestones=(5, 10, 20, 50)
        )
    ) == [
        ("a", 5, january_date(1), 12, -1),
        ("a", 10, january_date(1), 12, -1),
        ("a", 20, january_date(3), 33, 1),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    activity = solves(
        spark, *(("a", day, 0) for day in (1, 3, 4, 4, 10, 11)), ("b", 7, 0)
    )
    assert rows(engagement.compute_activity_streaks(activity)) == [
        ("a", 5, 3, 2, january_date(3), 5),
        ("b", 1, 1, 1, january_date(7), 0),
    ]


@pytest.mark.parametrize(
    ("gap_minutes", "sizes"),
    [(0, [1, 1, 2, 1]), (9, [1, 3, 1]), (10, [4, 1]), (11, [5])],
)
def test_gap_equal_to_threshold_continues_session(spark, gap_minutes, sizes):
    times = [
        "31/12/23 23h55",
        "1/01/24 00h05",
        "1/01/24 00h06",
        "1/1/24 00h06",
        "1/01/24 00h17",
        "1/01/24",
    ]
    raw_activity = frame(
        spark, "raw_activity", ({"link": "a", "date_raw": time} for time in times)
    )
    sessions = rows(
        engagement.sessionize_solves(raw_activity, gap_minutes),
        "session_start",
        "solves",
    )
    assert sessions[0][0] == datetime(2023, 12, 31, 23, 55)
    assert [size for _, size in sessions] == sizes


def test_forecast_excludes_target_year_and_is_non_negative(spark):
    signups = [2020] * 7 + [2021] * 4 + [2022] + [2023] * 50
    members = frame(
        spark,
        "members",
        ({"link": str(n), "signup_date": date(y, 1, 1)} for n, y in enumerate(signups)),
    )
    yearly = metrics.yearly_metrics(members, solves(spark), by=(), as_of_year=2023)
    forecast = metrics.forecast_yearly_metrics(yearly, by=(), target_year=2023)
    assert_same_rows(
        forecast.filter("metric = 'signups_per_year'"),
        [("signups_per_year", 3, -3.0, 0.0, 50)],
    )
