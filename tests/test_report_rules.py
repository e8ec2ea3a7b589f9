"""Test the yearly report's aggregation rules on a dataset small enough to verify by hand."""

from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cohortlens.functions.numbers import MAX_LONG, total
from cohortlens.operators import (
    accounts,
    distribution,
    engagement,
    leaderboards,
    metrics,
    series,
    survival,
)
from cohortlens.schemas import METRICS
from cohortlens.sources.tables import read_members_and_activity
from tests.support import assert_same_rows, frame, rows

SITE_WIDE = {"by": ()}

MEMBERS = [
    ("u1", "Ana", date(2020, 3, 1), "female"),
    ("u2", "Bo", date(2020, 7, 15), "male"),
    ("u2", "Bo", date(2020, 7, 15), "male"),
    ("u3", "Bo", date(2022, 1, 10), "male"),
    ("u4", "Émi", date(2023, 5, 5), "female"),
    ("u5", "Zed", None, "unknown"),
    ("u6", "Cy", None, "male"),
    ("u7", "Di", date(2022, 9, 9), "female"),
]
SOLVES = [
    ("u1", "Ana", 2020, 6, "exercise"),
    ("u1", "Ana", 2020, 6, "exercise"),
    ("u2", "Bo", 2020, 12, "exercise"),
    ("u2", "Bo", 2022, 15, "problem"),
    ("u3", "Bo", 2022, 15, "problem"),
    ("u1", "Ana", 2022, 21, "exercise"),
    ("u4", "Émi", 2022, 3, "exercise"),
    ("u4", "Émi", 2023, 9, "exercise"),
    ("u5", "Zed", 2023, 9, "exercise"),
    ("u6", "Cy", 2023, 0, "exercise"),
    ("u9", "Oz", 2023, 30, "problem"),
]


def make_members_df(spark, members):
    columns = ("link", "name", "signup_date", "gender")
    return frame(
        spark,
        "members",
        ({"country_id": 1, **dict(zip(columns, member))} for member in members),
    )


@pytest.fixture(scope="module")
def members(spark):
    return make_members_df(spark, MEMBERS)


@pytest.fixture(scope="module")
def activity(spark):
    columns = ("link", "name", "year", "points", "event_type")
    return frame(
        spark,
        "activity",
        ({"country_id": 1, **dict(zip(columns, solve))} for solve in SOLVES),
    )


def get_final_points(by_gender):
    return rows(
        series.gender_series(by_gender, ["cumulative_points_eoy"], 2023, 2023),
        "gender",
        "value",
    )


def test_years_are_contiguous_through_as_of_year(members, activity):
    assert rows(
        metrics.yearly_metrics(members, activity, as_of_year=2024, **SITE_WIDE)
    ) == [
        (2020, 2, 2, 24, 24, 3, 3, 0, 0),
        (2021, 0, 2, 0, 24, 0, 3, 0, 0),
        (2022, 2, 4, 54, 78, 2, 5, 2, 2),
        (2023, 1, 5, 48, 126, 3, 8, 1, 3),
        (2024, 0, 5, 0, 126, 0, 8, 0, 3),
    ]


@pytest.mark.parametrize(
    ("signups", "years"),
    [
        ([None], [2026]),
        ([date(2028, 1, 1), None], [2028]),
        ([date(2025, 1, 1), date(2027, 1, 1)], [2025, 2026, 2027]),
    ],
)
def test_year_range_without_activity(spark, activity, signups, years):
    members = make_members_df(
        spark,
        [(f"u{n}", "Al", signup_date, "male") for n, signup_date in enumerate(signups)],
    )
    assert rows(metrics.yearly_metrics(members, activity.limit(0)), "year") == [
        (year,) for year in years
    ]


@pytest.mark.parametrize("by", [(), ("country_id",)])
@pytest.mark.parametrize(
    "operator",
    [
        metrics.yearly_metrics,
        metrics.yearly_metrics_by_gender,
        leaderboards.top_n_by_gender,
        distribution.member_running_points,
    ],
)
def test_empty_members_table_produces_no_rows(spark, activity, operator, by):
    assert rows(operator(make_members_df(spark, []), activity, by=by)) == []


def test_gender_breakdown_excludes_null_signup_dates_and_unmatched_accounts(
    members, activity
):
    by_gender = metrics.yearly_metrics_by_gender(members, activity)
    assert by_gender.count() == 4 * 2 * 8
    assert get_final_points(by_gender) == [("female", 45), ("male", 42)]


def test_gender_breakdown_includes_unknown_group_when_it_has_a_signup(spark, activity):
    members = make_members_df(
        spark, [*MEMBERS, ("u8", "Lu", date(2021, 1, 1), "unknown")]
    )
    by_gender = metrics.yearly_metrics_by_gender(members, activity)
    assert get_final_points(by_gender) == [
        ("female", 45),
        ("male", 42),
        ("unknown", 39),
    ]


def test_segments_by_any_member_column(members, activity):
    with_club = members.withColumn(
        "club", when(col("name") < "C", "A-B").otherwise("C-Z")
    )
    by_club = metrics.yearly_metrics_by_gender(with_club, activity, segment="club")
    assert get_final_points(by_club.withColumnRenamed("club", "gender")) == [
        ("A-B", 75),
        ("C-Z", 12),
    ]


def test_top_n_groups_by_name_and_breaks_ties_by_code_point(activity):
    assert rows(leaderboards.top_n(activity, **SITE_WIDE)) == [
        (2020, 1, "Ana", 12),
        (2020, 2, "Bo", 12),
        (2022, 1, "Bo", 30),
        (2022, 2, "Ana", 21),
        (2022, 3, "Émi", 3),
        (2023, 1, "Oz", 30),
        (2023, 2, "Zed", 9),
        (2023, 3, "Émi", 9),
    ]


def test_ranking_by_link_separates_accounts_with_same_name(members, activity):
    ranked = leaderboards.top_n(activity, n=2, identity="link", **SITE_WIDE)
    assert rows(leaderboards.podium(ranked, places=2, identity="link", **SITE_WIDE))[
        1
    ] == (2022, "u1", "u2")
    leaders = leaderboards.top_member_by_gender(
        members, activity, identity="link", **SITE_WIDE
    )
    assert rows(leaders.filter("year = 2022")) == [
        (2022, "female", "u1", 21),
        (2022, "male", "u2", 15),
    ]


def test_podiums_by_gender(members, activity):
    ranked = leaderboards.top_n_by_gender(members, activity, **SITE_WIDE)
    podium = leaderboards.podium_by_gender(ranked, **SITE_WIDE)
    assert rows(podium.filter("year = 2023")) == [
        (2023, "female", "Émi", None),
        (2023, "male", "Cy", None),
        (2023, "unknown", "Oz", "Zed"),
    ]
    assert rows(leaderboards.podium_side_by_side(podium, **SITE_WIDE))[1] == (
        2022,
        "Bo",
        "—",
        "Ana",
        "Émi",
    )
    assert rows(leaderboards.podium_points(ranked, first_year=2021, **SITE_WIDE))[
        :3
    ] == [
        (2022, "female", 21, 3),
        (2022, "male", 30, 0),
        (2022, "unknown", 0, 0),
    ]


def test_running_points_include_activity_before_range_and_signup(members, activity):
    running_df = distribution.member_running_points(
        members, activity, first_year=2022, last_year=2023
    )
    unchanged_totals = {"u1": 33, "u2": 27, "u3": 15, "u7": 0}
    expected = [
        (link, year, points)
        for link, points in unchanged_totals.items()
        for year in (2022, 2023)
    ]
    assert_same_rows(
        running_df.select("link", "year", distribution.CUMULATIVE_POINTS_COLUMN),
        [*expected, ("u4", 2023, 12)],
    )
    assert rows(running_df.drop(distribution.CUMULATIVE_POINTS_COLUMN)) == rows(
        distribution.build_member_year_roster(members, 2022, 2023)
    )


@pytest.mark.parametrize(
    ("totals", "figures", "outliers"),
    [
        ([5], (5, 5, 5, 5, 5, 5), []),
        ([0, 15, 27, 33], (11.25, 21, 28.5, 18.75, 0, 33), []),
        ([0, 0, 0, 100], (0, 0, 25, 25, 0, 25), [(100, "high")]),
        ([0, 7, 7, 7, 7, 8], (7, 7, 7, 6, 7, 7), [(0, "low"), (8, "high")]),
        ([0, 0, 1, 2, 5], (0, 1, 2, 1.6, 0, 5), []),
    ],
    ids=[
        "one member",
        "interpolated",
        "whisker not inside box",
        "flat box",
        "value on fence",
    ],
)
def test_box_plot_stats_and_outliers(spark, totals, figures, outliers):
    running_df = spark.createDataFrame(
        [(f"u{n}", 2020, total) for n, total in enumerate(totals)],
        f"link string, year int, {distribution.CUMULATIVE_POINTS_COLUMN} long",
    )
    stats_df = distribution.compute_box_plot_stats(running_df, **SITE_WIDE)
    assert_same_rows(
        stats_df, [(2020, len(totals), len(outliers), *figures, max(totals))]
    )
    assert (
        rows(
            distribution.points_outliers(running_df, stats_df, **SITE_WIDE),
            distribution.CUMULATIVE_POINTS_COLUMN,
            "side",
        )
        == outliers
    )


def test_gini_matches_pairwise_mean_difference_formula(activity):
    points = [9, 9, 0, 30]
    gini = sum(abs(x - y) for x in points for y in points) / (2 * 4 * 48)
    concentration = distribution.compute_points_concentration(
        activity, **SITE_WIDE
    ).filter("year = 2023")
    assert_same_rows(concentration, [(2023, 4, 48, 62.5, gini)])


def test_gender_shares_omit_zero_values(members, activity):
    by_gender = metrics.yearly_metrics_by_gender(members, activity)
    shares = series.gender_share(
        by_gender, 2023, ["cumulative_points_eoy", "cumulative_problems_eoy"]
    )
    assert rows(shares, "gender", "value", "total") == [
        ("female", 45, 87),
        ("male", 2, 2),
        ("male", 42, 87),
    ]


@pytest.mark.parametrize("by", [(), ("country_id",)])
def test_single_year_gender_metrics_match_full_series(spark, odd_dir, by):
    dfs = read_members_and_activity(spark, str(odd_dir))
    full_series = rows(metrics.yearly_metrics_by_gender(*dfs, by))
    first, *middle, last = sorted({row[len(by)] for row in full_series})
    years = first - 1, first, middle[len(middle) // 2], last, last + 1
    per_year_dfs = (
        metrics.metrics_by_gender_in(*dfs, year, METRICS, by) for year in years
    )
    assert_same_rows(
        reduce(DataFrame.union, per_year_dfs),
        [row for row in full_series if row[len(by)] in years],
    )
    assert rows(metrics.metrics_by_gender_in(*dfs, first, ["no_such_metric"], by)) == []


def test_totals_are_exact_and_saturate_on_overflow(spark):
    cap = MAX_LONG
    groups = [
        [1, -3, None],
        [None],
        [2**32 - 1] * 3,
        [cap, 0],
        [cap, 1],
        [-cap, -2],
        [cap, cap, -cap, -cap, -5],
    ]
    records = [
        (group, pos, value)
        for group, values in enumerate(groups)
        for pos, value in enumerate(values)
    ]
    df = spark.createDataFrame(records, "`a group` int, place int, `a.value` long")
    expected_sums = [-2, None, 3 * (2**32 - 1), cap, cap, -cap, -5]
    assert rows(df.groupBy("a group").agg(total("a.value"))) == list(
        enumerate(expected_sums)
    )
    running_df = df.select("a group", "place", total("a.value", ["a group"], "place"))
    assert [value for *_, value in rows(running_df)[-5:]] == [cap, cap, cap, 0, -5]


def test_survival_curve_matches_manual_calculation(spark):
    signups = [
        (f"u{n}", "Al", date(2025, 12, day), "male")
        for n, day in enumerate([21, 21, 21, 21, 28])
    ]
    members = make_members_df(
        spark, [*signups, *signups[:1], ("u5", "Al", date(2026, 1, 1), "male")]
    )
    events = [
        ("u0", date(2025, 1, 1)),
        ("u1", date(2025, 12, 26)),
        ("u1", date(2025, 12, 30)),
        ("u2", date(2026, 1, 1)),
    ]
    solves = frame(
        spark,
        "activity",
        (
            {"link": link, "event_date": day, "event_type": "problem"}
            for link, day in events
        ),
    )
    curve = survival.time_to_first_problem(members, solves, **SITE_WIDE).drop("gender")
    assert_same_rows(
        curve,
        [
            (0, 5, 1, 0, 0.8),
            (3, 4, 0, 1, 0.8),
            (5, 3, 1, 0, 1.6 / 3),
            (10, 2, 0, 2, 1.6 / 3),
        ],
    )


def test_series_bounds_filter_rows_without_changing_values(members, activity):
    yearly = metrics.yearly_metrics(members, activity)
    filtered = series.metric_series(
        yearly, ["cumulative_points_eoy", "no_such_metric"], 2022, 2023
    )
    assert rows(filtered, "year", "value") == [(2022, 78), (2023, 126)]
    assert (
        rows(series.metric_series(yearly, ["no_such_metric"]))
        == rows(series.metric_series(yearly, []))
        == []
    )


def test_grid_fills_missing_combinations_with_zero(spark):
    sparse = spark.createDataFrame(
        [(2020, "male", "m", 4), (2023, "female", "m", 5)],
        "year int, gender string, metric string, value long",
    )
    assert rows(series.year_gender_grid(sparse, ["m"], **SITE_WIDE)) == [
        (2020, "female", 0),
        (2020, "male", 4),
        (2023, "female", 5),
        (2023, "male", 0),
    ]


COMMUNITY_OPERATORS = [
    metrics.yearly_metrics,
    metrics.yearly_metrics_by_gender,
    leaderboards.top_n_by_gender,
    distribution.member_running_points,
    engagement.cohort_retention,
]


@pytest.mark.parametrize("operator", COMMUNITY_OPERATORS)
def test_preaggregated_activity_produces_same_result(spark, odd_dir, operator):
    members, activity = read_members_and_activity(spark, str(odd_dir))
    assert_same_rows(
        operator(members, accounts.account_years(activity)),
        rows(operator(members, activity)),
    )


@pytest.mark.parametrize("operator", [*COMMUNITY_OPERATORS, metrics.monthly_metrics])
def test_combined_run_matches_single_country_run(spark, sample_dir, operator):
    dfs = read_members_and_activity(spark, str(sample_dir))
    single_country_df = operator(
        *(df.filter("country_id = 48") for df in dfs), **SITE_WIDE
    )
    assert_same_rows(
        single_country_df,
        rows(operator(*dfs).filter("country_id = 48").drop("country_id")),
    )
