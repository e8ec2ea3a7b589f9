"""Accounts listed in two countries are counted independently in each. All accounts and pages are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlens.models.dropout import predict_dropout
from cohortlens.operators import (
    accounts,
    distribution,
    engagement,
    leaderboards,
    metrics,
    quality,
    survival,
)
from cohortlens.plans import report
from cohortlens.queries import live
from tests.odd_tables import link, build_listing_url
from tests.support import assert_same_rows, frame, rows

OLD, NEW, MEMBERLESS = 39, 48, 50

MEMBERS = [
    (1, OLD, "Ana", date(2020, 3, 1), "male"),
    (1, OLD, "Ana", date(2020, 3, 1), "male"),
    (1, NEW, "Ana B.", date(2022, 5, 3), "female"),
    (2, OLD, "Bo", date(2021, 1, 1), "male"),
    (2, NEW, "Bo", None, "female"),
    (3, OLD, "Cy", date(2030, 1, 1), "female"),
    (3, NEW, "Cy", date(2021, 1, 1), "unknown"),
    (4, NEW, "Di", date(2020, 1, 1), "male"),
]
SOLVES = [
    *[
        (1, OLD, "Ana", 2021, 10),
        (1, NEW, "Ana B.", 2021, 30),
        (1, NEW, "Ana B.", 2023, 70),
    ],
    *[
        (2, OLD, "Bo", 2021, 8170),
        (2, NEW, "Bo", 2022, 9),
        (3, OLD, "Cy", 2021, 5),
        (3, NEW, "Cy", 2024, 6),
    ],
    *[(4, NEW, "Di", 2021, 1), (9, OLD, "Oz", 2021, 2)],
]

OPERATORS = {
    "running points": distribution.member_running_points,
    "top n by gender": leaderboards.top_n_by_gender,
    "metrics by gender": metrics.yearly_metrics_by_gender,
    "one year by gender": partial(metrics.metrics_by_gender_in, year=2023),
    "gender of each solve": lambda members, activity: accounts.join_gender(
        activity, members
    ),
    "standings": lambda *dfs: distribution.compute_member_standings(
        OPERATORS["running points"](*dfs)
    ).drop("site_rank"),
    "retention": engagement.cohort_retention,
    "counters": quality.counter_reconciliation,
    "validation": quality.offending_rows,
    "digest": quality.account_digest,
    "days to first solve": partial(
        survival.days_to_first_solve, groups=["country_id"], event_type="exercise"
    ),
}


def community(spark, members, solves):
    counters = {"score": 10, "exercises_completed": 1, "problems_solved": 0}
    member_rows = (
        {
            "link": link(account_id),
            "country_id": country_id,
            "name": name,
            "signup_date": signup_date,
            "gender": gender,
            **counters,
        }
        for account_id, country_id, name, signup_date, gender in members
    )
    activity_rows = (
        {
            "link": link(account_id),
            "country_id": country_id,
            "name": name,
            "year": year,
            "points": points,
        }
        | {"event_date": date(year, 7, 4), "event_type": "exercise"}
        for account_id, country_id, name, year, points in solves
    )
    return frame(spark, "members", member_rows), frame(spark, "activity", activity_rows)


@pytest.fixture(scope="module")
def runs(start_cases, spark):
    def assert_combined_matches_per_country(name):
        dfs = community(spark, MEMBERS, SOLVES)
        country_results = (
            OPERATORS[name](*(df.filter(f"country_id = {country_id}") for df in dfs))
            for country_id in (OLD, NEW)
        )
        assert_same_rows(
            OPERATORS[name](*dfs),
            [row for result in country_results for row in rows(result)],
        )

    return start_cases(
        test_each_country_gets_the_figures_that_it_gets_by_itself,
        assert_combined_matches_per_country,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_each_country_gets_the_figures_that_it_gets_by_itself(runs, name):
    runs[name].result()


def test_third_country_solve_matches_only_links_with_one_member_row(spark):
    members, activity = community(
        spark,
        MEMBERS,
        [(1, MEMBERLESS, "Ana", 2021, 7), (4, MEMBERLESS, "Di", 2021, 5)],
    )
    assert rows(accounts.join_gender(activity, members), "name", "gender") == [
        ("Ana", "unknown"),
        ("Di", "male"),
    ]
    running_points = distribution.member_running_points(
        members, activity, first_year=2025
    )
    assert rows(
        running_points.filter(col(distribution.CUMULATIVE_POINTS_COLUMN) > 0)
    ) == [(link(4), 2025, NEW, "Di", 5)]


def test_site_wide_totals_count_moved_account_solves_once(spark):
    members, activity = community(spark, MEMBERS[:3], SOLVES[:3])
    running_points = distribution.member_running_points(
        members, activity, first_year=2025, by=()
    )
    assert rows(running_points, "link", distribution.CUMULATIVE_POINTS_COLUMN) == [
        (link(1), 110)
    ]
    assert (
        leaderboards.top_n_by_gender(members, activity, by=())
        .agg(F.sum("points_gained"))
        .first()[0]
        == 110
    )


def test_site_wide_results_deduplicate_moved_accounts(spark):
    members, activity = community(spark, MEMBERS[:3], SOLVES[:3])
    countries = frame(
        spark,
        "countries",
        (
            {"country_id": country_id, "country_name": f"Land {country_id}"}
            for country_id in (OLD, NEW)
        ),
    )
    top_accounts = leaderboards.site_top_accounts(members, activity, countries)
    assert rows(top_accounts) == [
        (2021, 1, link(1), "Ana", "Land 39", 40),
        (2023, 1, link(1), "Ana", "Land 39", 70),
    ]
    milestones = engagement.compute_points_milestones(members, activity)
    assert rows(milestones, "milestone", "days_from_signup") == [(1, 490), (100, 1220)]
    signups = metrics.compute_site_yearly_metrics(members, activity).filter(
        "signups_per_year > 0"
    )
    assert rows(signups, "year", "signups_per_year") == [(2020, 1)]
    assert rows(predict_dropout(members, activity, 2023), "link") == [(link(1),)]


def test_digest_retains_solves_with_unmatched_country(spark):
    digest = quality.account_digest(
        *community(spark, MEMBERS[:3], [*SOLVES[:3], (1, MEMBERLESS, "Ana", 2021, 7)])
    )
    assert rows(digest, "country_id", "activity_rows", "points") == [
        (None, 1, 7),
        (OLD, 1, 10),
        (NEW, 2, 100),
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_stream_counts_each_solve_once_with_country_specific_gender(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    for name, df in zip(
        ("members", "activity"), community(spark, MEMBERS, [*SOLVES[:3], SOLVES[-1]])
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    flows = live.stream_gender_flows(spark, str(tmp_path))
    expected = [
        (OLD, "male", 10),
        (OLD, "unknown", 2),
        (NEW, "female", 30),
        (NEW, "female", 70),
    ]
    assert rows(flows, "country_id", "gender", "points_gained") == expected
