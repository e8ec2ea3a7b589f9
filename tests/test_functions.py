"""Tests for column expressions on hand-picked inputs. The malformed strings are synthetic."""

import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from cohortlens.functions import cells, dates, text, urls
from cohortlens.settings import Site

NBSP = "\N{NO-BREAK SPACE}"


def signup(sentence, site_name="Example"):
    signup_date = dates.french_date(cells.extract_signup_date_text(sentence, site_name))
    return struct(signup_date, cells.extract_signup_gender(sentence, site_name))


CASES = {
    dates.french_date: {
        "3 août 2024": date(2024, 8, 3),
        "Février 2021": date(2021, 2, 1),
        f"\n 03{NBSP}DÉCEMBRE  2019 ": date(2019, 12, 3),
        "5 mai 99": date(99, 5, 5),
        **dict.fromkeys(
            [
                "3 aout 2024",
                "31 février 2023",
                "1er mai 2020",
                "0 mai 2020",
                "2023",
                "",
                None,
            ]
        ),
    },
    dates.activity_date: {
        "4/07/24 08h15": date(2024, 7, 4),
        f"{NBSP}4/7/24\nsuite": date(2024, 7, 4),
        "9/09/2025": date(2020, 9, 9),
        **dict.fromkeys(["31/02/24", "le 4/07/24", "2024-07-04", "hier", "", None]),
    },
    dates.activity_time: {
        "4/07/24 08h15": datetime(2024, 7, 4, 8, 15),
        "29/03/26 02h30": datetime(2026, 3, 29, 2, 30),
        **dict.fromkeys(
            [
                "4/07/24",
                "4/07/24 24h00",
                "4/07/24 8h15",
                " 4/07/24 08h15",
                "4/07/24 08h15\n",
                None,
            ]
        ),
    },
    dates.export_date: {
        "02/29/2020": date(2020, 2, 29),
        **dict.fromkeys(
            ["02/29/2021", "2/9/2020", "29/02/2020", "2020-02-29", "01/01/0000", None]
        ),
    },
    dates.export_year: {
        "03/01/2020": 2020,
        "99/99/2020": 2020,
        "03/01/20": 20,
        "// -7 ": -7,
        **dict.fromkeys(
            ["2020-03-01", "1/2/x", "03/01/2020/", "1/1/2147483648", "", None]
        ),
    },
    cells.counter: {
        f"1{NBSP}234": 1234,
        "-5": 5,
        "12/260": 12260,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "\N{ARABIC-INDIC DIGIT SIX}", "abc", "", None], 0),
    },
    cells.points_awarded: {
        "+ 75": 75,
        "+ 1 200": 1,
        "4 + 2": 4,
        **dict.fromkeys(["75", "+", "+" + "9" * 22, None], 0),
    },
    cells.activity_type: {
        **dict.fromkeys(["Problème #12", "Un Problème#"], "problem"),
        **dict.fromkeys(
            ["Exercice 3", "problème #12", f"Problème{NBSP}#12", "Théorie", None],
            "exercise",
        ),
    },
    cells.problem_number: {
        "Problème #07 - x": "07",
        "Problème #x Problème#9": "9",
        "Problème 4": None,
        None: None,
    },
    signup: {
        "s'est inscrite sur Example le 3 août 2024": (date(2024, 8, 3), "female"),
        "s'est inscrit sur Example le5 mai 2020": (date(2020, 5, 5), "male"),
        "s'est inscrit sur Example le 5 mai 2020 s'est inscrite sur Example le 31 juin 2021": (
            None,
            "female",
        ),
        "s'est inscrit sur Example le 31 février 2023": (None, "male"),
        "s'est inscrite sur Example le 1er mai 2020": (None, "unknown"),
        "s’est inscrit sur Example le 5 mai 2020": (None, "unknown"),
        None: (None, "unknown"),
    },
    text.strip: {f"{NBSP}\n a  b\t\N{IDEOGRAPHIC SPACE}": "a  b", NBSP: "", None: None},
    urls.absolute_link: {
        "/users/1": "https://example.org/users/1",
        "users/1": "https://example.orgusers/1",
        "http://example.net/a": "http://example.net/a",
        None: None,
    },
    urls.listing_country: {
        "https://example.org/users?country=48&page=2&title=0": 48,
        "https://example.org/users?country=048&page=2&title=0": None,
        "https://exampleXorg/users?country=48&page=2&title=0": None,
        "https://example.org/users?country=48&page=2&title=0\n": None,
    },
    urls.is_profile_url: {
        "https://example.org/users/12": True,
        "https://example.org/users/12/": False,
        "https://example.org/users/": False,
    },
}


def evaluate(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "cell string")
    return dict(df.select("cell", function(col("cell"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(either_mode, function):
    assert evaluate(either_mode, function, CASES[function]) == CASES[function]


def test_site_name_is_matched_literally(spark):
    expected = {
        r"s'est inscrit sur A.B (\E) le 5 mai 2020": (date(2020, 5, 5), "male"),
        r"s'est inscrit sur AxB (\E) le 5 mai 2020": (None, "unknown"),
    }
    assert (
        evaluate(spark, lambda sentence: signup(sentence, r"A.B (\E)"), expected)
        == expected
    )


def test_listing_url_round_trips_with_custom_base_url(spark):
    site = Site(base_url="http://example.net/100%+")
    url = urls.build_listing_url(lit(7), lit(12), site)
    parsed = spark.range(1).select(
        urls.listing_country(url, site), urls.extract_listing_page(url, site)
    )
    assert tuple(parsed.first()) == (7, 12)


def test_whitespace_matches_unicode_definition():
    # Python also treats four ASCII separators as whitespace, which Unicode does not.
    expected = {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(text.WHITE_SPACE) == expected
