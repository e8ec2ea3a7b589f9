"""Small input tables full of edge cases. All names, pages and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from html import escape
from pathlib import Path

from cohortlens.schemas import COUNTER_COLUMNS
from tests.support import add_parquet_file

SITE = "https://example.org"

NAMES = [
    "Ana",
    "ana",
    "Bo",
    "Bo ",
    "Zed",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}mi",
    "E\N{COMBINING ACUTE ACCENT}mi",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{OCTOPUS} Oz",
    'Jo "le Grand", fils',
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "#hash",
    " double  space ",
    "",
    None,
]
NBSP = "\N{NO-BREAK SPACE}"
ARABIC_INDIC_SIX = "\N{ARABIC-INDIC DIGIT SIX}"
COUNTER_CELLS = [
    "0",
    "12",
    f"1{NBSP}234",
    "12/444",
    "-5",
    "–",
    "",
    None,
    "9" * 22,
    str(2**63),
    "0" * 30 + "7",
    ARABIC_INDIC_SIX,
]
FRENCH_DATES = [
    "3 août 2024",
    "03 AOÛT 2024",
    "003 mai 02020",
    "Février 2021",
    f" 9{NBSP}mars  2019\n",
    "29 février 2020",
    "29 février 2023",
    "3 aout 2024",
    "3 aou\N{COMBINING CIRCUMFLEX ACCENT}t 2024",
    "1er mai 2020",
    "0 mai 2020",
    "5 mai 0000",
    "5 mai 12345",
    "5 mai 99",
    "le 5 mai 2020",
    "5 2020",
    "2023",
    f"{ARABIC_INDIC_SIX} mai 2020",
    "",
    None,
]
SIGNUP_TEXTS = [
    "s'est inscrit sur Example le 5 mai 2020",
    "Ana s'est inscrite sur Example le3 août 2024.",
    f"s'est inscrite sur Example le{NBSP}\n1 JANVIER 2019",
    "s'est inscrit sur Example le 5 mai 2020, puis s'est inscrite sur Example le 6 juin 2021",
    "s'est inscrite sur Example le 1er mai 2020 et s'est inscrit sur Example le 2 mai 2020",
    "s'est inscrite sur Example le 31 février 2023 s'est inscrite sur Example le 1 mars 2023",
    "s'est inscrit sur Example le 3 aout 2024",
    "s'est inscrit sur Example le 3 aou\N{COMBINING CIRCUMFLEX ACCENT}t 2024",
    "s'est inscrit sur Example le 9 mars 20281",
    "s’est inscrit sur Example le 5 mai 2020",
    "s'est inscrit sur Ailleurs le 5 mai 2020",
    "",
    None,
]
POINT_CELLS = [
    "+ 6",
    "+6",
    f"+{NBSP}3",
    "+ 1 200",
    "75",
    "+",
    "4 + 2",
    "- 3",
    "+ " + "9" * 22,
    f"+ {ARABIC_INDIC_SIX}",
    "",
    None,
]
EDGE_CASE_DATE_CELLS = [
    "9/09/2025",
    "4/7/24",
    f"{NBSP}4/07/24 08h15 ",
    "4/07/24 24h00",
    "4/07/24 08h15\n",
    "31/02/24 10h00",
    "0/1/24",
    "123/1/24",
    "hier",
    "",
    None,
]
LABELS = [
    *(f"Exercice {number} - Suites" for number in range(1, 7)),
    *(f"Problème #{number} - Cercles" for number in ("7", "07", "10", "123")),
    "Problème#10",
    "problème #5",
    "Problème # sans numéro, puis Problème #9",
    "\N{OCTOPUS}" * 80 + " Exercice",
    "\N{OCTOPUS}" * 80 + " Problème #11",
    "",
    None,
]
EXPORT_COUNTERS = ["0", "12", "007", " 4 ", "9" * 18] * 12 + [
    "12.0",
    "-1",
    "\t3",
    "3\n",
    "9" * 19,
    "",
    None,
]
EXPORT_DATES = [
    "03/01/2020",
    "12/31/2024",
    " 02/29/2020 ",
    "02/29/2021",
    "99/99/2020",
    "3/1/2020",
    "03/01/20",
    "03/01/0000",
    "2020-03-01",
    "1/2/x",
    "03/01/2020/",
    "// -7\n",
    "1/1/2147483648",
    "  ",
    "",
    None,
]

# The day daylight saving time starts in Europe, when local times from 02:00 to 03:00 do not exist.
DST_START_DAY = datetime(2026, 3, 29)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all input tables into ``data_dir``, each shuffled and split across three files."""
    rng = random.Random(seed)
    tables = {
        "countries": [
            {"country_id": country, "country_name": f"Pays {country}"}
            for country in (1, 2, 3, 4, 5, 9)
        ],
        "members": _members(rng),
        "activity": _generate_activity(rng),
        "raw_profiles": _generate_raw_profiles(rng),
        "raw_activity": _generate_raw_activity(rng),
        "member_exports": _generate_member_exports(rng),
        "stored_pages": _generate_stored_pages(rng),
    }
    for table_name, records in tables.items():
        rng.shuffle(records)
        for part in range(3):
            add_parquet_file(data_dir, table_name, records[part::3])


def link(user_id: int) -> str:
    return f"{SITE}/users/{user_id}"


def build_listing_url(country: int | str, page: int | str = 1) -> str:
    return f"{SITE}/users?country={country}&page={page}&title=0"


def build_listing_html(accounts=(), options=(), pagination=()) -> str:
    """Build a listing page from (name, href) pairs, (country, text) dropdown options and pagination hrefs."""
    options_html = "".join(
        f"<option value={country}>{escape(text)}</option>" for country, text in options
    )
    row_template = '<TR><td>1</td><TD> <a href="{}">{}</a></td></tr>'
    rows_html = "".join(
        row_template.format(escape(href), escape(name)) for name, href in accounts
    )
    nav_html = "".join(
        f"<li><a href='{escape(href)}'>…</a></li>" for href in pagination
    )
    return (
        f'<!-- <table id="users_table"></table> --><select id="country">{options_html}</select>'
        f'<table id=users_table><tr><th>#</th><th>Nom</th></tr>{rows_html}</table><ul class="pagination">{nav_html}</ul>'
    )


def build_profile_html(
    name=None, counters=(None, None, None), signup=None, history=()
) -> str:
    """Build a profile page, omitting fields that are None. ``history`` holds (points, date, label) cells."""
    values_by_template = {
        '<span class="big fw-bold">{}</span><br>': name,
        "<table><tr><td>Score</td><td class=myvalue>{}</td></tr></table>": counters[0],
        '<h5>Exercices</h5><div class="progress_nb">{}</div>': counters[1],
        '<h5>Probl&egrave;mes</h5><div class="progress_nb">{}</div>': counters[2],
        '<div class="g-col-12 basic_container p-1"><div>Évolution</div>{}</div>': signup,
    }
    row_template = "<tr><td>{}</td><td>{}</td><td></td><td><a>{}</a></td></tr>"
    rows_html = "".join(
        row_template.format(*(escape(cell or "") for cell in cells))
        for cells in history
    )
    return (
        "<script>'<span class=\"fw-bold\">no</span>'</script>"
        + "".join(
            template.format(escape(text))
            for template, text in values_by_template.items()
            if text is not None
        )
        + f'<div class="resolution_container_table"><table class="my-0 table middle_aligned">{rows_html}</table></div>'
    )


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 8)


def _random_date(rng: random.Random) -> date:
    """Return a date near one of a few year boundaries, to produce streaks, inactive years and a partial year."""
    return date(rng.choice([2017, 2020, 2021, 2024, 2025, 2026]), 1, 1) + timedelta(
        rng.randint(-20, 20)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return DST_START_DAY + timedelta(minutes=30 * rng.randint(0, 8))


def _members(rng: random.Random) -> list[dict]:
    """Generate members. Country 3 has no signup dates, 4 only a future one, 5 no activity and 6 no members."""
    signups = [
        (rng.choice([1, 1, 2]), rng.choice([_random_date(rng)] * 5 + [None]))
        for _ in range(60)
    ]
    signups += [
        (3, None),
        (3, None),
        (4, date(2028, 2, 1)),
        (4, None),
        (5, date(2019, 5, 5)),
        (7, date(2020, 2, 2)),
    ]
    members = [
        {
            "link": link(user_id),
            "name": rng.choice(NAMES),
            "country_id": country,
            "score": rng.choice([0, 0, 12]),
            "exercises_completed": rng.choice([0, 0, 2]),
            "problems_solved": rng.choice([0, 0, 1]),
            "signup_date": signup_date,
            "gender": rng.choice(
                ["male", "female", "unknown"] if country == 1 else ["male", "female"]
            ),
        }
        for user_id, (country, signup_date) in enumerate(signups)
    ]
    return _add_duplicates(rng, members)


def _generate_activity(rng: random.Random) -> list[dict]:
    """Generate activity with a third of the rows on one link, varying names and countries, and some negative points."""
    solves = []
    for _ in range(900):
        event_date = _random_date(rng)
        solves.append(
            {
                "link": link(rng.choice([7, rng.randrange(40), rng.randrange(50, 80)])),
                "name": rng.choice(NAMES),
                "country_id": rng.choice([1, 1, 1, 1, 2, 2, 3, 6]),
                "event_date": rng.choice([event_date] * 20 + [None]),
                "year": rng.choice([event_date.year] * 20 + [None]),
                "points": rng.choice([0, 0, 0, 3, 3, 6, 12, 75, 900, -40]),
                "event_type": rng.choice(
                    ["exercise", "exercise", "problem", "Problem"]
                ),
            }
        )
    zero_point_solve = {
        **solves[0],
        "link": link(65),
        "country_id": 7,
        "year": 2022,
        "name": "Cy",
        "points": 0,
    }
    return _add_duplicates(
        rng, [*solves, zero_point_solve, {**zero_point_solve, "year": 2027}]
    )


def _generate_raw_profiles(rng: random.Random) -> list[dict]:
    hrefs = [
        "/users/{}",
        "/users/{}",
        SITE + "/users/{}",
        "users/{}",
        "HTTPS://example.org/users/{}",
        " /users/{}",
    ]
    profiles = [
        {
            "fetch_id": fetch_id,
            "fetched_at": _random_timestamp(rng),
            "country_id": rng.choice([1, 2, 8]),
            "href": (
                rng.choice(hrefs).format(rng.randrange(45, 75))
                if fetch_id % 30
                else None
            ),
            "listing_name": rng.choice(NAMES),
            "name_raw": rng.choice([*NAMES, f"{NBSP}\n Ana\t", NBSP]),
            **{
                column: rng.choice(COUNTER_CELLS)
                for column in ("score_raw", "exercises_raw", "problems_raw")
            },
            "evolution_text": SIGNUP_TEXTS[fetch_id % len(SIGNUP_TEXTS)],
            "visit_raw": FRENCH_DATES[fetch_id % len(FRENCH_DATES)],
        }
        for fetch_id in range(120)
    ]
    return _add_duplicates(rng, profiles)


def _generate_history_cells(rng: random.Random) -> tuple:
    event_time = DST_START_DAY + timedelta(
        minutes=rng.choice([-30, 0, 30, 61, 100, 119, 121, 150, 181, 1500])
    )
    date_raw = f"{event_time.day}/{event_time:%m/%y %Hh%M}"
    return (
        rng.choice(POINT_CELLS[:2] * 5 + POINT_CELLS),
        rng.choice([date_raw] * 30 + EDGE_CASE_DATE_CELLS),
        rng.choice(LABELS),
    )


def _generate_raw_activity(rng: random.Random) -> list[dict]:
    records = []
    for fetch_id in range(60):
        account = {
            "fetch_id": fetch_id,
            "fetched_at": _random_timestamp(rng),
            "link": link(rng.choice([7, rng.randrange(30, 70), rng.randrange(30, 70)])),
            "name": rng.choice(NAMES),
            "country_id": rng.choice([1, 2, 8]),
        }
        for row_pos in rng.sample(range(1, 25), rng.randint(1, 22)):
            raw_fields = dict(
                zip(("points_raw", "date_raw", "label"), _generate_history_cells(rng))
            )
            records.append({**account, "row_pos": row_pos, **raw_fields})
    undated_record = {**records[0], "fetch_id": 99, "link": link(3), "date_raw": "hier"}
    return _add_duplicates(rng, [*records, undated_record])


def _generate_member_exports(rng: random.Random) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "report_date": date(2024, rng.randint(1, 5), 1),
            "country_id": rng.choice([1] * 5 + [2]),
            "name": rng.choice([f"Membre {user_id // 2}"] * 100 + NAMES),
            "link": rng.choice([link(user_id)] * 20 + ["", None]),
            **{counter: rng.choice(EXPORT_COUNTERS) for counter in COUNTER_COLUMNS},
            "sign_up_date": rng.choice(EXPORT_DATES[:3] * 8 + EXPORT_DATES),
            "gender_inferred": rng.choice(
                ["male", "female", "unknown"] * 4 + ["Male", "f", None]
            ),
        }
        for line_id, user_id in enumerate(rng.choices(range(50), k=400))
    ]


def _generate_stored_pages(rng: random.Random) -> list[dict]:
    def make_accounts(user_ids):
        return [
            (rng.choice(NAMES) or "", rng.choice(["", SITE]) + f"/users/{user_id}")
            for user_id in user_ids
        ]

    pagination = ["?country=48&page=2", "?country=5&page=9", "?country=4&per_page=7"]
    non_profile_links = [
        ("Liste", build_listing_url(3)),
        ("Hors site", "http://example.net/a"),
    ]
    pages = [
        (
            build_listing_url(1),
            200,
            build_listing_html(
                make_accounts(range(15)), [(2, "Deux (999)"), (1, "Un (Nord) (120)")]
            ),
        ),
        (
            build_listing_url(1, 2),
            200,
            build_listing_html(make_accounts(range(12, 22))),
        ),
        (build_listing_url(1, 3), 429, "Trop de requêtes"),
        (build_listing_url(1, 4), 200, build_listing_html(make_accounts([38]))),
        (
            build_listing_url(2),
            200,
            build_listing_html(make_accounts(range(20, 30)), [(2, "Deux (0)")]),
        ),
        (
            build_listing_url(2),
            500,
            build_listing_html(make_accounts([39]), [(2, "Deux (700)")]),
        ),
        (build_listing_url(3), 503, "Indisponible"),
        (build_listing_url(3), None, None),
        (
            build_listing_url(4),
            200,
            build_listing_html(
                make_accounts([30, 31, 90]), [(4, "Quatre (1234567890)")], pagination
            ),
        ),
        (
            build_listing_url(4, 2),
            200,
            build_listing_html(make_accounts([32]) + non_profile_links),
        ),
        (build_listing_url(5), 200, None),
        (
            build_listing_url(6),
            200,
            build_listing_html(make_accounts([33]), pagination=["?country=6&page=0"]),
        ),
        (build_listing_url("07"), 200, build_listing_html(make_accounts([34]))),
        (build_listing_url(2**63), 200, build_listing_html(make_accounts([35]))),
        (f"{SITE}/news/1", 200, build_profile_html("Nouvelles")),
        (f"{SITE}/users/1?tab=2", 200, build_profile_html("Onglet")),
    ]
    for user_id in [*range(40), *rng.choices(range(40), k=25)]:
        history = [_generate_history_cells(rng) for _ in range(rng.choice([0, 3, 30]))]
        counters = rng.choices(COUNTER_CELLS, k=3)
        html = build_profile_html(
            rng.choice(NAMES), counters, rng.choice(SIGNUP_TEXTS), history
        )
        truncated_html = html[: html.index(">", rng.randrange(len(html))) + 1]
        status = rng.choice([200] * 8 + [404, 429, None])
        pages.append(
            (link(user_id), status, rng.choice([html] * 8 + [truncated_html, None]))
        )
    return [
        {
            "fetch_id": fetch_id,
            "url": url,
            "fetched_at": _random_timestamp(rng),
            "status": status,
            "html": html,
        }
        for fetch_id, (url, status, html) in zip(
            rng.sample(range(1000), len(pages)), pages
        )
    ]
