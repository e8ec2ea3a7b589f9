"""Test the profile change feed against a pure-Python diff of consecutive page versions."""

from collections import defaultdict
from datetime import datetime
from itertools import pairwise

from cohortlens.operators.page_changes import compare_profile_versions
from cohortlens.queries import extraction
from cohortlens.sources.versions import get_current_version_dir
from tests import plain_reading
from tests.odd_tables import link, build_profile_html
from tests.support import assert_same_rows, frame, read_records, rows


def plain_page(fetch):
    cells = plain_reading.profile_cells(fetch["html"])
    name = cells["name_raw"] and cells["name_raw"].strip()
    return (
        fetch["fetch_id"],
        name,
        plain_reading.parse_profile_fields(cells)[0],
        plain_reading.parse_solves_by_key(cells),
    )


def test_change_feed_and_changed_solves_match_reference_diff(spark, data_dir, tmp_path):
    versions = defaultdict(list)
    for fetch in sorted(
        read_records(data_dir, "stored_pages"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    ):
        if fetch["status"] == 200 and fetch["url"].removeprefix(link("")).isdigit():
            versions[fetch["url"]].append(fetch)
    expected_feed, expected_solves = [], []
    for url, pair in (
        (url, pair) for url, fetches in versions.items() for pair in pairwise(fetches)
    ):
        (old_id, old_name, old_score, old_solves), (
            new_id,
            new_name,
            new_score,
            new_solves,
        ) = map(plain_page, pair)
        changes = {
            "added": new_solves.keys() - old_solves.keys(),
            "lost": old_solves.keys() - new_solves.keys(),
        }
        counts = *map(len, changes.values()), len(old_solves.keys() & new_solves.keys())
        points = (sum(key[2] for key in keys) for keys in changes.values())
        expected_feed.append(
            (
                url,
                new_id,
                old_id,
                old_name != new_name,
                new_score - old_score,
                *counts,
                *points,
            )
        )
        for kind, keys in changes.items():
            expected_solves += [
                (url, new_id, old_id, *key, (old_solves | new_solves)[key][0], kind)
                for key in keys
            ]
    assert {row[-1] for row in expected_solves} == {"added", "lost"}
    assert_same_rows(
        extraction.profile_change_feed(spark, str(data_dir), str(tmp_path)),
        expected_feed,
    )
    assert_same_rows(
        spark.read.parquet(
            get_current_version_dir(spark, str(tmp_path), "feed") + "/changed_solves"
        ),
        expected_solves,
    )


def test_change_feed_handles_frequently_fetched_url_with_null_pages(scattered):
    # Synthetic pages: a profile, the same profile with its history reversed and duplicated, and a null body.
    history = [
        ("+ 6", "4/07/24 08h15", "Exercice 1"),
        ("+ 9", "5/07/24", "Problème #2"),
        ("+ 1", "hier", "Exercice 3"),
    ]
    pages = [
        build_profile_html("Ana", ("15", "1", "1"), history=entries)
        for entries in (history, history[::-1] * 2)
    ] + [None]
    metadata = {"url": link(1), "fetched_at": datetime(2026, 5, 1), "status": 200}
    fetches = frame(
        scattered,
        "stored_pages",
        ({"fetch_id": n, "html": pages[n % 3], **metadata} for n in range(90)),
    )
    diffs = [
        (True, 15, 2, 0, 0, 15, 0),
        (False, 0, 0, 0, 2, 0, 0),
        (True, -15, 0, 2, 0, 0, 15),
    ]
    expected = [
        (link(1), fetch_id, fetch_id - 1, *diffs[fetch_id % 3])
        for fetch_id in range(1, 90)
    ]
    assert rows(compare_profile_versions(fetches).feed()) == expected
