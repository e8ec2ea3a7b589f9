"""Test that HTML parsing uses bounded memory regardless of page count. All pages are synthetic."""

import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.functions import page_cells
from cohortlens.operators import pages
from cohortlens.queries import reports
from cohortlens.session import default_settings
from tests.support import add_parquet_file, rows

ACCOUNTS, PAGE_BYTES = 40, 2**20


def profile(name, padding=""):
    signup = "s'est inscrite sur Example le 3 mai 2025"
    return f'<span class="fw-bold">{name}</span><div class="{page_cells.SIGNUP_BLOCK_CLASSES}">{signup}</div>{padding}'


def test_peak_parsing_memory_does_not_scale_with_batch_size(monkeypatch):
    monkeypatch.setattr(page_cells, "HTML_BYTES_PER_PART", 20_000)
    arrow_type = to_arrow_type(page_cells.PROFILE_CELLS_SCHEMA)

    def measure_peak_bytes(count):
        batch = pa.array(
            [
                None,
                *(
                    profile(n, "".join(f"<a href=/{n}/{k}>" for k in range(50)))
                    for n in range(count)
                ),
            ]
        )
        tracemalloc.start()
        try:
            cells = page_cells._parse_in_chunks(
                lambda page: page_cells._parse_profile(page, True), arrow_type, batch
            )
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert cells.field("name_raw").to_pylist() == [None, *map(str, range(count))]
        return peak

    small_batch_peak = measure_peak_bytes(100)
    large_batch_peak = measure_peak_bytes(600)
    assert large_batch_peak < 2 * small_batch_peak


def test_default_setting_persists_until_last_thread_exits(spark):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    entered = Event()
    done = Event()

    def hold_setting():
        with default_settings(session, {key: "1000"}):
            entered.set()
            done.wait(10)

    with ThreadPoolExecutor(1) as pool:
        with default_settings(session, {key: "1000"}):
            pool.submit(hold_setting)
            assert entered.wait(10)
        assert session.conf.get(key) == "1000"
        done.set()
    assert session.conf.get(key, None) is None


@pytest.fixture(scope="module")
def heavy_dir(spark, tmp_path_factory):
    """Write a single-country dataset with enough large profile fetches to give each core several megabytes."""
    path = tmp_path_factory.mktemp("heavy")
    base_url = "https://example.org/users"
    rows_html = "".join(
        f'<tr><td></td><td><a href="/users/{i}">x</a></td></tr>'
        for i in range(ACCOUNTS)
    )
    responses = [
        (
            f"{base_url}?country=1&page=1&title=0",
            f'<table id="users_table"><tr></tr>{rows_html}</table>',
        )
    ]
    fetch_indices = range(max(6 * spark.sparkContext.defaultParallelism, ACCOUNTS))
    responses += [
        (f"{base_url}/{i % ACCOUNTS}", profile("Ana", " " * PAGE_BYTES))
        for i in fetch_indices
    ]
    metadata = {"fetched_at": datetime(2026, 5, 1), "status": 200}
    fetches = (
        {"fetch_id": i, "url": url, "html": html} | metadata
        for i, (url, html) in enumerate(responses)
    )
    add_parquet_file(path, "stored_pages", fetches)
    add_parquet_file(path, "countries", [{"country_id": 1, "country_name": "One"}])
    for name in ("members", "activity"):
        add_parquet_file(path, name, [])
    return str(path)


@pytest.fixture
def frugal(spark, monkeypatch):
    """Return a session in which parsing fails if a worker receives an Arrow batch larger than a few pages."""
    max_batch_bytes = 4 * PAGE_BYTES

    @arrow_udf("string")
    def check_batch_size(html: pa.Array) -> pa.Array:
        if html.nbytes > max_batch_bytes:
            raise ValueError(f"A batch of {html.nbytes} bytes")
        return html

    monkeypatch.setattr(
        pages,
        "profile_cells",
        lambda html, history: page_cells.profile_cells(check_batch_size(html), history),
    )
    return spark.newSession()


def test_country_refresh_parses_in_small_batches(frugal, heavy_dir):
    refreshed = reports.snapshot_country_refresh(frugal, heavy_dir)
    assert rows(refreshed, "outcome", "member_rows") == [("rebuilt", ACCOUNTS)]


def test_overview_parses_in_small_batches(frugal, heavy_dir):
    overview = reports.report_overview(frugal, heavy_dir)
    assert rows(overview.where("series = 'signups_per_year'"), "year", "value") == [
        (2025, ACCOUNTS)
    ]


def test_country_report_parses_in_small_batches(frugal, heavy_dir):
    assert rows(
        reports.country_report(frugal, heavy_dir).where("year = 2025"),
        "signups_per_year",
    ) == [(ACCOUNTS,)]


def test_renewed_charts_parse_in_small_batches(frugal, heavy_dir):
    charts = reports.renewed_charts(frugal, heavy_dir)
    assert rows(
        charts.where("chart = 'signups_per_year' AND year = 2025"), "value"
    ) == [(ACCOUNTS,)]
