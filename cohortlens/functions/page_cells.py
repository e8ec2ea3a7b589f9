"""Arrow UDFs that extract raw text cells from listing and profile pages.

This is the only extraction step that runs in Python. It returns text as it appears on the page; casting,
filtering and deduplication are left to Spark.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cohortlens.functions.markup import KnownTags, Page
from cohortlens.functions.text import WHITE_SPACE
from cohortlens.schemas import INT, STRING, table

# Selectors for the site's HTML: the ids, classes and captions that locate each page element.
COUNTRY_SELECT_ID = "country"
PAGINATION_CLASS = "pagination"
ACCOUNTS_TABLE_ID = "users_table"
NAME_CLASS = "fw-bold"
COUNTER_SELECTORS = {
    "score_raw": ("Score", "td", "myvalue"),
    "exercises_raw": ("Exercices", "div", "progress_nb"),
    "problems_raw": ("Problèmes", "div", "progress_nb"),
}
SIGNUP_BLOCK_CLASSES = "g-col-12 basic_container p-1"
HISTORY_BLOCK_CLASS = "resolution_container_table"
HISTORY_TABLE_CLASSES = "table middle_aligned my-0"

# Parsed cells and tags use several times the page's size as Python objects, so parse HTML in chunks of about this size.
HTML_BYTES_PER_PART = 2 * 2**20

LISTING_CELLS_SCHEMA = table(
    country_option=STRING,
    pagination=ArrayType(STRING),
    accounts=ArrayType(table(row_pos=INT, name=STRING, href=STRING)),
)
PROFILE_CELLS_SCHEMA = table(
    name_raw=STRING,
    **dict.fromkeys(COUNTER_SELECTORS, STRING),
    evolution_text=STRING,
    history=ArrayType(table(points_raw=STRING, date_raw=STRING, label=STRING)),
)


def extract_listing_cells(html: Column, country_id: Column) -> Column:
    """Extract the dropdown option for ``country_id``, the pagination links and the accounts from a listing page."""
    arrow_type = to_arrow_type(LISTING_CELLS_SCHEMA)

    @arrow_udf(LISTING_CELLS_SCHEMA)
    def read_listings(pages: pa.Array, country_ids: pa.Array) -> pa.Array:
        return _parse_in_chunks(_parse_listing, arrow_type, pages, country_ids)

    return read_listings(html, country_id)


def profile_cells(html: Column, with_history: bool = True) -> Column:
    """Extract the name, counters, sign-up block and history rows from a profile page. Missing fields are null."""
    arrow_type = to_arrow_type(PROFILE_CELLS_SCHEMA)

    @arrow_udf(PROFILE_CELLS_SCHEMA)
    def read_profiles(pages: pa.Array) -> pa.Array:
        return _parse_in_chunks(
            partial(_parse_profile, with_history=with_history), arrow_type, pages
        )

    return read_profiles(html)


def _parse_in_chunks(
    parse_fn: Callable[..., dict],
    kind: pa.DataType,
    pages: pa.Array,
    *extra_columns: pa.Array,
) -> pa.Array:
    """Apply ``parse_fn`` to each page and its values in ``extra_columns``, in chunks that never split a page."""
    end_offsets = np.cumsum(
        pc.binary_length(pages).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // HTML_BYTES_PER_PART)) + 1
    chunks = (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(pages)])
    )
    parsed_chunks = (
        map(
            parse_fn,
            _iter_pages(pages[chunk]),
            *(column[chunk].to_pylist() for column in extra_columns),
        )
        for chunk in chunks
    )
    return pa.concat_arrays([pa.array(records, kind) for records in parsed_chunks])


def _iter_pages(batch: pa.Array) -> Iterator[Page]:
    known_tags = KnownTags()
    for page in batch.cast(pa.large_binary()).fill_null(b""):
        # Spark does not validate UTF-8, and a page may have been truncated in the middle of a character.
        yield Page(page.as_py().decode(errors="replace"), known_tags)


def _parse_listing(page: Page, country_id: int | None) -> dict:
    country_selects = page.having(page.find_all("select"), id=COUNTRY_SELECT_ID)
    option = next(
        page.having(page.find_under("option", country_selects), value=str(country_id)),
        None,
    )
    pagination_bars = page.having(page.find_all("ul"), PAGINATION_CLASS)
    return {
        "country_option": (
            None if option is None else _get_stripped_text(page, option, " ")
        ),
        "pagination": _extract_hrefs(page, page.find_under("a", pagination_bars)),
        "accounts": _parse_accounts(page),
    }


def _parse_accounts(page: Page) -> list[tuple[int, str, str]]:
    accounts_table = next(
        page.having(page.find_all("table"), id=ACCOUNTS_TABLE_ID), None
    )
    rows = (
        []
        if accounts_table is None
        else [page.find_all("td", row) for row in page.find_all("tr", accounts_table)]
    )
    return [
        (row_pos, _get_stripped_text(page, cells[1]), hrefs[0])
        for row_pos, cells in enumerate(rows)
        if len(cells) >= 2
        and (hrefs := _extract_hrefs(page, page.find_all("a", cells[1])))
    ]


def _parse_profile(page: Page, with_history: bool) -> dict:
    blocks = page.find_all("div")
    signup_block = next(
        (
            block
            for block in blocks
            if page.classes(block) == SIGNUP_BLOCK_CLASSES.split()
        ),
        None,
    )
    return {
        "name_raw": _get_first_text(
            page, page.having(page.find_all("span"), NAME_CLASS)
        ),
        **{
            field_name: _get_first_text(
                page, page.having(page.find_after(tag, caption), classes)
            )
            for field_name, (caption, tag, classes) in COUNTER_SELECTORS.items()
        },
        "evolution_text": (
            None if signup_block is None else _get_stripped_text(page, signup_block)
        ),
        "history": (
            _parse_history(page, page.having(blocks, HISTORY_BLOCK_CLASS))
            if with_history
            else None
        ),
    }


def _parse_history(page: Page, blocks: Iterable[int]) -> list[tuple[str, str, str]]:
    tables = page.having(page.find_under("table", blocks), HISTORY_TABLE_CLASSES)
    rows = (page.find_all("td", row) for row in page.find_under("tr", tables))
    return [
        (
            _get_stripped_text(page, cells[0]),
            _get_stripped_text(page, cells[1]),
            _get_stripped_text(page, cells[3], " "),
        )
        for cells in rows
        if len(cells) >= 4
    ]


def _extract_hrefs(page: Page, links: Iterable[int]) -> list[str]:
    return [attrs["href"] for attrs in map(page.attributes, links) if "href" in attrs]


def _get_first_text(page: Page, elements: Iterable[int]) -> str | None:
    """Return the unstripped text of the first element, or None if ``elements`` is empty."""
    return next(("".join(page.texts(element)) for element in elements), None)


def _get_stripped_text(page: Page, element: int, separator: str = "") -> str:
    """Strip an element's text nodes and join the non-empty ones with ``separator``."""
    return separator.join(
        [
            stripped
            for text in page.texts(element)
            if (stripped := text.strip(WHITE_SPACE))
        ]
    )
