"""Letters and digits of all scripts as ranks within their alphabets, in built-in functions."""

import json
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    decode,
    floor,
    from_json,
    get,
    lit,
    lpad,
    transform,
    unhex,
)

from cohortlens.llm.columns import let, record

# The commonest alphabets. Every other consists of the remaining characters of one script, and of one case or kind.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝẞ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)

# A run is so many code points from the first on, a step apart, which have the ranks from rank on in an alphabet.
_RANGE_TABLE_SCHEMA = "array<struct<first: int, step: int, count: int, rank: int, alphabet: int, size: int>>"


def ranked(character: Column) -> Column:
    """A character's ``alphabet``, that alphabet's ``size`` and its ``rank`` there; null if it is in none."""

    def of_code(code: Column) -> Column:
        def holds(run: Column) -> Column:
            offset = code - run["first"]
            return offset.between(0, run["step"] * (run["count"] - 1)) & (
                offset % run["step"] == 0
            )

        def place(run: Column) -> Column:
            rank = run["rank"] + floor((code - run["first"]) / run["step"])
            return record(alphabet=run["alphabet"], size=run["size"], rank=rank)

        return _lookup_first_range(holds, place)

    return let(F.ascii(character), of_code)


def character_at(alphabet: Column, rank: Column) -> Column:
    """The reverse of ``ranked``."""

    def holds(run: Column) -> Column:
        return (run["alphabet"] == alphabet) & (rank - run["rank"]).between(
            0, run["count"] - 1
        )

    code = _lookup_first_range(
        holds, lambda run: run["first"] + (rank - run["rank"]) * run["step"]
    )
    return decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")


def _lookup_first_range(
    holds: Callable[[Column], Column], result: Callable[[Column], Column]
) -> Column:
    """The long table of rarer alphabets is searched only if the short one fails."""
    tables = (
        from_json(lit(table), _RANGE_TABLE_SCHEMA) for table in _build_range_tables()
    )
    return coalesce(
        *(get(transform(F.filter(table, holds), result), 0) for table in tables)
    )


@cache
def _build_range_tables() -> tuple[str, str]:
    """Unicode 3.2 is frozen in Python and known to every Java, so a pseudonym depends on the version of neither."""
    scripts = defaultdict(list)
    common = set("".join(ALPHABETS))
    for character in filter(str.isalnum, map(chr, range(sys.maxunicode + 1))):
        if (kind := unicodedata.ucd_3_2_0.category(character))[
            0
        ] in "LN" and character not in common:
            scripts[
                unicodedata.name(character).split()[0], kind, ord(character) > 0xFFFF
            ].append(character)
    return _serialize_ranges(ALPHABETS, 0), _serialize_ranges(
        list(scripts.values()), len(ALPHABETS)
    )


def _serialize_ranges(alphabets: Sequence[Sequence[str]], first_number: int) -> str:
    runs = []
    for number, alphabet in enumerate(alphabets, first_number):
        for rank, code in enumerate(map(ord, alphabet)):
            step = code - ord(alphabet[rank - 1])
            if (
                rank
                and step > 0
                and (runs[-1]["count"] == 1 or runs[-1]["step"] == step)
            ):
                runs[-1] |= {"step": step, "count": runs[-1]["count"] + 1}
            else:
                runs.append(
                    dict(
                        first=code,
                        step=1,
                        count=1,
                        rank=rank,
                        alphabet=number,
                        size=len(alphabet),
                    )
                )
    return json.dumps(runs, separators=",:")
