"""Test license scanning against a reference scan with no prefilter, and on real-world license notices."""

import random
import re

import pytest

from cohortlens.llm import definitions, queries
from cohortlens.llm.license_rules import DEFAULT_RULES, LicenseRule
from cohortlens.llm.licenses import scan_licenses
from tests.llm.support import assert_columns_match_sql, by_id, column, make_corpus_df

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa-3.0"],
    "https://creativecommons.org/licenses/by-sa/2.5/": ["cc-by-sa-2.5"],
    "Photo: CC-BY": ["cc-by"],
    "GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "Dual-licensed: GPLv2 or the 3-clause BSD licence": ["bsd-3-clause", "gpl-2.0"],
    "Released under the MIT License.": ["mit"],
    "Apache License v2.0 with Runtime Library Exception": [
        "apache-2.0",
        "swift-exception",
    ],
    "the NetHack General Public License": ["ngpl"],
    "Non-Profit Open Software License 3.0": ["nposl-3.0"],
    "Reuse is authorised provided the source is acknowledged.": ["eu-reuse"],
    "Alla rättigheter förbehållna": ["reserved"],
    "This is not licensed under the MIT license.": [],
    "Please cc by email": [],
    "A GPL-compatible font": [],
    "Er kam mit dem Zug; the Apache helicopter; she took artistic license": [],
    "© 2020 Example. Tous droits RÉSERVÉS": ["copyright", "reserved"],
}


def reference_detections(text):
    normalized = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            rule.priority,
        )
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized, re.ASCII
        )
    ]

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] <= b[1] and b[0] <= a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return sorted(
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def test_assigns_most_specific_license_label(spark):
    assert (
        dict(
            zip(
                NOTICES,
                column(scan_licenses(make_corpus_df(spark, NOTICES)), "licenses"),
            )
        )
        == NOTICES
    )


def test_prefilter_and_suppression_match_reference_scan(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(list(NOTICES), k=rng.randint(1, 30))) for _ in range(40)
    ]
    for text, detections in zip(
        texts, column(scan_licenses(make_corpus_df(spark, texts)), "detections")
    ):
        actual = [
            (d["first_word"], d["last_word"], d["rule"], d["suppressed"])
            for d in detections
        ]
        assert actual == reference_detections(text)


def generate_matching_text(pattern, rng):
    """Generate random text that matches a parsed regex, ignoring lookarounds."""
    parts = []
    for opcode, argument in pattern:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(argument))
            case "IN":
                parts.append(generate_matching_text([rng.choice(argument)], rng))
            case "BRANCH":
                parts.append(generate_matching_text(rng.choice(argument[1]), rng))
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts.append(
                    generate_matching_text(argument[2], rng)
                    * rng.randint(argument[0], 1)
                )
            case "CATEGORY" | "NOT_LITERAL":
                parts.append(rng.choice("23"))
    return "".join(parts)


def test_every_rule_match_contains_a_prefilter_keyword():
    rng = random.Random(0)
    matches = {
        (rule, generate_matching_text(re._parser.parse(rule.pattern), rng))
        for rule in DEFAULT_RULES
        for _ in range(40)
    }
    assert len(DEFAULT_RULES) >= 400
    assert (
        sorted(
            text
            for rule, text in matches
            if set(rule.keywords.split()).isdisjoint(text.split())
        )
        == []
    )


@pytest.mark.parametrize(("order", "winner"), [(1, "first"), (-1, "second")])
def test_ties_are_broken_by_rule_order(spark, order, winner):
    rules = [
        LicenseRule("first", "own", "own terms"),
        LicenseRule("second", "terms", "own terms"),
    ][::order]
    assert column(
        scan_licenses(make_corpus_df(spark, ["My own terms"]), rules), "licenses"
    ) == [[winner]]


def test_handles_text_with_many_notices(spark):
    (row,) = by_id(scan_licenses(make_corpus_df(spark, ["CC BY-SA 4.0 and " * 20_000])))
    assert row["licenses"] == ["cc-by-sa-4.0"]
    assert sum(not detection["suppressed"] for detection in row["detections"]) == 20_000


def test_baseline_phrase_labels_match_sql(spark, corpus_dir):
    scan_df = queries.license_scan(spark, str(corpus_dir))
    assert_columns_match_sql(scan_df, definitions.LICENSE_PHRASES_SQL, corpus_dir)
    for row in by_id(scan_df):
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1
