"""Tests for secret scanning on handcrafted texts and held-out strings. All credentials here are synthetic."""

import hashlib
import math
import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.llm import queries, secret_scan
from cohortlens.llm.corpus import read_corpus_table
from tests.llm.support import by_id, column, make_corpus_df

IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS internationalization
    convert_french_date_to_iso how-to-bake-sourdough-bread /usr/local/share/doc XMLHttpRequestUpload
    Donaudampfschifffahrt kubernetes-dashboard-v2 IllegalArgumentException 1234567890123456 calculateMonthlyPayment
    src/main/resources/templates sha256_checksum_verified MeetingNotes_2024-03-15 aaaaaaaaaaaaaaaaaaaa
""".split()

FIXED_SPANS = {
    'API_KEY = "abcdefghijkl"': "assign:0:23",
    "password: short token=abcdefghijk": "",
    "token=secret=ghijklmn": "assign:0:21",
    # The first match is too short, and it consumes the keyword that would start a second match.
    "token=secret = ghijklmnopqr": "",
    "to\N{KELVIN SIGN}en=ghijklmnopqr": "",
    "\N{GRINNING FACE}é AKIAABCDEFGH123456 AKIAABCDEFGH12345": "access:3:21",
    "0123456789abcde 0123456789abcdef": "hex:16:32",
    "secret:0123456789abcdef": "assign:0:23,hex:7:23",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(read_corpus_table(spark, str(sample_dir)))
    )


def get_detected_secrets(spark, model, values):
    secrets_per_doc = column(
        secret_scan.scan_secrets(
            make_corpus_df(spark, (f"é {value}." for value in values)), model
        ),
        "secrets",
    )
    spans_per_doc = [
        [(span["start"], span["end"]) for span in secrets if span["kind"] == "random"]
        for secrets in secrets_per_doc
    ]
    return [
        value
        for value, spans in zip(values, spans_per_doc)
        if spans == [(2, 2 + len(value))]
    ]


def test_distinguishes_random_keys_from_identifiers(spark, model):
    rng, digits = random.Random(0), string.digits
    alphabets = (
        "abcdef" + digits,
        string.ascii_letters + digits,
        string.ascii_uppercase + "234567",
    )
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (24, 40) * 50
    ]
    assert len(get_detected_secrets(spark, model, keys)) >= 0.95 * len(keys)
    assert get_detected_secrets(spark, model, IDENTIFIERS) == []


def test_log_ratio_reflects_training_labels(spark):
    samples_df = make_corpus_df(
        spark,
        ["xqzj" * 9, "mama" * 9, None, "ignored"],
        is_random=[True, False, True, None],
    )
    fitted_model = secret_scan.fit_randomness_model(samples_df)
    assert (
        fitted_model.log_ratio("xqzjxqzj") > 8
        and fitted_model.log_ratio("mamamama") < -8
    )
    assert math.isclose(
        fitted_model.log_ratio("xqémama"),
        fitted_model.log_ratio("xq") + fitted_model.log_ratio("mama"),
        abs_tol=1,
    )
    assert (
        secret_scan.fit_randomness_model(samples_df.filter("is_random")).log_ratio(
            "xqzjxqzj"
        )
        == 0
    )


def reference_log_probability(value, samples):
    trigrams = [
        (f"  {sample}"[position : position + 2], sample[position])
        for sample in samples
        for position in range(len(sample))
    ]
    log_probability = 0
    for position, char in enumerate(value):
        estimates, prev_chars = [1 / len(secret_scan.ALPHABET)], f"  {value}"[
            position : position + 2
        ]
        for context in ("", prev_chars[1], prev_chars):
            next_chars = [
                next_char
                for history, next_char in trigrams
                if history.endswith(context)
            ]
            estimates.insert(
                0, (next_chars.count(char) + 10 * estimates[0]) / (len(next_chars) + 10)
            )
        log_probability += math.log(
            sum(
                weight * estimate
                for weight, estimate in zip(
                    secret_scan.INTERPOLATION_WEIGHTS, estimates
                )
            )
        )
    return log_probability


def test_scan_log_ratios_match_reference(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(24)
    ]
    samples_df = make_corpus_df(
        spark,
        keys[4:] + IDENTIFIERS[4:],
        is_random=[True] * 20 + [False] * len(IDENTIFIERS[4:]),
    )
    held_out = keys[:4] + IDENTIFIERS[:4]
    scanned_df = secret_scan.scan_secrets(
        make_corpus_df(spark, [" ".join(held_out)]),
        secret_scan.fit_randomness_model(samples_df),
        -1000,
    )
    expected = [
        reference_log_probability(value, keys[4:])
        - reference_log_probability(value, IDENTIFIERS[4:])
        for value in held_out
    ]
    assert [
        span["log_ratio"] for span in column(scanned_df, "secrets")[0]
    ] == pytest.approx(expected, abs=1e-4)


def test_masks_values_matching_fixed_patterns(spark):
    masked_by_text = {
        'API_KEY = "abcdefghijkl" and passwd:0123456789ab': 'API_KEY = "************" and passwd:************',
        "é AKIAABCDEFGH123456, ghp_0123456789abcdef.": "é ******************, ghp_****************.",
    }
    unchanged_texts = [
        "password: short AKIAABCDEFGH12345 0123456789abcde 4111111111111111 deadbeefdeadbeef",
        "",
        None,
    ]
    docs_df = make_corpus_df(spark, [*masked_by_text, *unchanged_texts])
    masked_df = docs_df.withColumn("text", secret_scan.mask_secrets(docs_df["text"]))
    assert column(masked_df, "text") == [*masked_by_text.values(), *unchanged_texts]


def test_fixed_patterns_match_expected_spans(spark, tmp_path):
    documents = pa.table({"doc_id": range(len(FIXED_SPANS)), "text": list(FIXED_SPANS)})
    pq.write_table(documents, tmp_path / "documents.parquet")
    for row, spans in zip(
        by_id(queries.secret_spans(spark, str(tmp_path))), FIXED_SPANS.values()
    ):
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("random")
            )
            == spans
        )
        assert all(
            row[f"n_{kind}"] == spans.count(kind)
            for kind in secret_scan.SECRET_PATTERNS
        )


def test_model_detects_sample_tokens_without_false_positives(
    spark, sample_dir, sample_documents
):
    spans_per_doc = column(queries.secret_spans(spark, str(sample_dir)), "spans")
    assert [spans.count("random") for spans in spans_per_doc] == [
        row["text"].count('"') // 2 for row in sample_documents
    ]
