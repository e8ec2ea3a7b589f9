"""Tests that pseudonyms are format-preserving, consistent, valid and reversible. All PII here is synthetic."""

import hashlib
import re
import unicodedata
from datetime import date, datetime, timedelta
from operator import getitem

import pytest
from pyspark.sql.functions import array, col, floor, lit

from cohortlens.llm import queries
from cohortlens.llm.alphabets import ALPHABETS
from cohortlens.llm.feistel import FeistelCipher
from cohortlens.llm.pseudonyms import (
    DATE_LAYOUTS,
    SECRET_KEY_CONF,
    MONTH_NAMES,
    build_date_format,
    pseudonymize,
    reidentify,
)
from tests.llm.support import by_id, column, make_corpus_df
from tests.support import rows

KEY = "a key made up for the test"

# Each entry is a PII kind followed by format variants of the same value.
PII_FORMAT_VARIANTS = [
    ("card", "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"),
    ("card", "378282246310005", "3782 822463 10005"),
    ("card", "30569309025904", "3056 930902 5904"),
    ("iban", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"),
    ("iban", "BE68 5390 0754 7034", "BE68539007547034"),
    ("ssn", "123-45-6789"),
    ("ip", "10.0.255.31"),
    ("ip", "2001:db8:85a3:1:2:8a2e:370:7334", "2001:DB8:85A3:1:2:8A2E:370:7334"),
    ("ip", "fe80::1ff:fe23:4567:890a", "fe80:0000:0000:0000:01ff:fe23:4567:890a"),
    ("phone", "06 12 34 56 78", "06.12.34.56.78"),
    ("phone", "030 12345678", "(030) 1234 5678", "030/12345678"),
    ("phone", "+1 (826) 555-4081", "826-555-4081", "+18265554081"),
    ("phone", "+33 1 23 45 67 89", "+33123456789"),
    ("email", "Jo.ñ9@mail.example.com", "jo.Ñ9@MAIL.example.com"),
    ("email", "γιώργος@παράδειγμα.gr"),
    ("email", "张伟𠮷@例子.cn"),
    ("email", "अजय@डाटामेल.भारत"),
    ("email", "Łukasz.żółć@przykład.pl"),
    ("email", "long" * 1500 + "@example.com"),
    ("date", "2021-03-05", "03/05/2021", "05.03.2021"),
]
PII_VALUES = [
    (kind, value) for kind, *values in PII_FORMAT_VARIANTS for value in values
]
NON_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 2021-02-30 1850-01-01 v2.0 a@b"
NON_PII_TEXT += " 2001:db8::1::2 2021:10:30 std::dec face::add 0 12 34"


def luhn_valid(number):
    digits = map(int, re.findall(r"\d", number)[::-1])
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def iban_valid(number):
    compact = number.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def shape(text):
    return [
        (unicodedata.name(c).split()[0], unicodedata.category(c)) if c.isalnum() else c
        for c in text
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    result_rows = by_id(
        pseudonymize(
            make_corpus_df(spark, (f"See {value}, please." for _, value in PII_VALUES)),
            KEY,
        )
    )
    assert [[entry["kind"] for entry in row["pseudonyms"]] for row in result_rows] == [
        [kind] for kind, _ in PII_VALUES
    ]
    assert all(
        row["text"] == f"See {row['pseudonyms'][0]['value']}, please."
        for row in result_rows
    )
    return {
        value: row["pseudonyms"][0]["value"]
        for (_, value), row in zip(PII_VALUES, result_rows)
    }


def test_pseudonyms_differ_but_preserve_format_and_checksum_validity(pseudonyms):
    for kind, value in PII_VALUES:
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert {"card": luhn_valid, "iban": iban_valid}.get(kind, bool)(
            pseudonyms[value]
        )


def test_format_variants_map_to_same_pseudonym(pseudonyms):
    for kind, *values in PII_FORMAT_VARIANTS:
        variant_pseudonyms = [pseudonyms[value] for value in values]
        if kind == "date":
            assert (
                len(
                    set(
                        map(
                            datetime.strptime,
                            variant_pseudonyms,
                            ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"),
                        )
                    )
                )
                == 1
            )
        else:
            assert (
                len(
                    {
                        re.sub(r"\W", "", text.lower())[-10:]
                        for text in variant_pseudonyms
                    }
                )
                == 1
            )


def test_adjacent_text_does_not_affect_detection_or_pseudonym(spark, pseudonyms):
    phone = "+33 1 23 45 67 89"
    values_by_template = {
        "{} BIC GEBABEBB": ["BE68 5390 0754 7034"],
        "{} 1000 EUR": ["BE68539007547034"],
        "since 2021 {} is used": ["4111 1111 1111 1111"],
        "card_{}_old": ["4111111111111111"],
        "[{}]:443": ["fe80::1ff:fe23:4567:890a"],
        "{} 2027": ["4111 1111 1111 1111"],
        "{}. 12 people called": [phone],
        "{} {}": [phone, "2021-03-05"],
        "{} {} and {} {}": [phone, "05.03.2021", phone, "10.0.255.31"],
    }
    texts = [
        template.format(*values) for template, values in values_by_template.items()
    ]
    expected = [
        template.format(*map(pseudonyms.get, values))
        for template, values in values_by_template.items()
    ]
    assert column(pseudonymize(make_corpus_df(spark, texts), KEY), "text") == expected


def test_date_pseudonyms_are_consistent_across_languages(spark):
    def format_date_variants(iso):
        year, month, day = map(int, iso.split("-"))
        en, fr, de, es = (
            MONTH_NAMES[language][month - 1] for language in ("en", "fr", "de", "es")
        )
        return f"{iso}; {en} {day}, {year}; {day} {fr} {year}; {day}. {de} {year}; {day} de {es} de {year}"

    texts = [
        format_date_variants(f"1987-{month:02}-{2 * month:02}")
        for month in range(1, 13)
    ] + ["30 février 2021, 31. Juni 2021"]
    date_formats = [build_date_format(DATE_LAYOUTS)]
    *valid_outputs, invalid_output = outputs = column(
        pseudonymize(make_corpus_df(spark, texts), KEY, date_formats), "text"
    )
    assert valid_outputs == [
        format_date_variants(text[:10]) for text in valid_outputs
    ] and set(valid_outputs).isdisjoint(texts)
    assert invalid_output == texts[-1]
    assert (
        column(reidentify(make_corpus_df(spark, outputs), KEY, date_formats), "text")
        == texts
    )


def test_invalid_values_are_unchanged_and_pseudonyms_depend_on_key(spark, pseudonyms):
    other_key_texts = column(
        pseudonymize(
            make_corpus_df(spark, [NON_PII_TEXT, "123-45-6789"]), "another key"
        ),
        "text",
    )
    assert (
        other_key_texts[0] == NON_PII_TEXT
        and other_key_texts[1] != pseudonyms["123-45-6789"]
    )
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_corpus_df(spark, []), "")


def test_feistel_cipher_is_an_invertible_permutation(spark):
    id_col, radices = col("id"), lit([7, 10, 13])
    plaintext_df = spark.range(910).select(
        array(floor(id_col / 130), id_col % 10, id_col % 13).alias("plain")
    )
    encrypted_df = plaintext_df.withColumn(
        "moved", FeistelCipher(KEY).permute(col("plain"), radices, "test")
    )
    decrypted_df = encrypted_df.withColumn(
        "back", FeistelCipher(KEY, inverse=True).permute(col("moved"), radices, "test")
    )
    plaintext, encrypted, decrypted = zip(*rows(decrypted_df))
    assert sorted(encrypted) == list(plaintext) and decrypted == plaintext
    assert sum(before == after for before, after in zip(plaintext, encrypted)) < 8


def reference_feistel(values, radices, domain):
    domain_key = hashlib.sha256(f"{domain}:{KEY}".encode()).hexdigest()
    values = list(values)
    for round_num in range(1, 11):
        for position in range(round_num % 2, len(values), 2):
            digest = hashlib.sha256(
                f"{domain_key}:{len(values)}:{round_num}:{position}:{values[1 - round_num % 2 :: 2]}".encode()
            )
            values[position] = (
                values[position] + int(digest.hexdigest()[:15], 16)
            ) % radices[position]
    return values


def test_pseudonyms_match_reference_feistel(pseudonyms):
    def permute_digits(digits, domain):
        return "".join(
            map(str, reference_feistel(map(int, digits), [10] * len(digits), domain))
        )

    card_candidates = (
        f"4{permute_digits('1' * 14, 'card')}{check_digit}" for check_digit in range(10)
    )
    assert pseudonyms["4111111111111111"] == next(filter(luhn_valid, card_candidates))
    iban_candidates = (
        f"BE{check_digits:02}{permute_digits('539007547034', 'iban')}"
        for check_digits in range(2, 99)
    )
    assert pseudonyms["BE68539007547034"] == next(filter(iban_valid, iban_candidates))
    assert pseudonyms["+18265554081"] == "+1" + permute_digits("8265554081", "phone")
    assert pseudonyms["030 12345678"].replace(" ", "") == "03" + permute_digits(
        "012345678", "phone"
    )
    octets = zip(
        reference_feistel([0, 0, 155, 21], [90, 10, 156, 90], "ip"), [10, 0, 100, 10]
    )
    assert pseudonyms["10.0.255.31"] == ".".join(
        str(rank + lower_bound) for rank, lower_bound in octets
    )
    high, low = reference_feistel(
        divmod((date(2021, 3, 5) - date(1900, 1, 1)).days, 4297), [17, 4297], "date"
    )
    assert pseudonyms["2021-03-05"] == str(
        date(1900, 1, 1) + timedelta(high * 4297 + low)
    )
    alphabets = [
        alphabet
        for letter in "Joñ9mailexample"
        for alphabet in ALPHABETS
        if letter in alphabet
    ]
    ranks = reference_feistel(
        map(str.index, alphabets, "Joñ9mailexample"), list(map(len, alphabets)), "email"
    )
    assert re.sub(r"\W|com$", "", pseudonyms["Jo.ñ9@mail.example.com"]) == "".join(
        map(getitem, alphabets, ranks)
    )


def test_sample_corpus_pii_is_replaced_and_round_trips(
    spark, sample_dir, sample_documents
):
    session = spark.newSession()
    session.conf.set(SECRET_KEY_CONF, KEY)
    pseudonymized_df = queries.pseudonymized_texts(session, str(sample_dir))
    for document, output_text in zip(
        sample_documents, column(pseudonymized_df, "text")
    ):
        pii_values = re.findall(
            r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}", document["text"]
        )
        pii_values += filter(luhn_valid, re.findall(r"\b\d{16}\b", document["text"]))
        assert not any(value in output_text for value in pii_values)
        assert (output_text != document["text"]) == bool(pii_values)
    assert column(reidentify(pseudonymized_df, KEY), "text") == [
        document["text"] for document in sample_documents
    ]


def test_adjacent_values_round_trip(spark):
    text = (
        " and ".join(value for _, value in PII_VALUES)
        + " +1 (826) 555-4081 190.137.223.204 2021-03-05T10:00 5 May 2020"
    )
    pseudonymized_df = pseudonymize(make_corpus_df(spark, [text]), KEY)
    assert len(column(pseudonymized_df, "pseudonyms")[0]) == len(PII_VALUES) + 4
    assert column(reidentify(pseudonymized_df, KEY), "text") == [text]
