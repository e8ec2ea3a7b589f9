"""Format-preserving pseudonymization of PII, as a single projection of built-in Spark functions.

Each value is matched by regex, validated, encoded as a mixed-radix number, encrypted with a keyed Feistel permutation
and rendered in its original format. The mapping is deterministic across documents, needs no lookup table or shuffle,
and produces pseudonyms that pass the same validation as the original values.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    elt,
    find_in_set,
    floor,
    format_string,
    get,
    left,
    lit,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from cohortlens.llm.alphabets import character_at, ranked
from cohortlens.llm.columns import let, record, expand_struct
from cohortlens.llm.feistel import FeistelCipher

log = logging.getLogger(__name__)

SECRET_KEY_CONF = "spark.cohortlens.pseudonym.secret"
PUBLIC_TRIAL_KEY = "public key for trial runs"

# The years 1900 to 2099 span exactly 17 * 4297 days.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)

MONTH_NAMES = {
    "en": "January February March April May June July August September October November December".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}

# Country codes grouped by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. ``rewrite`` returns a match's pseudonym, or null if it is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


@dataclass(frozen=True)
class DateLayout:
    """A date layout: strings matching the regex ``shape`` are parsed and formatted with datetime pattern ``fields``.

    ``MONTH`` in ``shape`` is a placeholder for any month name in ``language``.
    """

    shape: str
    fields: str
    language: str = "en"

    @property
    def pattern(self) -> str:
        """The ``shape`` regex with the ``MONTH`` placeholder expanded."""
        return self.shape.replace(
            "MONTH", f"(?:{'|'.join(MONTH_NAMES[self.language])})"
        )

    def read(self, value: Column) -> Column:
        """Parse ``value``, returning null if it does not match this layout or is not a valid calendar date."""
        date = try_to_date(
            _translate_month_name("en", self.language, value), self.fields
        )
        return when(value.rlike(f"^(?:{self.pattern})$"), date)

    def write(self, date: Column) -> Column:
        """Format ``date`` in this layout."""
        return _translate_month_name(
            self.language, "en", date_format(date, self.fields)
        )


def _translate_month_name(
    target_lang: str, source_lang: str, date_str: Column
) -> Column:
    """Translate the month name in ``date_str``, since Spark's datetime patterns only support English names."""
    if target_lang == source_lang:
        return date_str
    month_pattern = "|".join(MONTH_NAMES[source_lang])
    month_number = find_in_set(
        regexp_extract(date_str, month_pattern, 0),
        lit(",".join(MONTH_NAMES[source_lang])),
    )
    return regexp_replace(
        date_str, month_pattern, get(lit(MONTH_NAMES[target_lang]), month_number - 1)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``value`` with the n-th element of ``replacements``."""
    return concat_ws(
        "",
        zip_with(
            split(value, pattern),
            replacements,
            lambda segment, new: concat_ws("", segment, new),
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(digits), weight_digit),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    payload = concat(
        F.slice(digits, 1, 1),
        cipher.permute(F.slice(digits, 2, size(digits) - 2), 10, "card"),
    )
    new_digits = let(
        payload,
        lambda new: array_append(new, pmod(-_luhn_sum(concat(new, lit([0]))), 10)),
    )
    return when(_luhn_sum(digits) % 10 == 0, _replace_matches(value, r"\d", new_digits))


def _iban_mod97(iban: Column) -> Column:
    rotated = regexp_extract_all(
        concat(substr(iban, lit(5)), left(iban, lit(4))), lit(r"\w"), 0
    )
    number = concat_ws("", transform(rotated, lambda char: conv(char, 36, 10)))
    return aggregate(
        _extract_digits(number),
        lit(0).cast("long"),
        lambda acc, digit: (10 * acc + digit) % 97,
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and all other letters and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - _iban_mod97(concat(country, lit("00"), bban)),
            bban,
        )

    permuted = _replace_matches(
        account, r"\d", cipher.permute(_extract_digits(account), 10, "iban")
    )
    return when(_iban_mod97(value) == 1, let(permuted, build_iban))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. Valid SSNs have an area of 001 to 899, excluding 666, and a non-zero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    ranks = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    permuted = let(radices, lambda sizes: cipher.permute(ranks, sizes, "ip"))
    new_octets = zip_with(
        permuted, lower_bounds, lambda rank, low: (rank + low).cast("string")
    )
    return when(array_max(octets) <= 255, concat_ws(".", new_octets))


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group, leading zeros and the positions and case of letters.

    This ensures that all notations of an address map to the same pseudonymous address.
    """
    suffix = substr(value, lit(5))
    char_pattern = r"((?<=:0{0,3})[1-9])|[1-9a-fA-F]|(?<!:0{0,3})0"
    chars, leading_digits = (
        regexp_extract_all(suffix, lit(char_pattern), group) for group in (0, 1)
    )

    def get_alphabet(char: Column, leading_digit: Column) -> Column:
        digits = when(leading_digit == "", "0123456789").otherwise("123456789")
        return when(char >= "a", "abcdef").when(char >= "A", "ABCDEF").otherwise(digits)

    def encrypt_chars(alphabets: Column) -> Column:
        ranks = zip_with(
            chars, alphabets, lambda char, alphabet: position(char, alphabet) - 1
        )
        radices = transform(alphabets, lambda alphabet: F.length(alphabet))
        permuted = let(radices, lambda sizes: cipher.permute(ranks, sizes, "ipv6"))
        return zip_with(
            alphabets,
            permuted,
            lambda alphabet, rank: substring(alphabet, rank.cast("int") + 1, 1),
        )

    n_groups, n_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in (r"\w+", "::")
    )
    is_valid = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & (n_groups < 8)
    )
    new_suffix = _replace_matches(
        suffix,
        char_pattern,
        let(zip_with(chars, leading_digits, get_alphabet), encrypt_chars),
    )
    return when(is_valid & (size(chars) > 0), concat(left(value, lit(4)), new_suffix))


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving any country code: the North American 1, or the first three digits."""
    prefix_length = when(value.rlike(r"^\+[2-9]"), 3).otherwise(
        size(_extract_digits(value)) - 10
    )
    return _replace_subscriber_number(value, prefix_length, cipher)


def _pseudonymize_national_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a national number, preserving the leading 0 and the next digit (the region or mobile prefix)."""
    return _replace_subscriber_number(value, lit(2), cipher)


def _replace_subscriber_number(
    value: Column, prefix_length: Column, cipher: FeistelCipher
) -> Column:
    digits = _extract_digits(value)
    subscriber = cipher.permute(
        F.slice(digits, prefix_length + 1, size(digits)), 10, "phone"
    )
    return _replace_matches(
        value, r"\d", concat(F.slice(digits, 1, prefix_length), subscriber)
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, replacing each letter or digit with one from the same alphabet.

    Punctuation, combining marks and the top-level domain are preserved.
    """
    char_pattern = r"[\p{L}\p{N}]"
    tld = substring_index(value, ".", -1)
    prefix = left(value, F.length(value) - F.length(tld))
    chars = regexp_extract_all(prefix, lit(char_pattern), 0)

    def encrypt_address(ranked_chars: Column) -> Column:
        ranks = transform(ranked_chars, lambda char: coalesce(char["rank"], lit(0)))
        radices = transform(ranked_chars, lambda char: coalesce(char["size"], lit(1)))
        permuted = let(radices, lambda sizes: cipher.permute(ranks, sizes, "email"))
        new_chars = zip_with(ranked_chars["alphabet"], permuted, character_at)
        new_prefix = _replace_matches(
            prefix,
            char_pattern,
            zip_with(new_chars, chars, lambda new, old: coalesce(new, old)),
        )
        return when(array_max(ranked_chars["size"]) > 1, concat(new_prefix, tld))

    return let(transform(chars, ranked), encrypt_address)


def _pseudonymize_date(
    layouts: Sequence[DateLayout], value: Column, cipher: FeistelCipher
) -> Column:
    """Pseudonymize a date by permuting its day offset, so it maps to the same date in every layout and language."""
    epoch, (high_radix, low_radix) = lit(FIRST_DAY).cast("date"), DAY_RADICES

    def encrypt_date(parsed: Column) -> Column:
        def format_date(date: Column) -> Column:
            return elt(parsed["layout"], *(layout.write(date) for layout in layouts))

        day = parsed["day"]
        permuted = cipher.permute(
            array(floor(day / low_radix), day % low_radix),
            lit([high_radix, low_radix]),
            "date",
        )
        new_day = let(permuted, lambda new: (new[0] * low_radix + new[1]).cast("int"))
        return when(day.isNotNull(), let(date_add(epoch, new_day), format_date))

    day_offsets = array(*(datediff(layout.read(value), epoch) for layout in layouts))
    candidates = transform(
        day_offsets, lambda day, index: record(day=day, layout=index + 1)
    )
    return let(
        get(
            F.filter(
                candidates,
                lambda parsed: parsed["day"].between(0, high_radix * low_radix - 1),
            ),
            0,
        ),
        encrypt_date,
    )


def _with_token_boundaries(pattern: str) -> str:
    """Stop ``pattern`` from matching inside a longer word or dotted number. A timestamp's T separator may follow."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def build_date_format(layouts: Sequence[DateLayout]) -> PiiFormat:
    """Build a ``PiiFormat`` for dates in any of ``layouts``. Each date uses the first layout in which it is valid."""
    return PiiFormat(
        "date",
        _with_token_boundaries("|".join(layout.pattern for layout in layouts)),
        partial(_pseudonymize_date, layouts),
    )


DATE_LAYOUTS = (
    DateLayout(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    DateLayout(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    DateLayout(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    DateLayout(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    DateLayout(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    DateLayout(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    DateLayout(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    DateLayout(r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    DateLayout(r"MONTH \d\d?, \d{4}", "MMMM d, yyyy"),
    DateLayout(r"\d\d? MONTH \d{4}", "d MMMM yyyy"),
    DateLayout(r"\d\d? MONTH \d{4}", "d MMMM yyyy", "fr"),
    DateLayout(r"\d\d?\. MONTH \d{4}", "d. MMMM yyyy", "de"),
    DateLayout(r"\d\d? de MONTH de \d{4}", "d 'de' MMMM 'de' yyyy", "es"),
)

_MAILBOX = r"[\p{L}\p{M}\p{N}._%+-]"
_HOST = r"[\p{L}\p{M}\p{N}-]++"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"

# Match only global, unique local and link-local addresses. Any other first group is more likely to be source code.
_IPV6_PATTERN = r"(?:[23]\p{XDigit}|[fF][c-eC-E])\p{XDigit}{2}(?:::?\p{XDigit}{1,4}){1,7}+(?:::)?+(?!:?\p{XDigit})"

# A national phone number is either five digit pairs, or an area code followed by a subscriber number.
_PAIRED_DIGITS_PHONE_PATTERN = r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
_AREA_CODE_PHONE_PATTERN = r"(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])(?:\d{6,8}|\d{3,4}[ -]\d{4}|\d{3} \d\d \d\d)"

# A match that consumed adjacent tokens would fail validation or get a different pseudonym than the value alone. So an
# IBAN ends at its country's length, a card skips a preceding year, and a phone number stops before a date or IP address.
_KNOWN_LENGTH_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_PATTERN = rf"(?=[A-Z]{{2}}\d\d)(?:{_KNOWN_LENGTH_IBAN_PATTERN}|\w{{4}}(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?)"
_CARD_PATTERN = r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_NEXT_VALUE_PATTERN = (
    r"\. | \d{4}[/-]\d\d[/-]\d\d| \d\d?[./]\d\d?[./]\d{4}| \d+(?:\.\d+){3}"
)
_NEXT_DIGIT_PATTERN = r"[ ().-]{0,2}\d"
_INTERNATIONAL_PHONE_PATTERN = rf"\+[2-9](?:{_NEXT_DIGIT_PATTERN}){{7}}(?:(?!{_NEXT_VALUE_PATTERN}){_NEXT_DIGIT_PATTERN}){{0,7}}"

# Order matters: if several formats match at the same position, the first one that validates the value is used.
DEFAULT_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:{_HOST}\.){{1,126}}[\p{{L}}\p{{M}}]{{2,}}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _with_token_boundaries(_IBAN_PATTERN), _pseudonymize_iban),
    PiiFormat("card", _with_token_boundaries(_CARD_PATTERN), _pseudonymize_card),
    PiiFormat("ssn", _with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip",
        _with_token_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _pseudonymize_ipv4,
    ),
    PiiFormat("ip", _with_token_boundaries(_IPV6_PATTERN), _pseudonymize_ipv6),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            r"\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(_INTERNATIONAL_PHONE_PATTERN),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _with_token_boundaries(
            f"{_PAIRED_DIGITS_PHONE_PATTERN}|{_AREA_CODE_PHONE_PATTERN}"
        ),
        _pseudonymize_national_phone,
    ),
    build_date_format(DATE_LAYOUTS),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add a ``pseudonyms`` array with the (kind, value) of each replacement.

    Values that fail validation, such as a card number with a bad check digit or 30 February, are left unchanged, as
    is all other text. Null and empty texts are returned as is, with no pseudonyms. Runtime is linear in text length.
    Duplicate rows get identical results, and empty input yields empty output. Other columns pass through, but an
    existing ``pseudonyms`` column is overwritten.

    Anyone with ``key`` or access to the query plan can reverse the replacement. As with any permutation, a value
    maps to itself with probability 1/N, where N is the domain size of its format.
    """
    return expand_struct(docs, _rewrite_pii(col("text"), FeistelCipher(key), formats))


def pseudonymize_column(
    text: Column, key: str, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> Column:
    """Apply the same replacement as ``pseudonymize`` to an arbitrary string column."""
    return _rewrite_pii(text, FeistelCipher(key), formats)["text"]


def get_session_key(spark: SparkSession) -> str:
    """Return the key set in ``SECRET_KEY_CONF``. If it is unset, log a warning and return the public trial key."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_KEY_CONF
        )
    return key or PUBLIC_TRIAL_KEY


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Restore the original ``text``, given the key that was passed to ``pseudonymize``.

    The round trip is exact unless a pseudonym is ambiguous: ``3/5/2021`` may gain leading zeros, a day-first date
    with slashes may be parsed as month-first unless ``formats`` omits that layout (see ``build_date_format``), and
    the first of five four-digit groups is treated as a year if it now looks like one.
    """
    return docs.withColumn(
        "text",
        _rewrite_pii(col("text"), FeistelCipher(key, inverse=True), formats)["text"],
    )


def _rewrite_pii(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    if not cipher.key or not formats:
        raise ValueError("Pseudonyms need a key and at least one format.")
    # No value starts mid-word, so a leading lookbehind rejects most positions before any alternative is tried.
    combined_pattern = (
        "(?<![A-Za-z0-9])(?:" + "|".join(fmt.pattern for fmt in formats) + ")"
    )

    def rewrite_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            new_value = when(
                value.rlike(f"^(?:{fmt.pattern})$"), fmt.rewrite(value, cipher)
            )
            return let(
                new_value,
                lambda new: when(
                    new.isNotNull(), record(kind=lit(fmt.kind), value=new)
                ),
            )

        return coalesce(
            *map(try_format, formats),
            record(kind=lit(None).cast("string"), value=value),
        )

    def build_result(replacements: Column) -> Column:
        return record(
            text=when(
                size(replacements) > 0,
                _replace_matches(text, combined_pattern, replacements["value"]),
            ).otherwise(text),
            pseudonyms=F.filter(replacements, lambda value: value["kind"].isNotNull()),
        )

    prefiltered_text = when(text.rlike("[0-9@:]"), text).otherwise("")
    return let(
        transform(
            regexp_extract_all(prefiltered_text, lit(combined_pattern), 0),
            rewrite_match,
        ),
        build_result,
    )
