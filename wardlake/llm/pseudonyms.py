"""Format-preserving, keyed pseudonymization of PII in text, using only Spark built-in functions.

Each PII type is matched by a regex, validated, and permuted within the valid values of its format. Equal values map
to equal pseudonyms across documents, regardless of spacing or formatting, so no lookup table is needed.
"""

import hashlib
from collections.abc import Callable
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    upper,
    when,
    zip_with,
)

from wardlake.functions.basics import ColumnOrName, as_column, first_matching_label
from wardlake.llm.feistel import bind, permute, replace_matches

MIN_KEY_LENGTH = 32

# Characters are replaced within their own alphabet. Non-ASCII: accented Latin, Greek, Cyrillic, Hebrew and Arabic.
_ALPHANUMERIC = ("0123456789", ascii_lowercase)
_HEXADECIMAL = ("0123456789", "abcdef")
_INTERNATIONAL = (
    *_ALPHANUMERIC,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿāăąćčďđēėęěğģīįķĺļľłńņňōőœŕřśşšţťūůűųźżžșț",
    "άέήίαβγδεζηθικλμνξοπρστυφχψωόύώ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяёђєіїјљњћўџґ",
    "".join(map(chr, range(0x05D0, 0x05EB))),
    "".join(map(chr, [*range(0x0621, 0x063B), *range(0x0641, 0x064B)])),
)

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Date formats and their regexes. The first match takes precedence, so 03/04 is parsed as March 4.
# Dates with slashes are parsed day-first only when month-first is impossible; the pseudonym may then be ambiguous.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"(?:0\d|1[0-2])/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"(?:0?\d|1[0-2])/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d/\d/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
}

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Apply ``pseudonymize_text`` to the ``text`` column, preserving all rows and columns.

    Each text is processed in full, independently of other rows and columns, so duplicate rows give identical output.
    Null and empty texts are unchanged, and an empty input returns an empty DataFrame.
    """
    return docs.withColumn("text", pseudonymize_text("text", key))


def pseudonymize_text(text: ColumnOrName, key: str) -> Column:
    """Replace each value matching one of the ``PII_TYPES`` with a pseudonym, leaving other text unchanged.

    Anyone with the key can reverse the pseudonyms. Query plans and event logs contain digests of the key, which are
    also sufficient to reverse them.
    """
    if len(key) < MIN_KEY_LENGTH:
        raise ValueError(f"the key needs at least {MIN_KEY_LENGTH} characters")

    def pseudonymize_value(value: Column) -> Column:
        candidates = []
        for name, pii_type in PII_TYPES.items():
            secret = lit(hashlib.sha256(f"{name}|{key}".encode()).hexdigest())
            candidates.append(
                when(
                    value.rlike(f"^(?:{pii_type.pattern})$"),
                    pii_type.pseudonym(value, secret),
                )
            )
        return coalesce(*candidates, value)

    text = as_column(text).cast("string")
    pii_pattern = "|".join(
        f"{pii_type.before}(?:{pii_type.pattern}){pii_type.after}"
        for pii_type in PII_TYPES.values()
    )
    replaced = replace_matches(
        text,
        f"(?<![A-Za-z0-9])(?:{pii_pattern})",
        lambda matches: transform(matches, pseudonymize_value),
    )
    # Most prose contains no digit or at sign, and this pre-check is far cheaper than the full regex search.
    return when(text.rlike("[0-9@]"), replaced).otherwise(text)


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Permute the digits and letters of the local part that belong to a supported alphabet, preserving the domain."""
    domain = substring_index(value, "@", -1)
    local_part = _permute_characters(
        substring_index(value, "@", 1), concat(secret, F.lower(domain)), _INTERNATIONAL
    )
    return concat(local_part, lit("@"), domain)


def _pseudonymize_access_token(value: Column, secret: Column) -> Column:
    return _permute_characters(value, secret, _HEXADECIMAL)


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    """Permute the account number and recompute the check digits, preserving the country code."""
    country = substring(value, 1, 2)
    account = substring(value, 5, 64)

    def build_iban(account: Column) -> Column:
        numbers = transform(
            _extract_alphanumerics(concat(account, country, lit("00"))), _base36_to_int
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    return when(
        build_iban(account) == value,
        bind(_permute_characters(account, concat(secret, country)), build_iban),
    )


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    """Permute a card number, preserving its Luhn remainder.

    16-digit numbers are replaced even if they fail the Luhn check, because a mistyped card number is still PII.
    """

    def luhn_remainder(number: Column) -> Column:
        digits = reverse(_extract_alphanumerics(number).cast("array<int>"))
        weighted = transform(
            digits,
            lambda d, index: when((index % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d),
        )
        return aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(
                original_remainder - luhn_remainder(concat(payload, lit("0"))), lit(10)
            ).cast("string"),
        )

    original_remainder = luhn_remainder(value)
    payload = _permute_characters(left(value, length(value) - 1), secret)
    return when(
        (original_remainder == 0) | (size(_extract_alphanumerics(value)) == 16),
        bind(payload, append_check_digit),
    )


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 except 666, group 01-99 and serial number 0001-9999."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, bind(permute(digits, lit([898, 99, 9999]), secret), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, secret: Column) -> Column:
    """Permute an IPv4 address, keeping each octet below 256 and preserving its digit count."""
    octet_strings = split(value, r"\.")
    octets = octet_strings.cast("array<int>")

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def format_octet(digit: Column, original: Column) -> Column:
        return lpad(
            (digit + lower_bound(original.cast("int"))).cast("string"),
            length(original),
            "0",
        )

    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    permuted = permute(
        transform(octets, lambda octet: octet - lower_bound(octet)), radices, secret
    )
    return when(
        array_max(octets) <= 255,
        array_join(zip_with(permuted, octet_strings, format_octet), "."),
    )


def _pseudonymize_date(value: Column, secret: Column) -> Column:
    """Permute a valid date within the years 1900 to 2099, preserving its format."""
    date_format = first_matching_label(
        {name: value.rlike(f"^{pattern}$") for name, pattern in _DATE_LAYOUTS.items()}
    )
    first_day, (n_high, n_low) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def permute_date(day_offset: Column) -> Column:
        permuted = permute(
            array(floor(day_offset / n_low), day_offset % n_low),
            lit([n_high, n_low]),
            secret,
        )
        new_date = bind(
            permuted,
            lambda digits: date_add(
                first_day, (digits[0] * n_low + digits[1]).cast("int")
            ),
        )
        return when(
            day_offset.between(0, n_high * n_low - 1),
            call_function("date_format", new_date, date_format),
        )

    return bind(datediff(try_to_timestamp(value, date_format), first_day), permute_date)


def _pseudonymize_phone(value: Column, secret: Column) -> Column:
    """Permute at most the last ten digits of an 8- to 15-digit phone number.

    The country code is preserved, so pseudonyms still match whether or not the number includes it.
    """

    def permute_digits(digits: Column) -> Column:
        prefix_length = greatest(size(digits) - 10, value.startswith("+").cast("int"))
        number = F.slice(digits, prefix_length + 1, 10)
        permuted = permute(number, array_repeat(lit(10), size(number)), secret)
        return concat(F.slice(digits, 1, prefix_length), permuted.cast("array<string>"))

    return replace_matches(value, r"\d", permute_digits)


def _permute_characters(
    value: Column, secret: Column, alphabets: tuple[str, ...] = _ALPHANUMERIC
) -> Column:
    """Replace each character within its own alphabet, preserving case. The permutation itself is case-insensitive."""

    def classify_char(character: Column) -> Column:
        lower = F.lower(character)
        alphabet = first_matching_label(
            {letters: lit(letters).contains(lower) for letters in alphabets}
        )
        return struct(
            lower.alias("lower"),
            alphabet.alias("alphabet"),
            (lower != character).alias("is_upper"),
        )

    def digit_to_char(digit: Column, original: Column) -> Column:
        new_char = substring(original["alphabet"], (digit + 1).cast("int"), 1)
        return when(original["is_upper"], upper(new_char)).otherwise(new_char)

    def replace_chars(characters: Column) -> Column:
        digits = transform(
            characters, lambda char: position(char["lower"], char["alphabet"]) - 1
        )
        radices = transform(characters, lambda char: length(char["alphabet"]))
        return zip_with(permute(digits, radices, secret), characters, digit_to_char)

    charset = "".join(letters + letters.upper() for letters in alphabets)
    return replace_matches(
        value,
        f"[{charset}]",
        lambda matches: bind(transform(matches, classify_char), replace_chars),
    )


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[A-Za-z0-9]"), 0)


def _base36_to_int(character: Column) -> Column:
    return conv(character, 36, 10).cast("int")


class PiiType(NamedTuple):
    """A PII type's regex, pseudonymization function (returns null for invalid values) and lookaround assertions."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    before: str = r"(?<!\d\.)"
    after: str = r"(?![A-Za-z0-9]|\.\d)"


PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
        before="",
        after="",
    ),
    "access_token": PiiType(
        r"\p{XDigit}{32,128}",
        _pseudonymize_access_token,
        before=r"""(?=\p{XDigit}{32})(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?)""",
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "social_security_number": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": PiiType(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": PiiType(
        "|".join(_DATE_LAYOUTS.values()),
        _pseudonymize_date,
        after=r"(?=T\d|(?![A-Za-z0-9]|\.\d))",
    ),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+\d(?:(?:[ .-]| ?\(|\)[ -]?)?\d){7,14}",
        _pseudonymize_phone,
    ),
}
