"""Text decoding and normalization. Malformed input yields null instead of failing the job."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    try_validate_utf8,
    unbase64,
    when,
)

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def decode_base64(text: Column) -> Column:
    """Decode padded, standard-alphabet base64, returning null for any other input.

    On its own, ``unbase64`` skips invalid characters and raises on a truncated group.
    """
    return when(
        (octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN), unbase64(text)
    )


def base64_text(text: Column) -> Column:
    """Decode base64-encoded UTF-8 text, returning null if either step fails."""
    return utf8_text(decode_base64(text))


def to_base64(data: Column) -> Column:
    """Encode as padded, single-line base64. Spark's ``base64`` wraps lines at 76 characters."""
    return replace(base64(data), lit("\r\n"), lit(""))


def birth_year(birth_day: Column) -> Column:
    """Return the text before the first dash, or the whole string if there is no dash.

    The graph displays this value without validation.
    """
    return substring_index(birth_day, "-", 1)


def year_number(year: Column) -> Column:
    """Parse a year as an integer, returning null unless it is exactly four ASCII digits."""
    return when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int"))


def folded_email(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing ASCII letters only."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)


def extract_phone_digits(phone: Column) -> Column:
    """Strip everything except ASCII digits from a phone number."""
    return regexp_replace(phone, "[^0-9]+", "")
