"""Strict parsers for untrusted text. Each returns null for invalid input and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME = r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
BASE64 = r"[A-Za-z0-9+/]+={0,2}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double."""
    return F.when(full_match(text, JSON_NUMBER), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return F.when(text == "true", True).when(text == "false", False)


def parse_day(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date as a timestamp at midnight UTC."""
    return F.when(
        full_match(text, f"(?!0000){ISO_DATE}"),
        F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SSZ`` string as a timestamp."""
    with_time = F.when(
        full_match(text, f"(?!0000){ISO_DATE}{ISO_TIME}"), text.try_cast("timestamp")
    )
    return F.coalesce(parse_day(text), with_time)


def parse_base64(text: Column) -> Column:
    """Decode non-empty, correctly padded base64 to bytes."""
    return F.when(
        (F.octet_length(text) % 4 == 0) & full_match(text, BASE64), F.unbase64(text)
    )


def parse_utf8(content: Column) -> Column:
    """Decode valid UTF-8 bytes to a string."""
    return F.try_validate_utf8(content.cast("string"))
