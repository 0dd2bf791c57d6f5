"""String expressions: user name normalization, ordered replacement and decimal formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName, as_column


def has_text(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def user_name(sign_in: ColumnOrName) -> Column:
    """Trim and lowercase a sign-in name, returning null if it is empty after trimming."""
    trimmed = F.trim(sign_in)
    return F.when(trimmed != "", F.lower(trimmed))


def replace_in_order(text: ColumnOrName, replacements: ColumnOrName) -> Column:
    """Apply an array of (old_id, new_id) literal replacements, each to the previous result."""
    return F.aggregate(
        replacements,
        text,
        lambda acc, pair: F.replace(acc, pair["old_id"], pair["new_id"]),
    )


def count_occurrences(text: ColumnOrName, substring: ColumnOrName) -> Column:
    """Count non-overlapping occurrences of a non-empty literal substring, from left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return (removed_bytes / F.octet_length(substring)).cast("int")


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent.

    A plain cast would use scientific notation below 0.001 and at or above ten million.
    """
    number = as_column(number)
    magnitude = F.abs(number)
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *[F.when(c.try_cast("double") == magnitude, c) for c in candidates]
    )
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")

    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent))
    fixed_point = F.overlay(
        padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, F.lit(0)
    )
    sign = F.when(number < 0, "-").otherwise("")
    finite_text = F.concat(sign, F.regexp_replace(fixed_point, r"(?<=\d)0+$", ""))
    return F.coalesce(finite_text, number.cast("string"))
