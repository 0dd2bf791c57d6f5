"""Strict base64 encoding and decoding of item definition payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName

BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def decode_base64(payload: ColumnOrName) -> Column:
    """Decode standard padded base64 to bytes, ignoring line breaks. Return null if invalid.

    `unbase64` alone would skip invalid characters, masking a corrupt payload.
    """
    stripped = F.replace(F.replace(payload, F.lit("\r")), F.lit("\n"))
    is_valid = (F.octet_length(stripped) % 4 == 0) & stripped.rlike(BASE64_PATTERN)
    return F.when(is_valid, F.unbase64(stripped))


def decode_utf8(content: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode a base64 payload to a string, or return null if it is missing or corrupt."""
    return decode_utf8(decode_base64(payload))


def encode_payload(text: Column) -> Column:
    """Encode a string as padded base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))
