"""Checks used when decoding and validating stream messages.

A message's ``data`` is base64 of UTF-8 JSON. Decoding yields the payload text or an error;
validation yields the key and the ingestion epoch, or a reason the message is rejected:

  bad_base64  data is null or not standard, padded base64
  bad_utf8    the bytes are not valid UTF-8
  bad_json    the payload is not JSON
  not_object  the payload is JSON but not an object
  bad_epoch   ``ingested_epoch`` is present but not a finite JSON number
  bad_key     ``subreddit`` is present but not a non-empty JSON string

The staged DataFrame steps live in :mod:`ratewatch.operators.messages`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard alphabet, '=' padding, length a multiple of four.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
# A JSON text whose first token opens an object (JSON white space may precede it).
_OBJECT_START = r"^[ \t\n\r]*\{"
# A JSON string, or the text between two strings.
_TOKENS = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'
# The bare words that count as numbers though JSON has none of them.
_NOT_FINITE = r"(?<![\w.+-])(?:NaN|-?Infinity)(?![\w.])"
# Variant types of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
BAD_EPOCH = "bad_epoch"
BAD_KEY = "bad_key"
REASONS = [BAD_BASE64, BAD_UTF8, BAD_JSON, NOT_OBJECT, BAD_EPOCH, BAD_KEY]


def base64_ok(data: Column) -> Column:
    return F.coalesce(data.rlike(_BASE64), F.lit(False))


def parse_payload(payload: Column) -> Column:
    """The payload as a variant; null when it is no JSON. The bare words NaN, Infinity and -Infinity
    are read as numbers that aren't finite; inside strings they are text.

    Only text that doesn't parse and holds such a word is taken apart and parsed again."""
    def finite(token: Column) -> Column:  # a number too large for a double stands for all three
        return F.when(token.startswith('"'), token).otherwise(F.regexp_replace(token, _NOT_FINITE, "1e999"))

    tokens = F.regexp_extract_all(payload, F.lit(_TOKENS), F.lit(0))
    again = F.try_parse_json(F.array_join(F.transform(tokens, finite), ""))
    return F.coalesce(F.try_parse_json(payload), F.when(payload.rlike("NaN|Infinity"), again))


def is_json_object(payload_text: Column) -> Column:
    """For text that parsed as JSON: whether it is an object."""
    return F.coalesce(payload_text.rlike(_OBJECT_START), F.lit(False))


def is_finite_number(field: Column, as_double: Column) -> Column:
    """A variant field holding a finite JSON number (booleans and text are not numbers)."""
    return (
        F.coalesce(F.schema_of_variant(field).rlike(_NUMBER_TYPES), F.lit(False))
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) < F.lit(float("inf")))
    )


def is_nonempty_string(field: Column, as_string: Column) -> Column:
    return (F.schema_of_variant(field) == F.lit("STRING")) & (F.coalesce(F.length(as_string), F.lit(0)) > 0)


def text_field(payload: Column, name: str) -> Column:
    """The string ``name`` of a JSON object, exactly as written; null when absent or no string."""
    field = F.try_variant_get(parse_payload(payload), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def integer_field(payload: Column, name: str) -> Column:
    """The integer ``name`` of a JSON object; null when absent or another type."""
    field = F.try_variant_get(parse_payload(payload), f"$.{name}", "variant")
    whole = F.schema_of_variant(field).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(whole, F.try_variant_get(field, "$", "bigint"))
