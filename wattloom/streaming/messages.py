"""Encoding and decoding of JSON messages, each containing one reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType, VariantType

from wattloom import schemas
from wattloom.domain import NETWORK
from wattloom.functions import times
from wattloom.functions.columns import first_match, let, alias_columns
from wattloom.functions.json_text import parse_object
from wattloom.functions.numbers import finite_or_null, parse_number
from wattloom.operators.reshape import with_columns_evaluated_once

ACCEPTED = "accepted"
NO_FACILITY = "no_facility"
DECODE_ERROR = "decode_error"
INTERVAL_LABEL = "5m"

TIME_FIELDS = ("event_time", "published_at")
NUMBER_FIELDS = tuple(
    field.name for field in schemas.MESSAGE if field.dataType == schemas.DOUBLE
)
# The facility attributes in a message, in output column order.
FACILITY_FIELDS = ("facility_name", "network_region", "fueltech_id", *NUMBER_FIELDS)
RECORD_FIELDS = (
    "event_time",
    "facility_code",
    "network_id",
    *FACILITY_FIELDS,
    "published_at",
)

# Matches the start of a JSON number, boolean, array or object that was read as a string.
_NON_STRING_JSON_PATTERN = r'^(?:[-\d\[{"]|true|false)'


def encode_message() -> Column:
    """Encode a wide row as a JSON message. Nulls and non-finite numbers are written as JSON null, never omitted."""
    derived_columns = {name: finite_or_null(name) for name in NUMBER_FIELDS} | {
        "event_time": times.iso_text("interval_ts"),
        "network_id": lit(NETWORK),
        "interval": lit(INTERVAL_LABEL),
        "published_at": times.iso_text(current_timestamp()),
    }
    fields = [
        derived_columns[name].alias(name) if name in derived_columns else name
        for name in schemas.MESSAGE.names
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _parse_payload(fields: Sequence[str]) -> Column:
    """Parse the facility code and the requested fields from the payload, leaving timestamps as strings.

    Nearly every payload matches the declared schema. The rest are reparsed with string fields, so that one
    malformed field does not affect the others, and with the code as a variant, to reject non-strings such as 7.
    """
    declared_schema = StructType(
        [schemas.MESSAGE[name] for name in ("facility_code", *fields)]
    )
    fallback_schema = schemas.nullable_struct(
        facility_code=VariantType(), **dict.fromkeys(fields, schemas.TEXT)
    )

    def cast_raw_fields(raw: Column) -> Column:
        code = when(
            schema_of_variant(raw["facility_code"]) == "STRING",
            raw["facility_code"].cast("string"),
        )
        values = {
            name: parse_number(raw[name]) if name in NUMBER_FIELDS else raw[name]
            for name in fields
        }
        return when(
            raw.isNotNull(), struct(*alias_columns(facility_code=code, **values))
        )

    def reparse_if_needed(message: Column) -> Column:
        needs_reparse = message.isNull() | message["facility_code"].rlike(
            _NON_STRING_JSON_PATTERN
        )
        return when(
            needs_reparse,
            let(parse_object("payload", fallback_schema), cast_raw_fields),
        ).otherwise(message)

    return let(parse_object("payload", declared_schema), reparse_if_needed)


def _typed_field(name: str) -> Column:
    field = col(f"message.{name}")
    if name in TIME_FIELDS:
        return times.parse_instant(field)
    return finite_or_null(field) if name in NUMBER_FIELDS else field


def decode(
    deliveries_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add a ``status`` to each delivery and, if it is accepted, its ``facility_code`` and typed ``fields``.

    Parsing is the main cost of every live job, so only the requested fields are parsed.
    """
    fields = [name for name in dict.fromkeys(fields) if name != "facility_code"]
    has_code = col("message.facility_code") != ""
    status = first_match(
        {DECODE_ERROR: isnull("message"), ACCEPTED: has_code}, NO_FACILITY
    )
    typed_columns = {
        name: when(has_code, _typed_field(name)) for name in ("facility_code", *fields)
    }
    parsed_df = with_columns_evaluated_once(
        deliveries_df, message=_parse_payload(fields)
    )
    return parsed_df.select(
        *deliveries_df.columns, *alias_columns(status=status, **typed_columns)
    )


def accepted(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("status") == ACCEPTED)


def parse_timestamped_records(deliveries_df: DataFrame, *fields: str) -> DataFrame:
    """Return the arrival number, facility code, ``fields`` and event time of accepted messages with a valid event time."""
    decoded_df = with_columns_evaluated_once(
        decode(deliveries_df, (*fields, "event_time")), instant=col("event_time")
    )
    valid_df = decoded_df.filter("instant IS NOT NULL")
    return valid_df.selectExpr(
        "arrival_no", "facility_code", *fields, "instant AS event_time"
    )
