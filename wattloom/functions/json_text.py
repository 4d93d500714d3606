"""Strict JSON parsing: the result is null unless the input is exactly one complete object.

Spark ignores trailing content after the first JSON value and returns partial results for malformed input.
To detect both, the input is parsed inside a wrapper with a trailing sentinel and a corrupt record column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, try_parse_json, when
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from wattloom.functions.columns import ColumnLike, let

# The wrapper's field names are random so that the input cannot spoof the sentinel.
_WRAPPER_KEY = f"k{uuid.uuid4().hex[:16]}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": f"{_WRAPPER_KEY}_flaw",
}


def _wrapper_schema(schema: StructType) -> StructType:
    item_schema = StructType(list(schema)).add(_WRAPPER_KEY, BooleanType())
    return (
        StructType()
        .add(_WRAPPER_KEY, ArrayType(item_schema))
        .add(f"{_WRAPPER_KEY}_flaw", StringType())
    )


def _wrap_json(text: ColumnLike) -> Column:
    """Wrap the input in an object holding a two-element array: the input, then the sentinel."""
    return concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )


def _unwrap_item(frame: Column) -> Column:
    items = frame[_WRAPPER_KEY]
    return when(
        frame[f"{_WRAPPER_KEY}_flaw"].isNull() & get(items, 1)[_WRAPPER_KEY],
        get(items, 0).dropFields(_WRAPPER_KEY),
    )


def parse_object(text: ColumnLike, schema: StructType) -> Column:
    """Parse a JSON object, returning null if any value does not match the schema."""
    return let(
        from_json(_wrap_json(text), _wrapper_schema(schema), _OPTIONS), _unwrap_item
    )


def parse_object_tolerantly(text: ColumnLike, schema: StructType) -> Column:
    """Parse a JSON object, setting values that do not match the schema to null. Slower than ``parse_object``."""
    return let(
        try_parse_json(_wrap_json(text)).try_cast(_wrapper_schema(schema)), _unwrap_item
    )
