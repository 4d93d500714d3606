"""CSV readers and writers that round-trip data regardless of string content or system time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "timeZone": "UTC"}
_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
# With a nullValue that never occurs in the data, an unquoted empty field reads as null and "" as an empty string.
_TEXT_SENTINEL = "\uffff\uffff"


def write_export(writer: DataFrameWriter, path: str) -> None:
    writer.options(
        **_EXPORT_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_export(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_export``, failing on a mismatched header or a malformed row."""
    reader = spark.read.schema(schema).options(
        **_EXPORT_OPTIONS, multiLine=True, nullValue=_TEXT_SENTINEL
    )
    return reader.csv(paths, enforceSchema=False, mode="FAILFAST")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote. The scan runs in parallel and stops at the first match."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an external CSV, matching header columns to ``schema`` by name. Unknown columns are read as strings.

    Large files are split across tasks, unless multiline records make them unsplittable.
    """
    options = {**_CSV_OPTIONS, "multiLine": _has_quoted_line_breaks(spark, path)}
    header = spark.read.options(**options).csv(path).columns
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    return (
        spark.read.schema(StructType(fields))
        .options(**options)
        .csv(path, enforceSchema=False)
    )
