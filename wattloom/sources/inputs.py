"""Batch and streaming readers for the input folder.

Each input is read from ``<name>.parquet`` (a file or a folder of files), falling back to its raw
format: a JSON document for the catalogue, a folder of JSON files for cached responses, and
``<name>.csv`` for the rest. NaN is converted to null on read, so jobs do not need to handle it.

The target of a load can also be used as an input folder, with its stored wide table serving as the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructType

from wattloom import schemas
from wattloom.operators.ordering import number_rows
from wattloom.session import create_literal_df
from wattloom.sources import csv_files
from wattloom.sources.files import Folder, escape_glob
from wattloom.sources.store import Store, Table

CONSOLIDATED = "consolidated"
# Streaming column that identifies each row's source file by a hash of its path.
LANDED_IN = "landed_in"
# A well-compressed table of this size holds far more JSON than one task should parse.
_SMALL_TABLE_BYTES = 32 * 2**20


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, filling missing columns with null and converting NaN to null."""
    existing_columns = set(df.columns)

    def build_select_expr(name: str) -> str:
        data_type = schema[name].dataType
        if name not in existing_columns:
            return f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
        return (
            f"nanvl(CAST({name} AS DOUBLE), NULL) AS {name}"
            if data_type == DoubleType()
            else name
        )

    return df.selectExpr(*map(build_select_expr, schema.names))


def read_catalogue_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue from a JSON file or folder, numbering entries by file path and position in ``data``."""
    documents = spark.read.schema(schemas.CATALOGUE_DOCUMENT).json(
        path, multiLine=True, mode="FAILFAST"
    )
    entries = documents.select(
        "_metadata.file_path", posexplode("data").alias("place", "entry")
    )
    return number_rows(entries, ["file_path", "place"], "entry_no").rows.select(
        "entry_no", "entry.*"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that ingests new files regardless of age; by default Spark skips old ones."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _select_file_name_and_body(files: DataFrame) -> DataFrame:
    return files.selectExpr("_metadata.file_name AS file_name", "value AS body")


def _with_line_numbers(df: DataFrame) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return number_rows(
        df.withColumn("_place", sort_key), ["_place"], "line_no"
    ).rows.drop("_place")


class Inputs:
    """Reads the tables of an input folder with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def catalogue(self) -> DataFrame:
        """Read the operator's facility catalogue: one row per entry, with nested units."""
        if self._is_parquet("facility_catalogue"):
            return self._parquet("facility_catalogue", schemas.CATALOGUE)
        return read_catalogue_document(
            self.spark, self._path("facility_catalogue.json")
        )

    def series_responses(self) -> DataFrame:
        """Read the file name and body of each cached unit time series response."""
        return self._responses("series_payloads")

    def series_response_names(self) -> DataFrame:
        """List the file names in the time series response cache, which is empty before the first fetch."""
        name = "series_payloads"
        if self._is_parquet(name):
            return self._parquet(name, schemas.RESPONSE_FILE).select("file_name")
        if not self.folder.has(name):
            return create_literal_df(self.spark, [], "file_name string")
        return self._listing(name)

    def empty_response_names(self, name: str = "series_payloads") -> DataFrame:
        """List the zero-byte files in a cache folder, for which Spark's readers produce no rows."""
        if self._is_parquet(name):
            return create_literal_df(self.spark, [], "file_name string")
        non_empty_files = (
            self.spark.read.format("binaryFile")
            .load(self._path(name))
            .select("_metadata.file_name")
        )
        return self._listing(name).join(non_empty_files, "file_name", "left_anti")

    def market_responses(self) -> DataFrame:
        """Read the file name and body of each cached price and demand response."""
        return self._responses("market_payloads")

    def observations(self) -> DataFrame:
        """Read the raw observations: one row per unit, metric and interval, with all columns as strings."""
        return self._table("unit_observations", schemas.OBSERVATION)

    def consolidated(self) -> Table | None:
        """Return the wide table stored here by a load, or None if it is missing or the folder has an archive."""
        if self.has("facility_readings"):
            return None
        table = Store(self.spark, self.folder.path)[CONSOLIDATED]
        return table if table.exists() else None

    def readings(self) -> DataFrame:
        """Read the archive of wide-format facility readings, where ``line_no`` is the arrival order.

        Rows from a stored wide table have unique keys and were loaded together, so they all get ``line_no`` 0.
        """
        if wide_table := self.consolidated():
            return conform_to_schema(
                wide_table.read().withColumn("line_no", lit(0).cast("long")),
                schemas.READING,
            )
        return self._table("facility_readings", schemas.READING)

    def readings_as_stored(self) -> DataFrame:
        """Read the archive with only its stored columns, without conforming it to the declared schema."""
        if self._is_parquet("facility_readings"):
            return self.spark.read.parquet(self._path("facility_readings.parquet"))
        if wide_table := self.consolidated():
            return wide_table.read()
        return csv_files.read_by_header(
            self.spark, self._path("facility_readings.csv"), schemas.READING
        )

    def unnumbered_exports(self) -> DataFrame | None:
        """Return the archive numbered in file order, with ``file_path``, or None if it already has ``line_no``."""
        df = self.readings_as_stored()
        if "line_no" in df.columns:
            return None
        schema_with_path = StructType(list(schemas.READING)).add(
            "file_path", schemas.TEXT
        )
        return conform_to_schema(
            _with_line_numbers(df.select("*", "_metadata.file_path")), schema_with_path
        )

    def market(self) -> DataFrame:
        """Read price and demand per region and interval. The result is empty if the folder has no market export."""
        return self._optional_table("market_series", schemas.MARKET)

    def census(self) -> DataFrame:
        """Read the precomputed station census. The result is empty if the folder has none."""
        return self._optional_table("station_census", schemas.CENSUS)

    def stations(self) -> DataFrame:
        return self._table("power_stations", schemas.STATION)

    def annual_reports(self) -> DataFrame:
        return self._table("annual_reports", schemas.ANNUAL_REPORT)

    def deliveries(self) -> DataFrame:
        """Read the messages received from the live topic so far."""
        return self._spread(
            self._table("live_messages", schemas.DELIVERY),
            "live_messages",
            "arrival_no",
        )

    def delivery_stream(self, files_per_batch: int | None = None) -> DataFrame:
        stream = self._parquet_stream(
            "live_messages", schemas.DELIVERY, files_per_batch
        )
        return self._spread(stream, "live_messages", "arrival_no")

    def landed_deliveries(self) -> DataFrame:
        """Stream messages with a ``LANDED_IN`` column, reading all new files in each micro-batch."""
        return self._spread(
            self._landed("live_messages", schemas.DELIVERY),
            "live_messages",
            "arrival_no",
        )

    def landed_readings(self) -> DataFrame:
        """Stream archive rows with a ``LANDED_IN`` column, reading all new files in each micro-batch."""
        return self._landed("facility_readings", schemas.READING)

    def series_response_stream(self, files_per_batch: int | None = None) -> DataFrame:
        name = "series_payloads"
        if self._is_parquet(name):
            return self._spread(
                self._parquet_stream(name, schemas.RESPONSE_FILE, files_per_batch),
                name,
                "file_name",
            )
        return _select_file_name_and_body(
            create_file_stream_reader(self.spark, files_per_batch).text(
                self._path(name), wholetext=True
            )
        )

    def has(self, name: str) -> bool:
        return self._is_parquet(name) or self.folder.has(f"{name}.csv")

    def _path(self, name: str) -> str:
        return escape_glob(self.folder / name)

    def _is_parquet(self, name: str) -> bool:
        return self.folder.has(f"{name}.parquet")

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(f"{name}.parquet"))

    def _parquet_stream(
        self, name: str, schema: StructType, files_per_batch: int | None
    ) -> DataFrame:
        if not self._is_parquet(name):
            raise FileNotFoundError(self.folder / f"{name}.parquet")
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(schema)
            .parquet(f"{self._path(name)}.{{parquet}}")
        )

    def _landed(self, name: str, schema: StructType) -> DataFrame:
        stream = self._parquet_stream(name, schema, None).withColumn(
            LANDED_IN, xxhash64("_metadata.file_path")
        )
        return conform_to_schema(
            stream, StructType(list(schema)).add(LANDED_IN, schemas.LONG)
        )

    def _listing(self, name: str) -> DataFrame:
        paths = self.spark.read.format("binaryFile").load(self._path(name)).inputFiles()
        return create_literal_df(
            self.spark,
            [(path.rpartition("/")[2],) for path in paths],
            "file_name string",
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        if self._is_parquet(name):
            return conform_to_schema(self._parquet(name, schema), schema)
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.folder.path} has neither {name}.parquet nor {name}.csv"
            )
        df = csv_files.read_by_header(self.spark, self._path(f"{name}.csv"), schema)
        if "line_no" in schema.names and "line_no" not in df.columns:
            df = _with_line_numbers(df)
        return conform_to_schema(df, schema)

    def _optional_table(self, name: str, schema: StructType) -> DataFrame:
        return (
            self._table(name, schema)
            if self.has(name)
            else create_literal_df(self.spark, [], schema)
        )

    def _responses(self, name: str) -> DataFrame:
        if self._is_parquet(name):
            return self._spread(
                self._parquet(name, schemas.RESPONSE_FILE), name, "file_name"
            )
        # Spark pushes file name filters down to the file listing, so excluded files are never opened.
        non_empty_files = _select_file_name_and_body(
            self.spark.read.text(self._path(name), wholetext=True)
        )
        return non_empty_files.unionByName(
            self.empty_response_names(name).withColumn("body", lit(""))
        )

    def _spread(self, df: DataFrame, name: str, partition_key: str) -> DataFrame:
        """Repartition a small Parquet input to parse its JSON on all cores. Larger inputs have enough splits."""
        if (
            not self._is_parquet(name)
            or self.folder.size(f"{name}.parquet") > _SMALL_TABLE_BYTES
        ):
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism, partition_key)
