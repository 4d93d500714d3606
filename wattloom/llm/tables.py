"""Helpers for corpus tables, the train/holdout split, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    expr,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.ordering import with_running_sums
from wattloom.session import get_shared_folder
from wattloom.sources.files import Folder, escape_glob

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 128 * 2**20

_working_folder: ContextVar[Folder | None] = ContextVar("working_folder", default=None)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it consists of a few small files."""
    docs = read_table(spark, source, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    if not 0 < len(files) < parallelism:
        return docs
    [(total_bytes,)] = (
        spark.read.format("binaryFile").load(files).agg(F.sum("length")).collect()
    )
    return docs.repartition(parallelism) if total_bytes <= _ROW_GROUP_BYTES else docs


def stored(df: DataFrame, **options: str | int) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared folder and read it back.

    The table survives executor loss, so Spark is told to clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    folder = _working_folder.get() or Folder(spark, get_shared_folder(spark))
    path = folder / folder.new_name("wattloom")
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        (
            spark.conf.unset(_SHUFFLE_CLEANUP)
            if previous_value is None
            else spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
        )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result, then delete the intermediate tables it wrote with ``stored``."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        folder = Folder(docs.sparkSession, get_shared_folder(docs.sparkSession))
        token = _working_folder.set(folder)
        try:
            result = operator(docs, *args, **kwargs)
        finally:
            _working_folder.reset(token)
        result = stored(result)
        folder.remove_own(but=set())
        return result

    return wrapper


def with_stored_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number in Parquet file order, since Spark does not guarantee the read order.

    DataFrames without file metadata fall back to monotonically increasing ids in their current order.
    """
    file_col = temp_column_name()
    index_col = temp_column_name()
    offset_col = temp_column_name()
    try:
        indexed = df.withColumns(
            {
                file_col: col("_metadata.file_path"),
                index_col: col("_metadata.row_index"),
            }
        )
    except AnalysisException:
        return df.withColumn(output_col, monotonically_increasing_id())
    row_counts = indexed.groupBy(file_col).agg((F.max(index_col) + 1).alias("size"))
    # Sort by path length first, because part numbers are only zero-padded to five digits.
    running_counts = with_running_sums(
        row_counts, [length(file_col), file_col], end="size"
    )
    offsets = broadcast_if_small(
        running_counts.select(file_col, expr("end - size").alias(offset_col))
    )
    return (
        indexed.join(offsets, file_col)
        .withColumn(output_col, col(offset_col) + col(index_col))
        .drop(file_col, index_col, offset_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_by_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on ``doc_id``. Small id sets are broadcast to avoid shuffling the texts."""
    ids = broadcast_if_small(ids.select(col("doc_id").alias("id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), how)


def held_out() -> Column:
    """Return whether a document is in the third of the corpus held out from all training. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null labels and ids are ignored. For duplicate ids, the labels are averaged and the minimum text is kept.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull() & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
