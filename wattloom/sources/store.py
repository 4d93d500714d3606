"""Output tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway
leaves nothing to read. Here rows are always written to a new folder, and a small JSON manifest then
lists the folders that make up the table. The manifest also stores the job's progress (a batch ID, a
high-water mark), so data and progress are committed together. A table supports one writer at a time.

A table may be partitioned by *period*, usually the UTC date, so that a job reads and rewrites only some partitions.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    lit,
    pmod,
    sort_array,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattloom.functions.columns import ColumnLike, map_lookup
from wattloom.operators.lookup import prepare_filter_keys
from wattloom.operators.reshape import union_all
from wattloom.operators.task_size import get_partition_count
from wattloom.session import pin, new_scratch_path
from wattloom.sources import csv_files
from wattloom.sources.files import RETAINED_VERSIONS, Folder, Journal, escape_glob

# Compact a period's folders into the next generation once this many share a generation. Limits write amplification.
MAX_FOLDERS_PER_PERIOD = 32
_PERIOD = "period"
_ROWS = "rows"
_COMPACTED_SUFFIX = "-packed"


class MissingTableError(LookupError):
    """A table has not been built in this folder, or its build was not finished."""


class StaleTableError(MissingTableError):
    """Tables that reference each other come from different loads."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table."""

    schema: dict
    folders: list[str]
    csv: bool = False
    progress: dict = field(default_factory=dict)


def _parse_period(folder: str) -> str:
    return folder.partition(f"/{_PERIOD}=")[2]


def _parse_compaction_tier(folder: str) -> tuple[str, int]:
    """Return a folder's period and compaction generation."""
    return _parse_period(folder), folder.split("/")[0].count(_COMPACTED_SUFFIX)


def _get_referenced_write_folders(*versions: TableVersion | None) -> set[str]:
    """Return the top-level folders, one per write, that the versions reference."""
    return {
        name.split("/")[0]
        for version in versions
        if version
        for name in version.folders
    }


class Table:
    """A Parquet or CSV table in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._journal = Journal(spark, self.folder / "_versions")
        self._recent: deque[TableVersion] = deque(maxlen=RETAINED_VERSIONS)

    def current(self) -> TableVersion | None:
        record = self._journal.latest()
        return TableVersion(**record) if record else None

    def exists(self) -> bool:
        return not self._journal.is_empty()

    def progress(self) -> dict:
        """Return the progress metadata committed with the current version."""
        version = self.current()
        return version.progress if version else {}

    def records_pattern(self) -> str:
        """Return a glob matching the manifests, one per version, so that a stream can watch for commits."""
        return f"{escape_glob(self._journal.folder.path)}/[0-9]*.json"

    def periods(self) -> list[str]:
        """Return the non-empty periods, sorted by name."""
        return sorted(set(map(_parse_period, self.current().folders)))

    def unused_folders(self) -> list[str]:
        """Return folders outside the current version: earlier versions and in-progress or abandoned writes."""
        referenced_folders = _get_referenced_write_folders(self.current())
        return [
            name
            for name in self.folder.names(f"{_ROWS}-*")
            if name not in referenced_folders
        ]

    def read(
        self,
        periods: Iterable[str | int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruning a partitioned table to the given periods."""
        version = version or self.current()
        if version is None:
            raise MissingTableError(f"no table has been built at {self.folder.path}")
        selected_periods = None if periods is None else set(map(str, periods))
        paths = [
            escape_glob(self.folder / name)
            for name in version.folders
            if selected_periods is None or _parse_period(name) in selected_periods
        ]
        schema = StructType.fromJson(version.schema)
        if version.csv:
            return csv_files.read_export(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_with(
        self, df: DataFrame, periods: Iterable[str | int] | None = None
    ) -> DataFrame:
        """Union ``df`` with the stored rows, if the table exists."""
        version = self.current()
        return (
            df.unionByName(self.read(periods, version), allowMissingColumns=True)
            if version
            else df
        )

    def draft(
        self,
        df: DataFrame,
        period: Column | None = None,
        csv: bool = False,
        generation: int = 0,
    ) -> TableVersion:
        """Stage rows, partitioned by ``period`` if given, without making them visible to readers."""
        name = self.folder.new_name(_ROWS + _COMPACTED_SUFFIX * generation)
        # Write a small report of literal rows to a single file to preserve row order.
        df = df.coalesce(1) if df.isLocal() else df
        writer = (
            df.write
            if period is None
            else df.withColumn(_PERIOD, period).write.partitionBy(_PERIOD)
        )
        if csv:
            csv_files.write_export(writer, self.folder / name)
        else:
            writer.parquet(self.folder / name)
        folders = [name]
        if period is not None:
            folders = [
                f"{name}/{partition}"
                for partition in self.folder.names(f"{name}/{_PERIOD}=*")
            ]
        return TableVersion(df.schema.jsonValue(), folders, csv)

    def publish(self, version: TableVersion, **progress) -> DataFrame:
        """Commit ``version`` as the current version and return its rows."""
        version = replace(version, progress={**version.progress, **progress})
        self._journal.add(vars(version))
        self._recent.append(version)
        self.folder.remove_own(but=_get_referenced_write_folders(*self._recent))
        return self.read(version=version)

    def replace(self, df: DataFrame, csv: bool = False, **progress) -> DataFrame:
        """Overwrite the table and return the rows as stored."""
        return self.publish(self.draft(df, csv=csv), **progress)

    def append(
        self, df: DataFrame, period: Column | None = None, **progress
    ) -> DataFrame:
        """Append rows and return the whole table."""
        self._swap([], self.draft(df, period), progress)
        return self._pack(period)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        period: Column,
        **progress,
    ) -> int:
        """Upsert rows with unique keys and return the match count. ``merge_fn`` reduces each matched pair to one row.

        Only folders containing a matched key are rewritten, and their unmatched rows are copied without a shuffle.
        """
        version = self.current()
        keys = list(keys)
        match_counts = {}
        if version:
            df = pin(df)
            [(periods,)] = df.agg(collect_period_names(period)).collect()
            keys_df = prepare_filter_keys(df, keys)
            # Unless the keys are broadcast, this is evaluated for every stored row, so it has to be cheap.
            folder = substring_index(
                substring_index("_metadata.file_path", "/", -3), "/", 2
            ).alias("folder")
            matched_df = (
                self.read(periods, version)
                .select(*keys, folder)
                .join(keys_df, keys, "left_semi")
            )
            match_counts = dict(matched_df.groupBy("folder").count().collect())
        if match_counts:
            existing_df = self.read(
                version=replace(version, folders=list(match_counts))
            )
            merged_df = merge_fn(
                existing_df.join(keys_df, keys, "left_semi").unionByName(df)
            )
            df = existing_df.join(keys_df, keys, "left_anti").unionByName(
                repartition_by_period(merged_df, period)
            )
        self._swap(
            match_counts,
            self.draft(
                df if match_counts else repartition_by_period(df, period), period
            ),
            progress,
        )
        self._pack(period)
        return sum(match_counts.values())

    def replace_periods(
        self,
        df: DataFrame,
        period: Column,
        expired: Iterable[str | int] = (),
        **progress,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, drop the ``expired`` ones, and return the whole table."""
        staged_version = self.draft(repartition_by_period(df, period), period)
        dropped_periods = {
            *map(_parse_period, staged_version.folders),
            *map(str, expired),
        }
        base_version = self.current() or staged_version
        return self._swap(
            [
                name
                for name in base_version.folders
                if _parse_period(name) in dropped_periods
            ],
            staged_version,
            progress,
        )

    def _swap(
        self,
        dropped_folders: Iterable[str],
        staged_version: TableVersion,
        progress: dict,
    ) -> DataFrame:
        base_version = self.current() or replace(staged_version, folders=[])
        retained_folders = sorted(
            {*base_version.folders} - {*dropped_folders}, key=_parse_period
        )
        return self.publish(
            replace(base_version, folders=retained_folders + staged_version.folders),
            **progress,
        )

    def _pack(self, period: Column | None) -> DataFrame:
        version = self._recent[-1]
        tier_counts = Counter(map(_parse_compaction_tier, version.folders))
        to_compact = [
            name
            for name in version.folders
            if tier_counts[_parse_compaction_tier(name)] >= MAX_FOLDERS_PER_PERIOD
        ]
        if period is None or not to_compact:
            return self.read(version=version)
        df = repartition_by_period(
            self.read(version=replace(version, folders=to_compact)), period
        )
        self._swap(
            to_compact,
            self.draft(
                df,
                period,
                generation=1
                + max(_parse_compaction_tier(name)[1] for name in to_compact),
            ),
            {},
        )
        return self._pack(period)


class Store:
    """A target folder with one table per name: ``store["facility"].read()``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark)).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self / name)
        return self._tables[name]

    def names(self) -> list[str]:
        """Return the names of the tables that exist in this store."""
        return [
            name
            for name in Folder(self.spark, self.path).names("*")
            if self[name].exists()
        ]

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame] | None:
        """Read the named tables, or return None if any is missing."""
        return (
            {name: self[name].read() for name in names}
            if all(self[name].exists() for name in names)
            else None
        )


def repartition_by_period(
    df: DataFrame,
    period: Column,
    sizes: Mapping[int, int] | None = None,
    colocate_by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Repartition by period to limit the number of output files. Spark splits oversized partitions.

    Spark sizes partitions by shuffle bytes, which underestimates rows that are widened afterwards. If
    ``sizes`` gives the row count per period, the periods are concatenated and split into equal ranges instead.
    Rows with the same period and ``colocate_by`` values then share a partition, so those groups must be small.
    """
    n_rows = sum(sizes.values()) if sizes else 0
    if n_rows and (n_partitions := get_partition_count(df.sparkSession, n_rows)):
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        position = map_lookup(period, offsets) + pmod(
            xxhash64(*(colocate_by or df.columns)), map_lookup(period, sizes)
        )
        return df.repartitionById(
            n_partitions, (position * n_partitions / n_rows).cast("int")
        )
    return df.withColumn(_PERIOD, period).hint("rebalance", _PERIOD).drop(_PERIOD)


def collect_period_names(period: Column) -> Column:
    """Aggregate the distinct periods for ``Table.read``. The result scales with the date range, not the row count.

    Periods are cast to strings because an outlier timestamp can fall outside Python's date range.
    """
    return sort_array(collect_set(period)).cast("array<string>")


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one Spark job."""
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())
