"""Run streaming queries with exactly-once micro-batch semantics.

Spark replays an incomplete batch with the same rows and batch ID. Each table commits its last
batch ID atomically with the data, so replayed batches can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from wattloom.session import create_literal_df
from wattloom.sources.files import Journal
from wattloom.sources.inputs import LANDED_IN
from wattloom.sources.store import Store, Table, repartition_by_period

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without ``every`` (e.g. "30 seconds"), the query processes all available data and stops."""

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run(writer: DataStreamWriter, store: Store, name: str, pace: Pace) -> None:
    """Run a streaming query until it terminates, resuming from the store's checkpoint for ``name``."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", store / f"_streams/{name}")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    pace: Pace,
    keeps: str | None = None,
) -> DataFrame:
    """Call ``handler`` on each micro-batch and return the output table named by ``keeps`` (default: ``name``).

    If no data has arrived yet, the handler is called with an empty batch so that its tables are still created.
    """
    run(
        stream.writeStream.outputMode("update").foreachBatch(handler), store, name, pace
    )
    table = store[keeps or name]
    if not table.exists():
        handler(create_literal_df(store.spark, [], stream.schema), -1)
    return table.read()


def _compute_range_boundaries(
    batch: DataFrame, key: Column, files_per_batch: int | None
) -> list[int]:
    """Return key boundaries that split the batch into ranges of about ``files_per_batch`` files' worth of rows."""
    if not files_per_batch:
        return []
    n_ranges = -(-batch.select(LANDED_IN).distinct().count() // files_per_batch)
    if n_ranges < 2:
        return []
    [(boundaries,)] = batch.agg(
        percentile_approx(key, [i / n_ranges for i in range(1, n_ranges)])
    ).collect()
    return sorted(set(boundaries or []))


def for_each_range(
    stream: DataFrame,
    key: Column,
    handler: BatchHandler,
    store: Store,
    name: str,
    pace: Pace,
    keeps: str | None = None,
) -> DataFrame:
    """Like ``for_each_batch``, but process ascending ranges of a numeric ``key``, regardless of file layout.

    The stream must deliver all available data in one batch. If ``pace`` requests smaller batches, the rows are
    staged by key range. The range plan is persisted before processing, so a restart resumes with the same ranges.
    """
    plan_log = Journal(store.spark, store / f"_streams/{name}_ranges")
    staging_table = store[f"_streams/{name}_staged"]

    def process_ranges(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop(LANDED_IN)
        plan = plan_log.latest() or {"end": batch_id}
        if plan.get("batch_id") != batch_id:
            if boundaries := _compute_range_boundaries(
                batch, key, pace.files_per_batch
            ):
                range_id = plan["end"] + size(
                    F.filter(lit(boundaries), lambda boundary: boundary < key)
                )
                staging_table.publish(
                    staging_table.draft(repartition_by_period(rows, range_id), range_id)
                )
            plan = {
                "batch_id": batch_id,
                "staged": bool(boundaries),
                "next": plan["end"],
                "end": plan["end"] + len(boundaries) + 1,
            }
            plan_log.add(plan)
        for range_id in range(plan["next"], plan["end"]):
            handler(
                staging_table.read([range_id]) if plan["staged"] else rows, range_id
            )
            plan_log.add({**plan, "next": range_id + 1})

    return for_each_batch(stream, process_ranges, store, name, pace, keeps)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch is a replay of the table's last committed batch."""
    last_batch_id = table.progress().get("batch_id")
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.folder.path} is ahead of its stream, whose checkpoint must have been lost"
        )
    return last_batch_id == batch_id


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Blocks lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
