"""Storage inventory for a target folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import job
from wattloom.session import create_literal_df
from wattloom.sources.store import Store


@job
def stored_folders(spark: SparkSession, source: str) -> DataFrame:
    """List the data folders of every table in a target folder, flagging those in the current version.

    External tools can read a table from its current folders. Jobs never delete data from earlier runs,
    so unreferenced folders should be removed by a retention policy while no job is writing.
    """
    store, folders = Store(spark, source), []
    for name in store.names():
        table = store[name]
        folders += [
            (name, table.folder / folder, True) for folder in table.current().folders
        ]
        folders += [
            (name, table.folder / folder, False) for folder in table.unused_folders()
        ]
    return create_literal_df(
        spark, folders, "table_name string, path string, is_current boolean"
    )
