"""A file-based topic that delivers ordered messages from a publisher to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.schemas import LONG, TEXT, nullable_struct
from wattloom.session import create_literal_df
from wattloom.sources.files import Folder, escape_glob
from wattloom.sources.inputs import create_file_stream_reader

# The publish sequence number, the source line number in the archive, and the JSON payload.
ENVELOPE = nullable_struct(seq=LONG, line_no=LONG, payload=TEXT)

_SEGMENTS = "segment-*"
_RECEIPT = "_receipt.json"


class Topic:
    """A segmented message log. Each segment is committed atomically with its receipt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._segments = f"{escape_glob(self.folder.path)}/{_SEGMENTS}"

    def receipt(self) -> dict:
        """Return the latest segment's number, its ``last_seq`` and any publisher metadata."""
        name = self.folder.last_name(_SEGMENTS)
        return (
            self.folder.read_json(f"{name}/{_RECEIPT}")
            if name
            else {"segment": 0, "last_seq": 0}
        )

    def send(self, envelopes_df: DataFrame, last_seq: int, **metadata) -> dict:
        """Append a segment and return its receipt."""
        receipt = {
            "segment": self.receipt()["segment"] + 1,
            "last_seq": last_seq,
            **metadata,
        }
        staging_dir = self.folder.new_name("_draft")
        envelopes_df.select(*ENVELOPE.names).write.parquet(self.folder / staging_dir)
        self.folder.write_json(f"{staging_dir}/{_RECEIPT}", receipt)
        self.folder.reveal(staging_dir, f"segment-{receipt['segment']:012d}")
        return receipt

    def read(self) -> DataFrame:
        """Read all envelopes published so far."""
        if not self.folder.last_name(_SEGMENTS):
            return create_literal_df(self.spark, [], ENVELOPE)
        return self.spark.read.schema(ENVELOPE).parquet(self._segments)

    def delivery_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the messages as subscriber deliveries, in publish order."""
        envelopes_df = (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(ENVELOPE)
            .parquet(self._segments)
        )
        return envelopes_df.selectExpr(
            "seq AS arrival_no", "current_timestamp() AS received_at", "payload"
        )
