"""Streaming job that ingests uploaded CSV match logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.concurrency import run_concurrently
from formbook.functions.results import losses, total, wins
from formbook.operators.cleaning import normalize
from formbook.sources.schemas import CLEANED_FIELDS, TABLE_SCHEMAS
from formbook.sources.stored_table import StoredTable
from formbook.sources.uploads import validate_headers, load_uploads
from formbook.sources.workspace import checkpoint_table
from formbook.streaming.job import StreamJob, store_batches

_DOCUMENT_KEY = ["team_id", "file_name"]
_DOCUMENT_KEY_SCHEMA = "team_id bigint, file_name string"


class UploadIntake(StreamJob):
    """Maintains the records of each document's latest valid upload, keyed by team and file name.

    Uploads are ordered by ``uploaded_at``, so a late-arriving upload never overwrites a newer one.

    Attributes:
        records: The normalized records of each document's current version.
        rejected: The uploads that failed header validation.
    """

    reads = {"match_files": ["*"]}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = StoredTable(
            spark,
            f"{folder}/records",
            f"{_DOCUMENT_KEY_SCHEMA}, file_id bigint, record_no bigint, {CLEANED_FIELDS}",
            _DOCUMENT_KEY,
        )
        self.rejected = StoredTable(
            spark,
            f"{folder}/rejected",
            f"{TABLE_SCHEMAS['match_files']}, missing string, repeated string",
        )
        self._documents = self.table_by_team(
            "documents",
            f"""{_DOCUMENT_KEY_SCHEMA}, newest struct<uploaded_at timestamp_ntz, file_id bigint>,
            versions bigint, rejected bigint""",
            _DOCUMENT_KEY,
        )

    def writer(self, uploads_df: DataFrame) -> DataStreamWriter:
        return store_batches(validate_headers(uploads_df), self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("accepted")
        incoming_df = batch_df.select(
            *_DOCUMENT_KEY,
            F.when(is_accepted, F.struct("uploaded_at", "file_id")).alias("newest"),
            is_accepted.cast("long").alias("versions"),
            (~is_accepted).cast("long").alias("rejected"),
        )
        existing_df = self._documents.read_for(batch_df, batch_id).join(
            incoming_df, _DOCUMENT_KEY, "left_semi"
        )
        documents_df = checkpoint_table(
            incoming_df.unionByName(existing_df)
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.max("newest").alias("newest"), total("versions"), total("rejected"))
        )
        latest_uploads_df = batch_df.join(
            documents_df.select("newest.file_id"), "file_id", "left_semi"
        )
        records_df = normalize(
            load_uploads(latest_uploads_df, keep=_DOCUMENT_KEY).matches
        )
        run_concurrently(
            self.spark,
            lambda: self.records.replace(
                records_df, batch_id, cleared=latest_uploads_df
            ),
            lambda: self.rejected.append(batch_df.filter(~is_accepted), batch_id),
        )
        self._documents.replace(documents_df, batch_id)

    def table(self) -> DataFrame:
        """Return each document's current upload, upload counts and record totals."""
        documents_df = (
            self._documents.read()
            .filter(F.isnotnull("newest"))
            .select(*_DOCUMENT_KEY, "newest.file_id", "versions", "rejected")
        )
        # The documents table is written last, so its version marks which records are committed.
        records_df = self.records.read(self._documents.next_version())
        return (
            documents_df.unionByName(records_df, allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEY, "file_id")
            .agg(
                total("versions"),
                total("rejected"),
                F.count("record_no").alias("records"),
                wins(),
                losses(),
                total("goals_for"),
                total("goals_against"),
            )
        )
