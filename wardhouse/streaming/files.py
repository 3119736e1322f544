"""Continuous ingestion of admission files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardhouse.model import ADMISSION_FILE_LINES, ADMISSIONS
from wardhouse.sources.csv_files import write_ingestion_drafts
from wardhouse.sources.store import Draft, TableStore
from wardhouse.streaming.runner import StreamJob


class FileIngest(StreamJob):
    """Stages valid lines, quarantines invalid ones and updates the file ledger.

    All lines of a file must arrive in the same batch.
    """

    name = "file_ingest"
    inputs = (ADMISSION_FILE_LINES,)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def write_batch(self, store: TableStore, batch_df: DataFrame) -> list[Draft]:
        return write_ingestion_drafts(store, batch_df, ADMISSIONS)
