"""Base classes for incremental views."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from hopweave.operators.skew import lookup_join
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import snapshot
from hopweave.sources.formats import LineFormat, is_malformed
from hopweave.sources.restoring import original_file_name
from hopweave.sources.store import Table, TableStore, Transaction


class IncrementalView(ABC):
    """A materialised view stored as a group of tables under ``root`` and updated incrementally.

    Each update is one transaction. If it fails, readers still see the previous version, and the
    update can safely be retried.
    """

    TABLES: ClassVar[dict[str, Table]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.store = TableStore(spark, root, self._tables())

    @abstractmethod
    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        """Update the tables with ``rows``, which have not been processed before."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest committed version."""

    def load(self, txn: Transaction, rows: DataFrame) -> None:
        """Run the initial load into the empty tables. Defaults to a regular incremental update."""
        self.absorb(txn, rows)

    def start(self, rows: DataFrame) -> None:
        """Write the first version from ``rows``, unless it already exists."""
        with self.store.transaction() as txn:
            if txn.number == 1:
                self.load(txn, rows)

    def add(self, rows: DataFrame) -> None:
        """Commit a version that includes ``rows``."""
        with self.store.transaction() as txn:
            self.absorb(txn, rows)

    def table(self, name: str) -> DataFrame:
        """Read the named table as of the latest committed version."""
        return self.store.latest().read(name)

    def _tables(self) -> dict[str, Table]:
        return self.TABLES


class FileSourceView(IncrementalView):
    """A view that also ingests text files, each at most once, and quarantines malformed lines."""

    FORMAT: ClassVar[LineFormat]
    LINE_COLUMNS: ClassVar[tuple[str, ...]] = ()
    """Columns of the input lines that :meth:`absorb` needs in addition to the parsed fields."""
    FILE_KEY: ClassVar[tuple[str, ...]] = ("file_name",)
    """Columns of the input lines that uniquely identify their source file."""

    def deliver(self, lines: DataFrame) -> None:
        """Ingest whole files as returned by ``read_lines``, skipping file names already seen."""
        with self.store.transaction() as txn:
            self.absorb_lines(txn, lines)

    def absorb_lines(self, txn: Transaction, lines: DataFrame) -> None:
        """Parse new files once, record their names, quarantine bad lines and apply valid rows."""
        lines = lines.withColumn("file", concat_ws(":", *self.FILE_KEY))
        if n_processed := txn.max_rows("files"):
            processed_files = txn.read("files").toDF("file")
            lines = lookup_join(
                lines, processed_files, "file", "left_anti", n_processed
            )
        columns = [*self.FORMAT.columns, *self.LINE_COLUMNS]
        source_fields = {
            "file_name": original_file_name(col("file_name")),
            "line": col("line"),
        }
        quarantine_columns = [
            when(is_malformed(), value).alias(name)
            for name, value in source_fields.items()
        ]
        with snapshot(
            self.FORMAT.parse(lines).select(
                *columns, "file", *quarantine_columns, "reason"
            )
        ) as parsed:
            if parsed.rows:
                new_files = parsed.df.selectExpr("file AS file_name").distinct()
                run_concurrently(
                    self.spark,
                    lambda: txn.append("files", new_files),
                    lambda: txn.append("quarantine", parsed.df.filter(is_malformed())),
                    lambda: self.absorb(
                        txn, parsed.df.filter("reason IS NULL").select(*columns)
                    ),
                )

    def _tables(self) -> dict[str, Table]:
        return {
            **self.TABLES,
            "files": Table("file_name STRING"),
            "quarantine": Table("file_name STRING, line STRING, reason STRING"),
        }
