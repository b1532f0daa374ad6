"""Read, validate and stage a job's text inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from hopweave.errors import MalformedInputError
from hopweave.functions.columns import total
from hopweave.operators.relational import union_all
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import Snapshot
from hopweave.plans.stages import Stages
from hopweave.sources.formats import LineFormat, malformed_line_message, is_malformed
from hopweave.sources.readers import read_lines
from hopweave.sources.restoring import original_file_name

MALFORMED_SCHEMA = "file_name STRING, line STRING, reason STRING, n_lines BIGINT"

_RAW_LINE_COLUMNS = ("file_name", "line")


class StagedInputReader:
    """Reads each input once, into a stage of the same name that also holds its malformed lines."""

    def __init__(self, stages: Stages, paths: dict[str, str], strict: bool) -> None:
        self.stages = stages
        self._paths = paths
        self._strict = strict
        self._loaded: dict[str, Snapshot] = {}

    def records(
        self, drop_cols: Sequence[str] = (), **line_formats: LineFormat
    ) -> list[DataFrame]:
        """Return the valid records of each named input.

        Columns in ``drop_cols`` are validated but not stored.
        """
        tables = self._load(
            line_formats,
            lambda df: df.drop(*drop_cols).selectExpr("*", "1L AS n_lines"),
        )
        return [table.drop("n_lines") for table in tables]

    def totals(
        self, keys: Sequence[str], *agg_exprs: Column, **line_formats: LineFormat
    ) -> list[DataFrame]:
        """Group each input's valid records by key and compute ``n_lines`` and ``agg_exprs``.

        Malformed lines form separate groups in the same aggregation, so unaggregated records are
        never stored.
        """

        def aggregate(lines: DataFrame) -> DataFrame:
            grouped = lines.groupBy(*keys, *_RAW_LINE_COLUMNS, "reason")
            return grouped.agg(F.count("*").alias("n_lines"), *agg_exprs)

        return self._load(line_formats, aggregate)

    def count(self, metric: str, *names: str) -> int:
        """Count the named inputs' ``read``, ``used`` or ``malformed`` lines (default: all inputs)."""
        return sum(self._loaded[name].metrics[metric] for name in names or self._loaded)

    def malformed(self) -> DataFrame:
        """Return all malformed lines. A row may represent ``n_lines`` duplicates within a file."""
        lines = union_all(*(stage.df for stage in self._loaded.values()))
        malformed_df = lines.filter(is_malformed()).select(
            *_RAW_LINE_COLUMNS, "reason", "n_lines"
        )
        return malformed_df if self.count("malformed") else malformed_df.limit(0)

    def _load(
        self,
        line_formats: dict[str, LineFormat],
        transform: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        def load_input(name: str) -> Snapshot:
            return self.stages.table(
                name,
                lambda: transform(self._parse(name, line_formats[name])),
                check=self._refuse_malformed,
                read=total("n_lines"),
                used=total("n_lines", isnull("reason")),
                malformed=total("n_lines", is_malformed()),
                example=F.min(when(is_malformed(), malformed_line_message())),
            )

        stages = run_concurrently(
            self.stages.spark, *(partial(load_input, name) for name in line_formats)
        )
        self._loaded.update(zip(line_formats, stages))
        return [
            stage.df.filter(isnull("reason")).drop(*_RAW_LINE_COLUMNS, "reason")
            for stage in stages
        ]

    def _parse(self, name: str, line_format: LineFormat) -> DataFrame:
        parsed = line_format.parse(read_lines(self.stages.spark, self._paths[name]))
        parsed = parsed.withColumn("file_name", original_file_name(col("file_name")))
        error_cols = [
            when(is_malformed(), col(column)).alias(column)
            for column in _RAW_LINE_COLUMNS
        ]
        return parsed.select(*line_format.columns, *error_cols, "reason")

    def _refuse_malformed(self, metrics: dict[str, Any]) -> None:
        if self._strict and metrics["malformed"]:
            raise MalformedInputError(
                f"{metrics['malformed']} malformed, such as {metrics['example']}"
            )
