"""Line formats that parse text into typed fields or report a rejection reason.

A format's ``parse`` takes a DataFrame with a ``line`` column and adds the typed fields and a
``reason``, which is null for a well-formed line. Spark's CSV reader is not used because it cannot
ignore extra fields while rejecting empty ones, and does not validate pruned columns.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    btrim,
    col,
    format_string,
    get,
    isnotnull,
    lit,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from hopweave.functions.columns import is_finite

# Rejection reasons. Blank lines are skipped; the other two indicate malformed lines.
BLANK = "blank"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"

# Accepted number formats. Possessive quantifiers keep matching linear on long lines.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DOUBLE_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = r"NaN|-?Infinity"

_RESERVED_NAMES = frozenset({"file_name", "line", "pos", "reason"})


class LineFormat(Protocol):
    """The line format interface used by readers and jobs."""

    @property
    def columns(self) -> list[str]:
        """The columns that make up a record."""

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and ``reason`` to every line."""


def is_malformed() -> Column:
    """Return a predicate for parsed lines that are neither well-formed nor blank."""
    return col("reason").isin(MISSING_FIELD, BAD_NUMBER)


def malformed_line_message() -> Column:
    """Build the error message for a malformed line."""
    return format_string("'%s' in %s (%s)", "line", "file_name", "reason")


@dataclass(frozen=True)
class RecordFormat:
    """A fixed number of positional fields, without quoting. Extra fields are ignored.

    Fields may be strings, integers or doubles. Numbers may be padded with spaces; strings are
    not trimmed and must not be empty.
    """

    schema: str | StructType
    sep: str = ","
    finite: bool = True
    """Whether NaN and the infinities are malformed, as in an input, or allowed, as in a result."""

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or self.sep in "0123456789+-.eE":
            raise ValueError(
                f"need one separator character that no number holds: {self.sep!r}"
            )

    @property
    def columns(self) -> list[str]:
        """The field names, in line order."""
        return self._struct().fieldNames()

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add one column per field, and ``reason``."""
        fields = self._struct().fields
        sep = rf"\x{{{ord(self.sep):x}}}"
        text_pattern = f"[^{sep}]++"
        pattern = sep.join(
            self._field_pattern(field.dataType, text_pattern) for field in fields
        )
        values = {
            field.name: when(
                col("_shaped"), self._field_text(n).try_cast(field.dataType)
            )
            for n, field in enumerate(fields, start=1)
        }
        checks = [isnotnull(field.name) for field in fields]
        if self.finite:
            checks += [
                is_finite(field.name)
                for field in fields
                if field.dataType == DoubleType()
            ]
        reason = _rejection_reason(
            well_formed=reduce(operator.and_, checks, col("_shaped")),
            has_all_fields=_matches(sep.join([text_pattern] * len(fields))),
        )
        flagged_df = lines.withColumn("_shaped", _matches(rf"{pattern}(?:{sep}|\z)"))
        return (
            flagged_df.withColumns(values).withColumn("reason", reason).drop("_shaped")
        )

    def _struct(self) -> StructType:
        struct = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        if reserved := _RESERVED_NAMES.intersection(
            name.lower() for name in struct.fieldNames()
        ):
            raise ValueError(
                f"these field names describe the line itself: {sorted(reserved)}"
            )
        return struct

    def _field_text(self, position: int) -> Column:
        return substring_index(
            substring_index("line", self.sep, position), self.sep, -1
        )

    def _field_pattern(self, data_type: DataType, text_pattern: str) -> str:
        padding = "" if self.sep == " " else " *+"
        if isinstance(data_type, StringType):
            return text_pattern
        if isinstance(data_type, IntegralType):
            return padding + INTEGER_PATTERN + padding
        if isinstance(data_type, DoubleType):
            pattern = (
                DOUBLE_PATTERN
                if self.finite
                else f"{DOUBLE_PATTERN}|{NON_FINITE_PATTERN}"
            )
            return f"{padding}(?:{pattern}){padding}"
        raise ValueError(
            f"a text field cannot have the type {data_type.simpleString()}"
        )


class AdjacencyFormat:
    """A vertex id followed by any number of neighbour ids. One trailing comma is allowed."""

    @property
    def columns(self) -> list[str]:
        """The input position (used for seed selection), vertex id and adjacency list."""
        return ["pos", "id", "adjacent"]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``id``, ``adjacent`` and ``reason``."""
        id_pattern = f" *+{INTEGER_PATTERN} *+"
        is_match = _matches(rf"{id_pattern}(?:,{id_pattern})*+,?\z")
        ids = split(btrim("line", lit(",")), ",").try_cast("array<bigint>")
        reason = _rejection_reason(
            well_formed=array_size(array_compact("_ids")) == array_size("_ids"),
            has_all_fields=_matches(r"[^,]++(?:,[^,]++)*+,?\z"),
        )
        fields = {
            "id": get("_ids", 0),
            "adjacent": F.slice("_ids", 2, array_size("_ids")),
            "reason": reason,
        }
        return (
            lines.withColumn("_ids", when(is_match, ids))
            .withColumns(fields)
            .drop("_ids")
        )


def _matches(pattern: str) -> Column:
    return col("line").rlike(rf"\A{pattern}")


def _rejection_reason(well_formed: Column, has_all_fields: Column) -> Column:
    """Build the ``reason`` column. Well-formed lines short-circuit to skip the other checks."""
    return (
        when(well_formed, lit(None))
        .when(_matches(r" *+\z"), BLANK)
        .when(has_all_fields, BAD_NUMBER)
        .otherwise(MISSING_FIELD)
    )


# The input formats of the five programs.
MEASUREMENT = RecordFormat("key_id INT, val DOUBLE")
EMPLOYEE = RecordFormat("ename STRING, dno INT, address STRING")
DEPARTMENT = RecordFormat("dname STRING, dno INT")
EDGE = RecordFormat("src BIGINT, dst BIGINT")
MATRIX_ENTRY = RecordFormat("i BIGINT, j BIGINT, v DOUBLE")
ADJACENCY = AdjacencyFormat()
