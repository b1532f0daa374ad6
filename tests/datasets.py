"""Complete test datasets for the built-in queries. All rows generated here are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable
from concurrent.futures import Executor
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hopweave.queries import sql
from hopweave.sources.tables import SCHEMAS
from tests.helpers import MAX_ID, MIN_ID

Query = Callable[[SparkSession, str], DataFrame]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}

# Synthetic malformed and edge-case lines, mixed into every text input.
EDGE_CASE_LINES = [
    *("", "   ", "\t", ",", ",,", "7", "7,", "7,,", ",7", "7, ", "7,,8", "a,b,c"),
    *(
        "# note, of sorts",
        " 7 , 8 , 1.5 ",
        "+7,008,1e2",
        "-0,+0,.5",
        "7,8,9.",
        "7,8,9,",
    ),
    *(
        "7,8,2,extra",
        "7;8;9",
        "7\t,8,9",
        "7.0,8,9",
        '"7",8,9',
        "7,8x,9",
        "7,8,1.5f",
        "7,NaN,1",
    ),
    *("7,8,Infinity", "7,8,1e999", "7,1e999", "2147483648,1,1", "1,-2147483649,x"),
    *(f"{MAX_ID + 1},1,1", f"1,{MIN_ID - 1},1", "7,8\N{LINE SEPARATOR}", "7,8,9\x85"),
    *(
        "\N{ARABIC-INDIC DIGIT SEVEN},8,9",
        "7,\N{NO-BREAK SPACE}8,9",
        "7,0x10,1",
        "7,1_0,1",
    ),
    "7,- 8,9",
]
FILE_NAMES = ["b.txt", "a.txt", "_hidden", "deep/er näme%20=*.txt", "A.txt"]
NAMES = [
    *(
        "Ann",
        "ann",
        " Ann ",
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        '"Bo"',
        "\N{GRINNING FACE}",
    ),
    *("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "A\tB", " "),
]


class Dataset:
    """A dataset directory, exposing Spark query results and DuckDB views of its tables."""

    def __init__(
        self,
        name: str,
        data_dir: str,
        spark: SparkSession,
        queries: Iterable[Query],
        pool: Executor,
    ) -> None:
        self.name = name
        self._results = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in dict.fromkeys(queries)
        }
        self._duckdb = duckdb.connect()
        for table in SCHEMAS:
            self._duckdb.sql(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def result(self, query: Query) -> pa.Table:
        return self._results[query].result()

    def rows(self, query: Query) -> list[tuple]:
        return as_rows(self.result(query))

    def sql(self, statement: str) -> pa.Table:
        return self._duckdb.sql(statement).to_arrow_table()

    def select(self, ctes: str, statement: str) -> list[tuple]:
        return as_rows(self.sql(f"WITH RECURSIVE {ctes} {statement}"))

    @cached_property
    def edges(self) -> list[tuple[int, int]]:
        """The valid rows of ``graph_edges``."""
        return self.select(sql.EDGES, "SELECT src, dst FROM edges")

    @cached_property
    def arcs(self) -> list[tuple[int, int]]:
        """The edges of ``adjacency_lists``."""
        return self.select(sql.SEEDED_GRAPH, "FROM arcs")

    @cached_property
    def listed_or_mentioned(self) -> set[int]:
        ids = self.select(
            sql.SEEDED_GRAPH, "SELECT id FROM listed UNION SELECT dst FROM arcs"
        )
        return {vertex for (vertex,) in ids}

    @cached_property
    def seeds(self) -> list[int]:
        return [seed for (seed,) in self.select(sql.SEEDED_GRAPH, "FROM seeds")]

    def cells(self, side: str) -> dict[tuple[int, int], float]:
        return {(i, j): v for i, j, v in self.select(sql.FACTORS, f"FROM {side}")}


def as_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, with timestamps as epoch microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split(" ") for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with nulls, duplicates, extreme ids and a hot key in a third of rows."""
    rng = random.Random(7)
    ids = [0, -1, MIN_ID, MAX_ID, *range(5, 200, 5)]
    indices = [0, -3, MAX_ID, *range(1, 34)]

    def pick_skewed(values: list) -> object:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def add_nulls_and_duplicates(
        rows: list[tuple], n_nullable_cols: int
    ) -> list[tuple]:
        rows_with_nulls = [
            tuple(
                None if n < n_nullable_cols and rng.random() < 0.03 else v
                for n, v in enumerate(row)
            )
            for row in rows
        ]
        return rows_with_nulls + rng.sample(rows_with_nulls, len(rows_with_nulls) // 10)

    def random_timestamps() -> tuple[datetime, datetime]:
        event_time = datetime(2024, 3, 21, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randrange(64)
        )
        return event_time, event_time + timedelta(
            minutes=rng.choice([0, 0, 0, 120, -120, 121, -121, 4000])
        )

    def random_value() -> float:
        return rng.choice(
            [math.nan, math.inf, -math.inf, -0.0, *(n / 4 for n in range(-16, 40))]
        )

    def build_line_rows(lines_by_tag: dict[str | None, list[str]]) -> list[tuple]:
        lines = [
            (line, tag)
            for tag, base_lines in lines_by_tag.items()
            for line in base_lines + EDGE_CASE_LINES
        ]
        rng.shuffle(lines)
        numbered_rows = [
            (3 * n - 9, rng.choice(FILE_NAMES), *line) for n, line in enumerate(lines)
        ]
        return rng.sample(numbered_rows, len(numbered_rows))

    def random_neighbours() -> list[int]:
        return [pick_skewed(ids) for _ in range(rng.randrange(4))]

    def random_matrix_lines() -> list[str]:
        return [
            f"{pick_skewed(indices)},{pick_skewed(indices)},{random_value()}"
            for _ in range(50)
        ]

    chain = [(vertex, [vertex + 1]) for vertex in range(1000, 1011)]
    near_duplicates = [
        (2000 + n, [5, 10, 15, 20, 25, 30, 35][: 6 + n % 2]) for n in range(5)
    ]
    adjacency_lists = (
        [(vertex, random_neighbours()) for vertex in [0, None, *ids, 5, 10]]
        + chain
        + near_duplicates
    )
    adjacency_lists += [
        (0, [1000, None, *ids[:25], *ids[:25]]),
        (3000, None),
        (3001, []),
        (3001, [None]),
    ]
    edges = [(pick_skewed(ids), pick_skewed(ids)) for _ in range(220)]
    edges += [
        (300, 300),
        (301, 302),
        (302, 303),
        (303, 301),
        (303, 304),
        (5, 305),
        (306, 5),
    ]
    readings = [
        (pick_skewed(ids), random_value(), *random_timestamps()) for _ in range(300)
    ]
    readings += [
        (0, 1e6, *random_timestamps()),
        *((1, 0.1, *random_timestamps()) for _ in range(15)),
        (2, 5.0, *random_timestamps()),
    ]
    return {
        "graph_edges": add_nulls_and_duplicates(
            [(*edge, *random_timestamps()) for edge in edges], n_nullable_cols=3
        ),
        "adjacency_lists": [
            (7 * n - 20, *row) for n, row in enumerate(adjacency_lists)
        ][::-1],
        "matrix_m": add_nulls_and_duplicates(
            [
                (pick_skewed(indices), pick_skewed(indices), random_value())
                for _ in range(110)
            ],
            3,
        ),
        "matrix_n": add_nulls_and_duplicates(
            [
                (pick_skewed(indices), pick_skewed(indices), random_value())
                for _ in range(60)
            ],
            3,
        ),
        "measurements": add_nulls_and_duplicates(readings, n_nullable_cols=3),
        "employees": add_nulls_and_duplicates(
            [(rng.choice(NAMES), pick_skewed(ids), "1 A St, B") for _ in range(150)], 3
        ),
        "departments": add_nulls_and_duplicates(
            [(rng.choice(NAMES), dno) for dno in [0, 0, 1, None, *ids[:36]]], 2
        ),
        "edge_lines": build_line_rows(
            {None: [f"{pick_skewed(ids)},{pick_skewed(ids)}" for _ in range(150)]}
        ),
        "adjacency_lines": build_line_rows(
            {
                None: [
                    ",".join(map(str, [v, *random_neighbours(), *neighbours]))
                    for v, neighbours in chain + near_duplicates
                ]
            }
            | {"": [",".join(map(str, [v, *random_neighbours(), 1005])) for v in ids]}
        ),
        "matrix_lines": build_line_rows(
            {side: random_matrix_lines() for side in ("M", "N", "m")}
        ),
        "measurement_lines": build_line_rows(
            {None: [f"{pick_skewed(ids)},{random_value()}" for _ in range(150)]}
        ),
        "staff_lines": build_line_rows(
            {
                "employee": [
                    f"{rng.choice(NAMES)},{pick_skewed(ids)},1 A St, B"
                    for _ in range(90)
                ],
                "department": [
                    f"{rng.choice(NAMES)},{pick_skewed(ids)}" for _ in range(25)
                ],
                "visitor": ["Cy,0,2 B St"],
            }
        ),
    }
