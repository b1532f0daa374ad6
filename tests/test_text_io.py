"""Test line formats, readers and writers. The malformed lines are synthetic test data."""

import gzip
import random

import pytest
from pyspark.sql.functions import lit

from hopweave import (
    first_seeds,
    read_adjacency,
    read_edges,
    read_matrix,
    read_records,
    read_result,
    save_stage,
    write_text,
)
from hopweave.errors import OutputExistsError
from hopweave.operators.relational import create_small_table
from hopweave.sources import formats
from tests.helpers import (
    MAX_ID,
    MIN_ID,
    assert_rows,
    read_part_lines,
    matrix_table,
    write_file,
)


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


PARSE_CASES = [
    (
        formats.MEASUREMENT,
        {
            None: ["1,2", " +007 , -.5e+3 ", "1,2.,x", "1,2,", "-2147483648,1e-999"],
            formats.BLANK: ["", "   "],
            formats.MISSING_FIELD: ["1", "1,", ",2", "x,", "\t", "1;2"],
            formats.BAD_NUMBER: [
                *(
                    "1.0,2",
                    "2147483648,2",
                    "1, ",
                    "1,NaN",
                    "1,Infinity",
                    "1,1e999",
                    "1,1.5f",
                ),
                *("1\t,2", '"1",2', "1,2\N{LINE SEPARATOR}", "1,."),
            ],
        },
    ),
    (
        formats.EMPLOYEE,
        {
            None: [" ,1, ", "Ann,1,2 B St, Unit 3"],
            formats.MISSING_FIELD: ["Ann,1", ",1,x", "Ann,x,"],
            formats.BAD_NUMBER: ["name,dno,address"],
        },
    ),
    (
        formats.ADJACENCY,
        {
            None: ["5", "5,", " 5 , +6 ,", f"{MIN_ID},{MAX_ID}"],
            formats.BLANK: [" "],
            formats.MISSING_FIELD: [",", "5,,", "5,,6", ",5", "x,,5"],
            formats.BAD_NUMBER: [
                "5, ",
                "5,6,x",
                f"5,{MAX_ID + 1},6",
                f"{MIN_ID - 1}",
                "5 6",
            ],
        },
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("line_format", "verdicts"), PARSE_CASES)
def test_parse_reports_first_matching_rejection_reason(
    spark, line_format, verdicts, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = [(line, reason) for reason, lines in verdicts.items() for line in lines]
    lines = create_small_table(
        session, [(line,) for line, _ in expected], "line STRING"
    ).repartition(1)
    assert_rows(line_format.parse(lines).select("line", "reason"), expected)


def test_extra_fields_and_blank_lines_are_ignored(spark, tmp_path):
    path = write_file(tmp_path / "edges.txt", ["1,2,3", "", "1,2", "4,4"])
    assert_rows(read_edges(spark, path), [(1, 2), (1, 2), (4, 4)])


@pytest.mark.parametrize("line", ["1", "1,", "1,x"])
def test_malformed_line_fails_even_if_invalid_column_is_pruned(spark, tmp_path, line):
    path = write_file(tmp_path / "edges.txt", ["7,8", line])
    with pytest.raises(Exception, match=f"'{line}' in .*edges.txt"):
        read_edges(spark, path).select("src").count()
    assert_rows(read_edges(spark, path, strict=False), [(7, 8)])


@pytest.mark.parametrize("sep", ["|", "\t", " ", "\\", "^"])
def test_any_single_character_delimiter_is_supported(spark, tmp_path, sep):
    path = write_file(
        tmp_path / "records.txt", [sep.join(['"a,b"', "07", "2.5", "extra"])]
    )
    records = read_records(spark, path, "name STRING, n INT, x DOUBLE", sep)
    assert_rows(records, [('"a,b"', 7, 2.5)])


@pytest.mark.parametrize(
    ("schema", "sep"), [("a DATE", ","), ("line INT", ","), ("a INT", "::")]
)
def test_unsupported_schema_or_delimiter_is_rejected(spark, tmp_path, schema, sep):
    with pytest.raises(ValueError):
        read_records(spark, write_file(tmp_path / "a.txt", []), schema, sep)


def test_reads_folder_with_mixed_compression_line_endings_and_marker_files(
    spark, tmp_path
):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"0,1,2\r\n3,4,5.5"))
    write_file(tmp_path / "nested" / "b.txt", ["6,7,8"])
    write_file(tmp_path / "_SUCCESS", ["not data"])
    assert_rows(
        read_matrix(spark, str(tmp_path)), [(0, 1, 2.0), (3, 4, 5.5), (6, 7, 8.0)]
    )


def test_reads_empty_and_very_long_adjacency_lists(spark, tmp_path):
    hub_neighbours = list(range(300_000))
    path = write_file(
        tmp_path / "graph.txt", ["5", "7,8,", ",".join(map(str, [9, *hub_neighbours]))]
    )
    assert dict(read_adjacency(spark, path).drop("pos").collect()) == {
        5: [],
        7: [8],
        9: hub_neighbours,
    }


def test_line_order_is_preserved_across_file_splitting_and_packing(
    tiny_splits, tmp_path
):
    ids = random.Random(1).sample(range(1000), 400)
    for name, chunk in (("a", ids[:4]), ("b", ids[4:390]), ("c", ids[390:])):
        write_file(tmp_path / f"{name}.txt", [f"{vertex},1" for vertex in chunk])
    adjacency_df = read_adjacency(tiny_splits, str(tmp_path))
    assert [row.id for row in adjacency_df.orderBy("pos").collect()] == ids
    assert [row.id for row in first_seeds(adjacency_df).collect()] == ids[:10]


def test_text_is_sorted_numerically_across_part_files_and_round_trips(
    tiny_splits, tmp_path
):
    rng = random.Random(2)
    edge_cases = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23, float("inf")]
    values = edge_cases + [rng.random() for _ in range(60)]
    entries = sorted((n // 12 - 2, n % 12, v) for n, v in enumerate(values))
    output_dir = str(tmp_path / "out")
    assert write_text(
        matrix_table(tiny_splits, entries[::-1]), output_dir, ["i", "j"]
    ) == len(entries)
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert [
        tuple(map(float, line.split("\t"))) for line in read_part_lines(output_dir)
    ] == entries
    result_df = read_result(tiny_splits, output_dir, "i BIGINT, j BIGINT, v DOUBLE")
    assert sorted(result_df.collect()) == entries


@pytest.mark.parametrize("value", [None, "two\nlines"])
def test_writing_null_or_multiline_value_fails_without_output(spark, tmp_path, value):
    with pytest.raises(Exception, match="in column name"):
        write_text(
            create_small_table(spark, [(1, value)], "k INT, name STRING"),
            f"{tmp_path}/o",
            ["k"],
        )
    assert not list(tmp_path.iterdir())


def test_existing_output_raises_by_default_and_is_backed_up_on_replace(spark, tmp_path):
    write_file(tmp_path / "out" / "notes.txt", ["keep me"])
    df = spark.range(1).withColumn("v", lit("a"))
    output_dir = str(tmp_path / "out")
    for write in (
        lambda: write_text(df, output_dir, ["id"]),
        lambda: save_stage(df, output_dir),
    ):
        with pytest.raises(OutputExistsError):
            write()
    write_text(df, output_dir, ["id"], replace=True)
    assert read_part_lines(output_dir) == ["0\ta"]
    assert [path.read_text() for path in tmp_path.glob("_out.replaced-*/*.txt")] == [
        "keep me\n"
    ]


def test_save_stage_preserves_types_and_nulls(spark, tmp_path):
    df = create_small_table(
        spark, [(1, None, [2, None])], "a SMALLINT, b DOUBLE, c ARRAY<BIGINT>"
    )
    saved_df = save_stage(df, str(tmp_path / "stage"))
    assert saved_df.dtypes == df.dtypes and saved_df.collect() == df.collect()
