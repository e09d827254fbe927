"""Tests for reading the tab-separated export. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from nutriq.errors import NotFoundError, PreconditionError
from nutriq.functions.cells import cell_count, malformed, number
from nutriq.operators import export_lines
from nutriq.plans import ingest
from nutriq.queries.sql_parts import FEATURE_COLUMNS, RECORDS_CTE
from nutriq.schema import FEATURES, HEADER
from nutriq.sources.export import open_export, stream_export
from nutriq.streaming import products
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    write_input_tables,
    make_export_line,
    make_dataframe,
    add_row_numbers,
    run_sql,
    write_export,
)

NUMBERS = {
    "1": 1.0,
    " 9 ": 9.0,
    "+.5": 0.5,
    "5.": 5.0,
    "2E-2": 0.02,
    "1d": 1.0,
    "-3F": -3.0,
    "1e999": INF,
}
SPECIAL_NUMBERS = {"nAn": NAN, " INF": INF, "+Infinity": INF, "-inf": -INF}
INVALID_NUMBERS = [
    " ",
    "1,5",
    "traces",
    "0x1p2",
    "1e",
    ".",
    "-nan",
    "1 2",
    "1\t",
    "\x011",
    "١",
    "1_0",
    "infd",
    "1df",
]
REVERSED_HEADER = "\t".join(reversed(HEADER.split("\t")))


def read_export(spark, path, strict=False):
    return open_export(spark, path).records(strict)


def read_staged_export(spark, input_dir):
    job = products.stage_export(
        stream_export(spark, str(input_dir)), f"{input_dir}-job"
    )
    job.wait()
    return spark.read.parquet(f"{input_dir}-job/staged_export").drop("file_name")


def test_number_syntax(spark):
    expected = NUMBERS | SPECIAL_NUMBERS | dict.fromkeys([*INVALID_NUMBERS, None])
    cells_df = make_dataframe(
        spark, "cell string", [{"cell": cell} for cell in expected]
    )
    actual = cells_df.select("cell", number("cell"), malformed("cell")).collect()
    assert_same_rows(
        actual,
        [(cell, value, cell in INVALID_NUMBERS) for cell, value in expected.items()],
    )


def test_tabs_inside_quoted_cells_are_not_delimiters(spark):
    expected_counts = {
        "a": 1,
        "a\t\t": 3,
        '"a\tb"\tc': 2,
        'a\t"b\tc': 2,
        'a 12" b\tc" d\te': 3,
        '""\t""': 2,
        'é\t"\t"\té': 3,
    }
    lines_df = make_dataframe(
        spark, "line string", [{"line": line} for line in expected_counts]
    )
    assert dict(lines_df.select("line", cell_count()).collect()) == expected_counts


def test_file_reader_matches_sql_over_export_lines_table(spark, tmp_path):
    lines = generate_edge_case_tables()["export_lines"]
    write_input_tables(tmp_path, export_lines=lines)
    write_export(tmp_path / "in/one.csv", *(row["line"] for row in lines[:50]))
    write_export(tmp_path / "in/deeper/two.csv", *(row["line"] for row in lines[50:]))
    _, expected = run_sql(
        f"WITH {RECORDS_CTE} SELECT code, {FEATURE_COLUMNS} FROM records", tmp_path
    )
    assert_same_rows(read_export(spark, str(tmp_path / "in")).collect(), expected)


def test_selects_columns_by_name(spark, tmp_path):
    header = "\t".join([*reversed(FEATURES), "url", "code"]).replace(
        "energy_", "energy-"
    )
    path = write_export(
        tmp_path / "export.csv", "7\t6\t5\t4\t3\t2\t1\tx\t 01 ", header=header
    )
    assert_same_rows(
        read_export(spark, path).collect(),
        [(" 01 ", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)],
    )


def test_rejects_header_missing_required_column(spark, tmp_path):
    path = write_export(
        tmp_path / "export.csv",
        make_export_line("a"),
        header=HEADER.replace("salt", "sodium"),
    )
    with pytest.raises(PreconditionError, match="salt_100g"):
        read_export(spark, path)


def test_rejects_missing_or_empty_export(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(NotFoundError):
            read_export(spark, str(path))
    with pytest.raises(PreconditionError, match="lacks code"):
        read_export(spark, write_export(tmp_path / "export.csv", header=""))


@pytest.mark.parametrize("other", [REVERSED_HEADER, HEADER.replace("salt", "soda")])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, other):
    write_export(tmp_path / "in/a.csv", make_export_line("a"), make_export_line("a"))
    write_export(tmp_path / "in/b.csv", make_export_line("b"), header=other)
    with pytest.raises(PreconditionError, match="b.csv has another header"):
        ingest.stage_export(spark, str(tmp_path / "in"), str(tmp_path / "staged"))


def test_stream_fails_on_reordered_columns(spark, tmp_path):
    write_export(tmp_path / "in/b.csv", make_export_line("b"), header=REVERSED_HEADER)
    with pytest.raises(StreamingQueryException, match="another layout"):
        read_staged_export(spark, tmp_path / "in")


def test_batch_stream_and_table_agree_on_header_like_lines_control_characters_and_wide_lines(
    spark, tmp_path
):
    extra_tabs = "\t" * 300_000
    lines = [
        make_export_line("a"),
        HEADER + "\t",
        HEADER.replace("brands", "makers"),
        "\x0c",
        "\x1a",
        HEADER,
        " \t",
    ]
    lines += [
        make_export_line("wide") + extra_tabs,
        make_export_line('"quo\tted"') + extra_tabs,
    ]
    values = (200.0, 10.0, 2.0, 30.0, 5.0, 8.0, 1.0)
    nulls = (None,) * 7
    expected = [(code, *values) for code in ("a", "wide", "quo\tted")]
    expected += [(code, *nulls) for code in ("code", "code", "\x0c", "\x1a")]

    write_export(tmp_path / "in/export.csv", *lines)
    staged = ingest.stage_export(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    lines_df = make_dataframe(
        spark,
        "export_lines",
        add_row_numbers(
            "line_id", [{"file_name": "f", "line": line} for line in lines]
        ),
    )
    for records_df in (
        staged.rows,
        read_staged_export(spark, tmp_path / "in"),
        export_lines.parse(lines_df).filter("record"),
    ):
        assert_same_rows(records_df.select("code", *FEATURES).collect(), expected)
    assert staged.record_count == 7
    reasons = dict(
        export_lines.find_malformed_lines(lines_df)
        .select("line_id", "reason")
        .collect()
    )
    assert reasons == {
        2: "long",
        3: "bad_number",
        4: "short",
        5: "short",
        8: "long",
        9: "long",
    }


def test_strict_mode_error_identifies_malformed_cell(spark, tmp_path):
    path = write_export(
        tmp_path / "export.csv",
        make_export_line("a", salt=""),
        make_export_line("b", fat="traces"),
    )
    with pytest.raises(SparkRuntimeException, match="fat_100g is not a number: traces"):
        read_export(spark, path, strict=True).collect()


def test_staging_overwrites_existing_table(spark, tmp_path):
    for code in ("old", "new"):
        staged = ingest.stage_export(
            spark,
            write_export(tmp_path / code, make_export_line(code)),
            str(tmp_path / "staged"),
        )
    assert column(staged.rows, "code") == ["new"]


def test_rejected_files_are_not_staged_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    files = {
        "good": [make_export_line("a", fat="NaN"), "b\tshort"],
        "bad": [make_export_line("c"), make_export_line("d", fat="1,5")],
    }
    rows = add_row_numbers(
        "line_id",
        [{"file_name": name, "line": line} for name in files for line in files[name]],
    )
    lines_df = make_dataframe(spark, "export_lines", rows)

    report_df = ingest.stage_valid_files(lines_df, str(tmp_path / "staged"))
    assert_same_rows(
        report_df.collect(), [("good", 2, 0, None, True, 2), ("bad", 2, 1, 4, False, 0)]
    )
    assert column(spark.read.parquet(str(tmp_path / "staged")), "code") == ["a", "b"]

    ingest.quarantine_lines(lines_df, str(tmp_path / "quarantine"))
    assert column(
        spark.read.parquet(str(tmp_path / "quarantine/reason=short")), "line"
    ) == ["b\tshort"]
    assert column(
        spark.read.parquet(str(tmp_path / "quarantine/reason=bad_number")), "line_id"
    ) == [4]
