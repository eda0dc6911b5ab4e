"""Tests for loading lookup tables from CSV seed files. The malformed files are synthetic."""

import csv
import io

import pytest
from pyspark.errors import PySparkException

from tailwatch import schemas
from tailwatch.plans import warehouse as jobs
from tailwatch.sources.seeds import parse_csv_records, read_seed
from tailwatch.warehouse.layers import init_warehouse, seed_if_empty
from tests.builders import load, table, sorted_tuples


def make_lookup_files(spark, *files: tuple[str, str]):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return table(spark, "file_id long, file_name string, content string", rows)


def test_parses_csv_quoting_and_line_endings(spark):
    text = 'code,title\r\nA, padded \r\nB,"x, ""y"""\nC,"two\r\nlines"\n,""\nE,\nF,""""\nG,back\\slash é'
    records_df = parse_csv_records(
        make_lookup_files(spark, ("airlines.csv", text)), schemas.AIRLINES
    )
    expected = {"A": " padded ", "B": 'x, "y"', "C": "two\r\nlines", None: ""}
    expected |= {"E": None, "F": '"', "G": "back\\slash é"}
    assert dict(sorted_tuples(records_df, "icao", "name")) == expected
    assert records_df.filter("problem IS NOT NULL").isEmpty()


def test_long_fields_are_not_truncated(spark):
    name = 'say "when", ' * 20_000
    text = 'code,title\nA,"' + name.replace('"', '""') + '"\n'
    assert sorted_tuples(
        parse_csv_records(
            make_lookup_files(spark, ("airlines.csv", text)), schemas.AIRLINES
        ),
        "name",
    ) == [(name,)]


def test_seeding_uses_first_valid_nonempty_file_and_never_overwrites(
    spark, tmp_path, caplog
):
    lookup_files_df = make_lookup_files(
        spark,
        ("Airports.csv", "h\nOTHER,n,c,1,2\n"),
        ("airports.csv", "h\nGOOD,n,c,1,2\nBAD,n,c,north,2\n"),
        ("airports.csv", "h\nSHORT,n,c,1\n"),
        ("airports.csv", "h\nBLANK,n,c,1,2\n\n"),
        ("airports.csv", 'h\nOPEN,"n,c,1,2\n'),
        ("airports.csv", "h\n"),
        ("airports.csv", 'h\nX,n,,"1.5", -2 \nX,n,,"1.5", -2 \nY,,c,,\n'),
        ("airports.csv", "h\nLATER,n,c,1,2\n"),
    )
    expected = [("X", "n", None, 1.5, -2.0)] * 2 + [("Y", None, "c", None, None)]
    assert (
        sorted_tuples(init_warehouse(spark, tmp_path, lookup_files_df).airports.read())
        == expected
    )
    parse_errors = [
        record.args[-1] for record in caplog.records if "lookup file" in record.msg
    ]
    assert parse_errors == [
        "latitude is not a number",
        "wrong field count",
        "wrong field count",
        "unclosed quote",
    ]

    reopened_warehouse = init_warehouse(
        spark,
        tmp_path,
        make_lookup_files(
            spark, ("airports.csv", "h\nZ,n,c,1,2"), ("airlines.csv", "h\nA,a")
        ),
    )
    seed_if_empty(
        reopened_warehouse.airlines,
        table(spark, "icao string, name string", [("B", "b")]),
    )
    assert sorted_tuples(reopened_warehouse.airports.read()) == expected
    assert sorted_tuples(reopened_warehouse.airlines.read()) == [("A", "a")]


def test_read_seed_raises_on_malformed_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text("icao,name\nABC,Aérea\n", encoding="utf-8")
    (tmp_path / "bad.csv").write_text("icao,name\nABC,one,two\n")
    assert sorted_tuples(
        read_seed(spark, str(tmp_path / "good.csv"), schemas.AIRLINES)
    ) == [("ABC", "Aérea")]
    with pytest.raises(PySparkException, match="wrong field count"):
        read_seed(spark, str(tmp_path / "bad.csv"), schemas.AIRLINES).collect()


def test_sample_seed_tables_match_csv_module_output(spark, sample_dir):
    expected = {}
    for lookup_file in (
        load(sample_dir, "lookup_files").sort_values("file_id").itertuples()
    ):
        seed_name = lookup_file.file_name.removesuffix(".csv")
        records = [
            (record + [""] * 3)[:5]
            for record in csv.reader(io.StringIO(lookup_file.content, newline=""))
        ][1:]
        try:
            rows = [
                (
                    seed_name,
                    *(text or None for text in record[:3]),
                    *(float(text) if text else None for text in record[3:]),
                )
                for record in records
            ]
        except ValueError:
            continue
        expected[seed_name] = expected.get(seed_name) or rows
    actual = sorted_tuples(jobs.init_warehouse(spark, sample_dir))
    assert sorted(actual, key=repr) == sorted(
        expected["airports"] + expected["airlines"], key=repr
    )
