"""Readers and writers, on files each test writes into its own folder."""

import json
import os

import pytest

from patentlens.sources.csv import (
    csv_roundtrip,
    declare_csv_view,
    read_csv_export,
    read_folder_by_header,
    write_csv,
)
from patentlens.sources.json import json_records, read_json_lines, write_json_lines
from patentlens.sources.keywords import parse_keyword_lines, read_keyword_files


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_csv_export_quotes_newlines_and_short_rows(spark, scratch):
    path = write(os.path.join(scratch, "t.csv"),
                 'id,t\n1,"x ""q"", y\nz"\n2,\n3,""\n4\n5,a,b\n007, p \n')
    rows = {r.id: r.t for r in read_csv_export(spark, path, required=["id", "t"]).collect()}
    assert rows["1"] == 'x "q", y\nz'
    assert rows["2"] is None and rows["4"] is None
    assert rows["3"] in ("", None)
    assert rows["5"] == "a"
    assert rows["007"] == " p "


def test_csv_export_missing_column_fails(spark, scratch):
    path = write(os.path.join(scratch, "t.csv"), "a,b\n1,2\n")
    with pytest.raises(ValueError, match="patent_id"):
        read_csv_export(spark, path, required=["patent_id"])


def test_csv_folder_with_disagreeing_headers_fails(spark, scratch):
    write(os.path.join(scratch, "a.csv"), "patent_id,x\n1,a\n")
    write(os.path.join(scratch, "b.csv"), "y,patent_id\nb,2\n")
    with pytest.raises(Exception):
        read_csv_export(spark, scratch).collect()


def test_folder_by_header_reads_each_file_by_its_own_header(spark, scratch):
    write(os.path.join(scratch, "first.csv"), "patent_id,x\n1,a\n 2,b\n1,a\n")
    write(os.path.join(scratch, "second list+1.csv"), "y,patent_id\nb,3\n")
    got = sorted((r.patent_id, r.list_name) for r in read_folder_by_header(spark, scratch).collect())
    assert got == [(" 2", "first.csv"), ("1", "first.csv"), ("1", "first.csv"), ("3", "second list+1.csv")]


def test_folder_by_header_refuses_file_without_column(spark, scratch):
    write(os.path.join(scratch, "good.csv"), "patent_id\n1\n")
    write(os.path.join(scratch, "bad.csv"), "id,x\n1,a\n")
    with pytest.raises(ValueError, match="bad.csv"):
        read_folder_by_header(spark, scratch)


def test_csv_roundtrip_keeps_values(spark, scratch):
    # Values with quotes, separators, line breaks, edge spaces and non-ASCII text.
    values = [("1", 'say "hi", ok'), ("2", "line\nbreak\r\nmore"), ("3", "  spaced  "), ("4", "\t tab"),
              ("0", ""), ("5", "caf\u00e9 \u6f22\u5b57 \u200b"), ("6", None), ("7", "#hash"), ("8", ",")]
    df = spark.createDataFrame(values, "id string, t string")
    back = csv_roundtrip(spark, df, os.path.join(scratch, "out"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_write_csv_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("1",)], "id string")
    path = write_csv(df, os.path.join(scratch, "out"))
    with pytest.raises(Exception):
        write_csv(df, path)


def test_sql_view_over_csv(spark, scratch):
    path = write(os.path.join(scratch, "a.csv"), 'patent_id,name\nP1,"Acme, ""the"" firm"\n')
    declare_csv_view(spark, "csv_view_test", path)
    assert spark.sql("SELECT name FROM csv_view_test").first().name == 'Acme, "the" firm'


def test_keyword_files_bom_crlf_blank_lines(spark, scratch):
    write(os.path.join(scratch, "R01A01.txt"), "\ufeffa,b\r\n\r\nc\uff0cd\r\ne,\r\n")
    write(os.path.join(scratch, "R01A02.txt"), "x,y\nz")
    lines = read_keyword_files(spark, scratch)
    got = sorted((r.list_name, r.line_no, r.wordA, r.wordB) for r in parse_keyword_lines(lines).collect())
    assert got == [
        ("R01A01", 1, "a", "b"), ("R01A01", 2, "", None), ("R01A01", 3, "c\uff0cd", None), ("R01A01", 4, "e", ""),
        ("R01A02", 1, "x", "y"), ("R01A02", 2, "z", None),
    ]


def test_json_records_leave_out_nulls_and_keep_types(spark):
    df = spark.createDataFrame([("P1", 3, None), ("P2", None, 'q"uote\n')], "patent_id string, n int, t string")
    got = [json.loads(r.value) for r in json_records(df).collect()]
    assert got == [{"patent_id": "P1", "n": 3}, {"patent_id": "P2", "t": 'q"uote\n'}]


def test_json_lines_round_trip_nested(spark, scratch):
    df = spark.createDataFrame(
        [(2002, [("G1", 2), (None, 1)])], "year int, cpc_counts array<struct<cpc_group:string,count:bigint>>"
    )
    path = write_json_lines(df, os.path.join(scratch, "j"))
    assert read_json_lines(spark, path, df.schema).collect() == df.collect()


def test_sql_view_path_with_quote(spark, scratch):
    folder = os.path.join(scratch, "it's here")
    os.makedirs(folder)
    path = write(os.path.join(folder, "a.csv"), 'patent_id,name\nP1,"x"\n')
    declare_csv_view(spark, "csv_view_quote_test", path)
    assert spark.sql("SELECT name FROM csv_view_quote_test").first().name == "x"


def test_keyword_files_in_list_folders(spark, scratch):
    for name, text in (("R01A01", "a,b\nc,d\n"), ("R02B02", "e\n")):
        os.makedirs(os.path.join(scratch, f"list_name={name}"))
        write(os.path.join(scratch, f"list_name={name}", "part-0.txt"), text)
    lines = read_keyword_files(spark, scratch)
    got = sorted((r.list_name, r.line_no, r.value) for r in lines.collect())
    assert got == [("R01A01", 1, "a,b"), ("R01A01", 2, "c,d"), ("R02B02", 1, "e")]
