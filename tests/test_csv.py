"""CSV exports stored as lines, and the labelled CSV round trip, on lines built in the test."""

import pytest
from latewing.sources import csv_lines as CL

FULL = ("MONTH,DAY,DAY_OF_WEEK,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,SCHEDULED_DEPARTURE,"
        "SCHEDULED_ARRIVAL,DISTANCE,ARRIVAL_DELAY,CANCELLED,DIVERTED,CANCELLATION_REASON")
# Export lines made up for the test: reordered, with an extra column, quoted values and a doubled quote.
REORDERED = ("TAXI_OUT,AIRLINE,MONTH,DAY,DAY_OF_WEEK,DESTINATION_AIRPORT,ORIGIN_AIRPORT,SCHEDULED_DEPARTURE,"
             "SCHEDULED_ARRIVAL,DISTANCE,ARRIVAL_DELAY,CANCELLED,DIVERTED,NOTE")


def _lines(spark):
    rows = [
        (1, "a.csv", 1, FULL),
        (1, "a.csv", 2, '6,1,5,AA,JFK,00123,930,1230,2475,12.5,0,0,'),
        (1, "a.csv", 3, '6,2,6,DL,LAX,JFK,NA,1230,N/A,nan,0,0,"Weather, storm"'),
        (2, "b.csv", 1, REORDERED),
        (2, "b.csv", 2, '12,"ZQ ",7,3,1,KQX,"ORD",1000,1200,700,-4.0,0,0,"said ""hi"", left"'),
        (3, "c.csv", 1, FULL.replace(",DIVERTED", "")),
        (3, "c.csv", 2, '1,1,1,AA,JFK,LAX,800,1100,2475,5.0,0,'),
        (4, "d.csv", 1, FULL),
    ]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


def test_fields_split_on_unquoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",,"d""e",01234',), (",a",), ('"",x',), (" k ,x",)], "line string")
    got = [[v or "" for v in r[0]] for r in df.select(CL.split_fields(df["line"], 5)).collect()]
    assert got == [["a", "b,c", "", 'd"e', "01234"], ["", "a", "", "", ""], ["", "x", "", "", ""], [" k ", "x", "", "", ""]]


def test_parse_by_header_name(spark):
    out = {(r["file_id"], r["line_no"]): r for r in CL.parse_exports(_lines(spark)).collect()}
    assert sorted(out) == [(1, 2), (1, 3), (2, 2)]
    assert out[(1, 2)]["DESTINATION_AIRPORT"] == "00123" and out[(1, 2)]["ARRIVAL_DELAY"] == 12.5
    assert out[(1, 3)]["SCHEDULED_DEPARTURE"] is None and out[(1, 3)]["DISTANCE"] is None
    assert out[(1, 3)]["ARRIVAL_DELAY"] is None
    r = out[(2, 2)]
    assert (r["AIRLINE"], r["ORIGIN_AIRPORT"], r["DESTINATION_AIRPORT"], r["MONTH"]) == ("ZQ ", "ORD", "KQX", 7)


def test_missing_columns_are_reported(spark):
    lines = _lines(spark)
    missing = {r["file_id"]: r["missing"] for r in CL.missing_columns(lines).collect()}
    assert missing == {3: ["DIVERTED"]}
    with pytest.raises(CL.MissingColumnsError, match="file 3: DIVERTED"):
        CL.check_required(lines)
    counts = {r["file_id"]: (r["line_count"], r["data_rows"], r["passed"]) for r in CL.line_counts(lines).collect()}
    assert counts[4] == (1, 0, True)


def test_files_are_read_in_blocks_with_their_line_numbers(spark, tmp_path):
    # Export lines made up for the test; the blocks are far smaller than the longer file.
    texts = {"b.csv": [FULL] + [f"6,{i % 28 + 1},5,AA,JFK,00123,930,1230,{i},12.5,0,0," for i in range(3000)], "a.csv": [REORDERED], "c.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = CL.read_export_files(spark, [str(tmp_path / name) for name in texts]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r["file_id"]: r["file_name"][-5:] for r in got} == {1: "a.csv", 2: "b.csv"}
    for file_id, name in ((1, "a.csv"), (2, "b.csv")):
        assert [r["line"] for r in sorted((r for r in got if r["file_id"] == file_id), key=lambda r: r["line_no"])] == texts[name]
        assert sorted(r["line_no"] for r in got if r["file_id"] == file_id) == list(range(1, len(texts[name]) + 1))
