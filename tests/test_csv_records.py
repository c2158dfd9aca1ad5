"""CSV records that run over several lines, and column profiles, against Python's csv module."""

import csv
import io
import random
import re

import pytest

from latewing.plans import catalog
from latewing.sources import csv_lines as CL

NULLS = {"", "NA", "N/A", "NULL", "nan", "NaN"}


def _exports(count=6, rows=60):
    """Texts made up for the test, with line breaks, doubled quotes and commas in quoted fields."""
    rnd = random.Random(2)
    value = lambda: rnd.choice(["1", "-2.5", "x", "", "NA", "a,b", 'say "hi"', "two\nlines", "\n", "three\n\nmore, lines", "03", "1.", "é"])
    texts = {}
    for i in range(1, count + 1):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(["A", "", "a\nname", "A", ""][: rnd.randint(2, 5)])
        for _ in range(rnd.randint(0, rows)):
            writer.writerow([value() for _ in range(rnd.randint(2, 6))])
            out.write("\n" * rnd.choice([0, 0, 1]))
        texts[i] = ("\n" if i % 3 == 0 else "") + out.getvalue()
    return texts


def _lines(spark, texts):
    rows = [(i, f"{i}.csv", n, line) for i, text in texts.items() for n, line in enumerate(text.split("\n")[:-1], 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string").repartition(5)


def _records(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@pytest.mark.parametrize("block", [3, 100_000])
def test_records_match_the_csv_module(spark, monkeypatch, block):
    monkeypatch.setattr(CL, "BLOCK_LINES", block)
    texts = _exports()
    got = {}
    for r in CL.whole_records(_lines(spark, texts)).collect():
        got.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    for i, text in texts.items():
        found = sorted(got[i])
        assert found[0][0] == 1
        assert [next(csv.reader(io.StringIO(line, newline=""))) for _, line in found] == _records(text)


def test_profiles_match_a_plain_count(spark):
    texts = _exports()
    want = set()
    for i, text in texts.items():
        header, *rows = _records(text)
        for at, name in enumerate(header):
            values = [row[at] if at < len(row) else "" for row in rows]
            known = [v for v in values if v not in NULLS]
            numeric = sum(bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)) for v in known)
            want.add((i, at + 1, name, len(rows), len(values) - len(known), numeric, len(set(known))))
    assert {tuple(r) for r in CL.profile_columns(_lines(spark, texts)).collect()} == want


def test_a_quote_that_is_never_closed_takes_the_rest_of_its_file(spark):
    texts = {1: 'a,b\n1,"2\n3,4\n5,6\n', 2: "a\n1\n2\n"}
    got = sorted((r["file_id"], r["line_no"], r["line"]) for r in CL.whole_records(_lines(spark, texts)).collect())
    assert got == [(1, 1, "a,b"), (1, 2, '1,"2\n3,4\n5,6'), (2, 1, "a"), (2, 2, "1"), (2, 3, "2")]
    assert CL.profile_columns(_lines(spark, texts).limit(0)).count() == 0


def test_profile_of_stored_exports(spark, sf0001):
    got = catalog.profile_exports(spark, sf0001).toPandas()
    counts = catalog.non_empty_gate(spark, sf0001).toPandas().set_index("file_id")["data_rows"]
    assert not got.duplicated(["file_id", "position"]).any()
    assert (got["records"].to_numpy() == counts.loc[got["file_id"]].to_numpy()).all()
    assert (got["missing"] + got["numeric"] <= got["records"]).all()
