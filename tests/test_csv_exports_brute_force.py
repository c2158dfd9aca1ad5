"""The export reader against Python's csv module over the stored export lines."""

import csv
import math

import pyarrow.parquet as pq

from latewing.plans import catalog
from latewing.schema import CATEGORICAL, RAW_REQUIRED

NULLS = {"", "NA", "N/A", "NULL", "nan", "NaN"}


def _typed(value, column):
    if value is None or value in NULLS:
        return None
    if column in CATEGORICAL:
        return value
    try:
        number = float(value)
    except ValueError:
        return None
    if column == "ARRIVAL_DELAY":
        return number
    return int(number) if math.isfinite(number) and number == math.floor(number) else None


def expected_rows(sf_dir):
    lines = pq.read_table(f"{sf_dir}/flight_csv_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        files.setdefault(r["file_id"], {})[r["line_no"]] = r["line"]
    out = {}
    for file_id, by_no in files.items():
        header = next(csv.reader([by_no[1]]))
        if any(c not in header for c in RAW_REQUIRED):
            continue
        pos = {c: header.index(c) for c in RAW_REQUIRED}
        for no, line in by_no.items():
            if no == 1:
                continue
            fields = next(csv.reader([line]), [])
            out[(file_id, no)] = tuple(
                _typed(fields[pos[c]] if pos[c] < len(fields) else None, c) for c in RAW_REQUIRED
            )
    return out


def test_exports_match_python_csv(spark, sf001):
    want = expected_rows(sf001)
    got = {
        (r["file_id"], r["line_no"]): tuple(r[c] for c in RAW_REQUIRED)
        for r in catalog.csv_scan_projected(spark, sf001).collect()
    }
    assert got.keys() == want.keys()
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(k, got[k], want[k]) for k in diffs[:3]]
