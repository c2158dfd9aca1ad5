"""Raw flight CSV exports stored one line per row.

Input: ``file_id, file_name, line_no, line`` where line 1 of each file is
its header. Every line is parsed by Spark's CSV parser (``from_csv``:
standard double-quote quoting, a doubled quote inside quotes is one quote)
into as many text fields as the widest header has, so parsing stays a JVM
expression and every line is parsed where it is stored; only the small
per-file header table is broadcast.

Required columns are picked by exact header name, in any order; extra
columns are ignored. Empty fields and the tokens NA, N/A, NULL, nan and NaN
are null. Codes stay text as written (leading zeros and spaces kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.schema import RAW_REQUIRED, RAW_TYPES
from latewing.session import stored

# Tokens read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "nan", "NaN"]

# File tables with more rows than this are joined with a shuffle instead of a broadcast.
HEADER_BROADCAST_LIMIT = 1_000_000

# Lines whose quotes are counted together.
BLOCK_LINES = 100_000


class MissingColumnsError(ValueError):
    """A file lacks required columns."""


# Spark CSV options for one line: quotes escaped by doubling, white space kept.
_CSV_LINE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_export_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of CSV files, folders or globs as ``file_id, file_name, line_no, line``.

    Files are numbered from 1 in the order of their paths, however these are
    given. Large files are read in blocks by many tasks: a line's number is
    its place in the block after the lines of the blocks before it, so no line
    is moved or sorted. The files are read once, so a number never depends on
    how two reads cut them. Fields with line breaks are kept whole
    (``whole_records``).
    """
    text = stored(
        spark.read.text(list(dict.fromkeys(paths))).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"),
            F.col("value").alias("line"),
        )
    )
    sizes = text.groupBy("file_name", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_start")) - F.col("_lines")
    # One row per block, so numbering the files in one task stays small.
    file_id = F.dense_rank().over(Window.orderBy("file_name")).cast("long")
    blocks = small_side(stored(sizes.select("file_name", "_start", "_first", earlier.alias("_earlier"), file_id.alias("file_id"))))
    line_no = (F.col("_at") - F.col("_first") + F.col("_earlier") + 1).cast("int")
    lines = text.join(blocks, ["file_name", "_start"]).select("file_id", "file_name", line_no.alias("line_no"), "line")
    return whole_records(lines)


def small_side(table: DataFrame) -> DataFrame:
    """``table`` to be broadcast in joins, unless it has too many rows for that."""
    return F.broadcast(table) if table.count() <= HEADER_BROADCAST_LIMIT else table


def whole_records(lines: DataFrame) -> DataFrame:
    """The lines of CSV files, joined where a quoted field runs on over line breaks.

    A line starts inside a quoted field when an odd number of quotes stands
    before it. Quotes are counted per block of lines, running sums over the
    blocks tell what each starts with, and only lines that belong to longer
    records are brought together; all others stay where they are. A record
    keeps the number of its first line, a file's first record gets number 1.
    Empty lines outside quotes are dropped. A quote that is never closed makes
    one record of the rest of its file.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    marked = lines.select("*", F.floor(F.col("line_no") / BLOCK_LINES).alias("_block"), (quotes % 2).alias("_odd"))
    blocks = marked.groupBy("file_id", "_block").agg(
        F.sum("_odd").alias("_own"),
        F.min(F.when(F.col("line") != "", F.col("line_no"))).alias("_first"),
        F.max("line_no").alias("_last"),
    )
    file = Window.partitionBy("file_id")
    before = (F.sum("_own").over(file.orderBy("_block")) - F.col("_own")).alias("_before")
    index = stored(blocks.select("file_id", "_block", "_own", before, F.min("_first").over(file).alias("_first"), F.max("_last").over(file).alias("_last")))
    starts = small_side(index.groupBy("file_id").agg(F.min("_first").alias("_first")))
    line_no = F.when(F.col("line_no") == F.col("_first"), 1).otherwise(F.col("line_no")).cast("int").alias("line_no")
    numbered = lambda records: records.join(starts, "file_id").select("file_id", "file_name", line_no, "line")
    if index.where("_own > 0").isEmpty():
        return numbered(lines.where("line <> ''"))
    # Each second line with an odd number of quotes ends what the one before began.
    place = F.col("_before") + F.row_number().over(Window.partitionBy("file_id", "_block").orderBy("line_no")) - 1
    turns = marked.where("_odd = 1").join(small_side(index.where("_own > 0")), ["file_id", "_block"])
    spans = turns.select("file_id", "line_no", "_last", F.floor(place / 2).alias("_span")).groupBy("file_id", "_span").agg(
        F.min("line_no").alias("_from"), F.when(F.count("*") == 2, F.max("line_no")).otherwise(F.max("_last")).alias("_to")
    )
    members = small_side(stored(spans.select("file_id", "_from", F.explode(F.sequence("_from", "_to")).alias("line_no"))))
    parts = lines.join(members, ["file_id", "line_no"]).groupBy("file_id", "file_name", "_from")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = parts.agg(F.array_join(F.transform(in_order, lambda part: part["line"]), "\n").alias("line"))
    alone = lines.where("line <> ''").join(members, ["file_id", "line_no"], "left_anti")
    return numbered(alone.select("file_id", "file_name", "line_no", "line").union(joined.select("file_id", "file_name", "_from", "line")))


def header_width(lines: DataFrame) -> int:
    """An upper bound on the number of fields of any header line (commas + 1)."""
    width = (
        lines.where(F.col("line_no") == 1)
        .agg(F.max(F.size(F.split(F.col("line"), ",", -1))).alias("w"))
        .first()["w"]
    )
    return max(1, int(width or 1))


def split_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of one CSV line as an array of text (null when absent or empty)."""
    schema = ", ".join(f"`_c{i}` STRING" for i in range(width))
    parsed = F.from_csv(line, schema, _CSV_LINE)
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def headers(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per file: ``file_id``, ``file_name`` and its header ``names``."""
    width = width or header_width(lines)
    return lines.where(F.col("line_no") == 1).select(
        "file_id", "file_name", split_fields(F.col("line"), width).alias("names")
    )


def required_presence(lines: DataFrame, required: list[str] = RAW_REQUIRED) -> DataFrame:
    """One row per file and required column: whether the header names it exactly."""
    h = headers(lines)
    return h.select(
        "file_id", F.explode(F.array(*[F.lit(c) for c in required])).alias("column_name"), "names"
    ).select(
        "file_id",
        "column_name",
        F.coalesce(F.array_contains("names", F.col("column_name")), F.lit(False)).alias("present"),
    )


def missing_columns(lines: DataFrame, required: list[str] = RAW_REQUIRED) -> DataFrame:
    """Files lacking required columns, with the sorted missing names."""
    p = required_presence(lines, required)
    return (
        p.where(~F.col("present"))
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_list("column_name")).alias("missing"))
    )


def check_required(lines: DataFrame, required: list[str] = RAW_REQUIRED) -> None:
    """Raise if any file lacks required columns.

    The message counts all such files, per set of sorted missing columns, and
    names the first of each; ``missing_columns`` has a row for every file.
    """
    bad = missing_columns(lines, required).groupBy("missing").agg(F.min("file_id").alias("first"), F.count("*").alias("n"))
    found = bad.orderBy("first").collect()  # as many rows as there are sets of columns that go missing together
    if found:
        detail = "; ".join(
            f"file {r['first']}{f' and {r["n"] - 1} more' if r['n'] > 1 else ''}: {', '.join(r['missing'])}" for r in found
        )
        raise MissingColumnsError(f"missing required columns in {sum(r['n'] for r in found)} files: {detail}")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: all lines, data rows and whether the file is non-empty."""
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "file_id",
        "line_count",
        F.greatest(F.col("line_count") - 1, F.lit(0)).alias("data_rows"),
        (F.col("line_count") > 0).alias("passed"),
    )


def check_non_empty(lines: DataFrame, name: str = "raw exports") -> None:
    """Raise when the dataset has no line at all."""
    if lines.isEmpty():
        raise FileNotFoundError(f"{name} is absent or empty")


def _typed(value: Column, kind: str) -> Column:
    cleaned = F.when(~value.isin(NULL_TOKENS), value)
    if kind == "string":
        return cleaned
    number = cleaned.try_cast("double")
    if kind == "double":
        return number
    return F.when(number == F.floor(number), number.try_cast("int"))


def parse_exports(lines: DataFrame, required: list[str] = RAW_REQUIRED) -> DataFrame:
    """Data lines of files having every required column, typed.

    Columns: ``file_id``, ``line_no`` and the required columns.
    """
    width = header_width(lines)
    h = headers(lines, width)
    pos = h.select(
        "file_id",
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in required],
    )
    complete = F.lit(True)
    for c in required:
        complete = complete & (F.col(f"_pos_{c}") > 0)
    pos = small_side(pos.where(complete))
    data = lines.where(F.col("line_no") > 1).select(
        "file_id", "line_no", split_fields(F.col("line"), width).alias("_fields")
    )
    joined = data.join(pos, "file_id")
    return joined.select(
        "file_id",
        "line_no",
        *[_typed(F.try_element_at("_fields", F.col(f"_pos_{c}")), RAW_TYPES[c]).alias(c) for c in required],
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """What each column of each CSV file holds, from its lines.

    One row per file and header column: ``file_id, position`` (from 1),
    ``column_name, records, missing`` (absent, empty or a token for a missing
    value) and, of the other values, how many are ``numeric`` (plain decimal
    numbers) and how many ``distinct_values`` there are. Values are counted
    before they are brought together, so one that fills a column is no burden.
    """
    records = stored(whole_records(lines))
    # A last field of its own shows where a header ends, as empty names are read as null.
    width = header_width(records) + 1
    end = "\u0001"
    names = headers(records.withColumn("line", F.concat("line", F.lit(f",{end}"))), width)
    columns = names.select("file_id", F.slice("names", F.lit(1), F.array_position("names", end).cast("int") - 1).alias("names"))
    fields = records.where("line_no > 1").select("file_id", split_fields(F.col("line"), width).alias("fields"))
    placed = fields.join(small_side(columns), "file_id").select(
        "file_id", F.posexplode(F.slice("fields", F.lit(1), F.size("names"))).alias("at", "value")
    )
    value = F.when(~F.col("value").isin(NULL_TOKENS), F.col("value"))
    values = placed.groupBy("file_id", "at", value.alias("value")).agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    counts = values.groupBy("file_id", "at").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(~known, F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("value").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col("n"))).alias("numeric"),
        F.count_if(known).alias("distinct_values"),
    )
    listed = columns.select("file_id", F.posexplode("names").alias("at", "name"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return listed.join(counts, ["file_id", "at"], "left").select(
        "file_id",
        (F.col("at") + 1).alias("position"),
        F.coalesce("name", F.lit("")).alias("column_name"),
        *map(zero, ["records", "missing", "numeric", "distinct_values"]),
    )
