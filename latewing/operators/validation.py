"""Validation of prediction requests and routing of bad ones to quarantine.

Each distinct request (redeliveries share a ``request_id`` and count once)
is checked field by field in declaration order. A field reports at most one
error, the first that applies:

* ``missing`` - absent or JSON null;
* ``type`` - integer fields take JSON integers, numbers with a zero fraction,
  booleans and strings holding such a number; code fields take strings only;
* ``range`` - integer fields outside their inclusive range;
* ``length`` - code length, in code points before trimming;
* ``code`` - the trimmed, upper-cased code is empty or not alphanumeric;
* ``hhmm`` - a scheduled time whose minutes are 60 or more.

Only when every field passes are the cross-field rules applied: ``route``
(same origin and destination after normalisation), else ``calendar`` (the
day does not exist in that month of the calendar year). A body that is not a
JSON object gets the single error ``(body, json)``.

Everything is a JVM column expression over one scan; the only shuffle is the
de-duplication on ``request_id``, an aggregate with map-side partial
de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions import codes as C
from latewing.functions import json_fields as J
from latewing.schema import (
    CALENDAR_YEAR,
    CODE_FIELDS,
    CODE_LENGTHS,
    ERROR_TYPE,
    INT_FIELDS,
    INT_RANGES,
    REQUEST_FIELDS,
    REQUEST_TO_FEATURE,
    TIME_FIELDS,
)


# Built expressions per Spark application: they depend only on field names,
# and building them is thousands of calls into the JVM.
_BUILT: dict[tuple[str, str], list[Column]] = {}


def _built(df: DataFrame, key: str, build) -> list[Column]:
    cache_key = (df.sparkSession.sparkContext.applicationId, key)
    if cache_key not in _BUILT:
        _BUILT[cache_key] = build()
    return _BUILT[cache_key]


def _stage(df: DataFrame, make) -> DataFrame:
    """Add one column per request field, computed from columns of earlier stages.

    Each stage is its own projection, so later stages refer to earlier results
    by name instead of repeating (and multiplying) their expressions.
    """

    def build() -> list[Column]:
        out = {}
        for name in REQUEST_FIELDS:
            out.update(make(name))
        return [col.alias(alias) for alias, col in out.items()]

    return df.select("*", *_built(df, make.__name__, build))


def _extracted(name: str) -> dict[str, Column]:
    return {f"_x_{name}": J.field_variant(F.col("_v"), name)}


def _variant_types(name: str) -> dict[str, Column]:
    return {f"_vt_{name}": J.variant_type(F.col(f"_x_{name}"))}


def _typed(name: str) -> dict[str, Column]:
    return {f"_t_{name}": J.json_type(F.col("body"), F.col(f"_x_{name}"), F.col(f"_vt_{name}"), name)}


def _values(name: str) -> dict[str, Column]:
    jt, x = F.col(f"_t_{name}"), F.col(f"_x_{name}")
    return {
        f"_s_{name}": J.string_value(x, jt),
        f"_n_{name}": J.number_value(x, jt),
    }


def _converted(name: str) -> dict[str, Column]:
    jt, sv, nv = F.col(f"_t_{name}"), F.col(f"_s_{name}"), F.col(f"_n_{name}")
    if name in INT_FIELDS:
        return {f"_i_{name}": J.integer_value(F.col(f"_x_{name}"), jt, sv, nv)}
    return {f"_len_{name}": F.when(jt == "string", C.code_length(sv)), f"_norm_{name}": C.normalized_code(sv)}


def _flags(name: str) -> dict[str, Column]:
    jt = F.col(f"_t_{name}")
    missing = F.coalesce(jt.isin("absent", "null"), F.lit(False))
    if name in INT_FIELDS:
        iv = F.col(f"_i_{name}")
        lo, hi = INT_RANGES[name]
        type_ok = ~missing & iv.isNotNull()
        return {
            f"_miss_{name}": missing,
            f"_tok_{name}": type_ok,
            f"_rok_{name}": type_ok & iv.between(lo, hi),
        }
    lo, hi = CODE_LENGTHS[name]
    type_ok = F.coalesce(jt == "string", F.lit(False))
    length_ok = type_ok & F.col(f"_len_{name}").between(lo, hi)
    return {
        f"_miss_{name}": missing,
        f"_tok_{name}": type_ok,
        f"_lok_{name}": length_ok,
        f"_cval_{name}": C.code_is_valid(F.col(f"_norm_{name}")),
    }


def _field_struct(name: str) -> dict[str, Column]:
    null_int = F.lit(None).cast("int")
    null_bool = F.lit(None).cast("boolean")
    missing, type_ok = F.col(f"_miss_{name}"), F.col(f"_tok_{name}")
    if name in INT_FIELDS:
        iv = F.col(f"_i_{name}")
        range_ok = F.col(f"_rok_{name}")
        hhmm_ok = F.when(range_ok, (iv % 100) < 60) if name in TIME_FIELDS else null_bool
        length, length_ok, normalized, code_ok = null_int, null_bool, F.lit(None).cast("string"), null_bool
        rule = F.when(missing, "missing").when(~type_ok, "type").when(~range_ok, "range")
        if name in TIME_FIELDS:
            rule = rule.when(~((iv % 100) < 60), "hhmm")
    else:
        iv = F.lit(None).cast("long")
        range_ok = null_bool
        hhmm_ok = null_bool
        length = F.col(f"_len_{name}")
        length_ok = F.col(f"_lok_{name}")
        valid = length_ok & F.col(f"_cval_{name}")
        code_ok = F.when(length_ok, valid)
        normalized = F.when(valid, F.col(f"_norm_{name}"))
        rule = F.when(missing, "missing").when(~type_ok, "type").when(~length_ok, "length").when(~valid, "code")
    struct = F.struct(
        F.lit(name).alias("field"),
        F.col(f"_t_{name}").alias("json_type"),
        F.col(f"_s_{name}").alias("string_value"),
        F.col(f"_n_{name}").alias("number_value"),
        iv.alias("int_value"),
        type_ok.alias("type_ok"),
        range_ok.alias("range_ok"),
        length.alias("length"),
        length_ok.alias("length_ok"),
        normalized.alias("normalized"),
        code_ok.alias("code_ok"),
        hhmm_ok.alias("hhmm_ok"),
        rule.cast("string").alias("rule"),
    )
    return {f"_f_{name}": F.when(F.col("is_object"), struct)}


def _error(field: str | Column, rule: str) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.struct(f.alias("field"), F.lit(rule).alias("rule"))


def day_exists(month: Column, day: Column, year: int = CALENDAR_YEAR) -> Column:
    """True when ``day`` exists in ``month`` of ``year``; guarded against bad months."""
    last = F.dayofmonth(F.last_day(F.make_date(F.lit(year), month, F.lit(1))))
    return F.when(month.between(1, 12), day.between(1, last))


def check_rows(rows: DataFrame) -> DataFrame:
    """Every field check and the ordered error list of each input row.

    Input: ``request_id``, ``received_at``, ``body``. Output columns:
    ``request_id``, ``received_at``, ``is_object``, one struct ``_f_<field>``
    per request field, ``field_errors``, ``same_route``, ``day_exists``,
    ``errors``, ``valid`` and the nine typed features under the model's
    upper-case names (null unless the request is valid).
    """
    J.keep_last_of_repeated_keys(rows.sparkSession)
    parsed = rows.select("request_id", "received_at", "body").withColumn("_v", J.parsed_body(F.col("body")))
    parsed = parsed.withColumn("is_object", J.is_object(F.col("body"), F.col("_v")))
    for make in (_extracted, _variant_types, _typed, _values, _converted, _flags):
        parsed = _stage(parsed, make)
    staged = [c for c in parsed.columns if c.startswith("_") and c != "_v"]
    parsed = _stage(parsed, _field_struct).drop(*staged)
    field_errors = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(f"_f_{n}.rule").isNotNull(),
                    F.struct(F.lit(n).alias("field"), F.col(f"_f_{n}.rule").alias("rule")),
                )
                for n in REQUEST_FIELDS
            ]
        )
    )
    checked = parsed.withColumn("field_errors", F.when(F.col("is_object"), field_errors))
    fields_ok = F.col("is_object") & (F.size("field_errors") == 0)
    origin = F.col("_f_origin_airport.normalized")
    dest = F.col("_f_destination_airport.normalized")
    month = F.col("_f_month.int_value")
    day = F.col("_f_day.int_value")
    checked = checked.withColumn("same_route", F.when(fields_ok, origin == dest)).withColumn(
        "day_exists", F.when(fields_ok & ~F.coalesce(F.col("same_route"), F.lit(True)), day_exists(month, day))
    )
    empty = F.array().cast(ERROR_TYPE)
    errors = (
        F.when(~F.col("is_object"), F.array(_error("body", "json")))
        .when(F.size("field_errors") > 0, F.col("field_errors"))
        .when(F.col("same_route"), F.array(_error("body", "route")))
        .when(~F.col("day_exists"), F.array(_error("body", "calendar")))
        .otherwise(empty)
        .cast(ERROR_TYPE)
    )
    checked = checked.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    features = []
    for name in REQUEST_FIELDS:
        value = F.col(f"_f_{name}.normalized") if name in CODE_FIELDS else F.col(f"_f_{name}.int_value").cast("int")
        features.append(F.when(F.col("valid"), value).alias(REQUEST_TO_FEATURE[name]))
    return checked.select(*[c for c in checked.columns if c not in ("_v", "body")], *features)


# Columns kept by ``check_requests(..., detail=False)``: what scoring and quarantine need.
OUTCOME_COLUMNS = ["received_at", "errors", "valid", *REQUEST_TO_FEATURE.values()]


def check_requests(requests: DataFrame, detail: bool = True) -> DataFrame:
    """Distinct requests (one per request_id) with the checks of ``check_rows``.

    Rows are checked first and de-duplicated afterwards with one aggregate
    on ``request_id``; filters on the outcome then stay above the aggregate
    instead of being inlined into the row checks. With ``detail=False`` only
    the outcome (errors, validity, typed features) crosses the shuffle, not
    every per-field check.
    """
    checked = check_rows(requests)
    payload = [c for c in checked.columns if c != "request_id"] if detail else OUTCOME_COLUMNS
    return (
        checked.groupBy("request_id")
        .agg(F.any_value(F.struct(*payload)).alias("_c"))
        .select("request_id", "_c.*")
    )


def field_checks(checked: DataFrame) -> DataFrame:
    """One row per JSON-object request and field with that field's checks."""
    return checked.where("is_object").select(
        "request_id", F.inline(F.array(*[F.col(f"_f_{n}") for n in REQUEST_FIELDS]))
    )


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected requests with their ordered errors."""
    return checked.where(~F.col("valid")).select("request_id", "received_at", "errors")


def valid_features(checked: DataFrame) -> DataFrame:
    """Valid requests as model rows: request_id and the nine upper-case features."""
    return checked.where("valid").select("request_id", *REQUEST_TO_FEATURE.values())


def error_counts(rejected: DataFrame) -> DataFrame:
    """Rejected requests per (field, rule)."""
    return (
        rejected.select(F.inline("errors"))
        .groupBy("field", "rule")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
