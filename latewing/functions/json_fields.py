"""Typed access to fields of a JSON request body, as JVM-side expressions.

The body is parsed once into a VARIANT (``try_parse_json``; malformed text
gives null) and each field's value is extracted once. A field's JSON type
comes from ``schema_of_variant``; since the variant stores ``6.0`` as the
exact decimal 6 and keeps integers as integer types, the literal text
(``get_json_object``) is consulted only beyond 64 bits, to tell an integer
literal from another number.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JSON_TYPES = ("absent", "null", "boolean", "integer", "number", "string", "array", "object")

_INTEGER_LITERAL = r"\A-?[0-9]+\z"
# A string holding a JSON-style number: optional sign, digits, optional fraction and exponent.
_NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key, the last value counting, instead of rejecting them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed_body(body: Column) -> Column:
    return F.try_parse_json(body)


def is_object(body: Column, variant: Column) -> Column:
    """The body parsed and is a JSON object (it starts with a brace after JSON white space)."""
    return F.coalesce(variant.isNotNull() & body.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def field_variant(variant: Column, name: str) -> Column:
    """One field's value as a VARIANT (null when absent)."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def variant_type(value: Column) -> Column:
    """Type name of a field's VARIANT value (null when absent)."""
    return F.schema_of_variant(value)


def json_type(body: Column, value: Column, vtype: Column, name: str) -> Column:
    """One of absent, null, boolean, integer, number, string, array, object.

    ``value`` and ``vtype`` are the field's VARIANT and its type name. The
    variant keeps integer literals as integer types and fractions as decimals
    with a scale; only for whole numbers too large for 64 bits does the literal
    text tell the two apart.
    """
    t = vtype
    whole = t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$")
    zero_scale = t.rlike(r"^(DECIMAL\([0-9]+,0\)|FLOAT|DOUBLE)$")
    large = F.abs(F.try_variant_get(value, "$", "double")) >= F.lit(2.0**63)
    numeric = t.rlike(r"^(DECIMAL|FLOAT|DOUBLE)")
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(whole, F.lit("integer"))
        .when(zero_scale & large & F.get_json_object(body, f"$.{name}").rlike(_INTEGER_LITERAL), F.lit("integer"))
        .when(numeric, F.lit("number"))
    )


def string_value(value: Column, jtype: Column) -> Column:
    return F.when(jtype == "string", F.try_variant_get(value, "$", "string"))


def number_value(value: Column, jtype: Column) -> Column:
    return F.when(jtype.isin("integer", "number"), F.try_variant_get(value, "$", "double"))


def integer_value(value: Column, jtype: Column, svalue: Column, nvalue: Column) -> Column:
    """The field read as an integer in lax mode, or null when its type is not acceptable.

    Accepted: JSON integers, numbers with a zero fraction, booleans (true is 1)
    and strings holding such a number ('6', '6.0'). Whole numbers beyond 64
    bits become the nearest 64-bit one, which no range contains.
    """
    from_text = svalue.try_cast("double")
    text_ok = svalue.rlike(_NUMBER_TEXT) & (from_text == F.rint(from_text))
    return (
        F.when(jtype == "integer", F.coalesce(F.try_variant_get(value, "$", "bigint"), F.floor(nvalue).cast("long")))
        .when((jtype == "number") & (nvalue == F.rint(nvalue)), F.floor(nvalue).cast("long"))
        .when(jtype == "boolean", F.try_variant_get(value, "$", "boolean").cast("long"))
        .when((jtype == "string") & text_ok, F.floor(from_text).cast("long"))
    )
