"""Checks on catalog change requests: who sent them and what they contain.

``screen_changes`` decides whether the sender is a known, active admin.
``validate_changes`` types the JSON body of inserts and updates against the
product record, JVM-side through Spark's VARIANT type: the body is parsed once,
and each field's JSON type is read with ``schema_of_variant`` so that, for
example, ``1.5`` is rejected as a subcategory instead of being truncated to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json import is_json_object, lone_json
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.partitioning import spread
from ledgerline.schemas import (
    MONEY,
    PRODUCT_FIELDS,
    PRODUCT_LENGTH_LIMITS,
    PRODUCT_MONEY_FIELDS,
    PRODUCT_TEXT_FIELDS,
)

ACCESS_OK = "ok"
ADMIN_ROLE = "admin"

_DIGITS = r"^[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def screen_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Per change: ``access`` is unknown_user, inactive_user, forbidden or ok.

    Usernames match exactly (case, accents and spaces count). A NULL
    ``disabled`` means active; only the exact role ``admin`` may write.
    """
    known = users.select("username", "role", "disabled", F.lit(True).alias("_known"))
    joined = changes.join(bounded_broadcast(known), "username", "left")
    access = (
        F.when(F.col("_known").isNull(), "unknown_user")
        .when(F.coalesce(F.col("disabled"), F.lit(False)), "inactive_user")
        .when(F.col("role") != F.lit(ADMIN_ROLE), "forbidden")
        .otherwise(ACCESS_OK)
    )
    return joined.select(*changes.columns, access.alias("access"))


def _field(body: Column, name: str) -> Column:
    return F.try_variant_get(body, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _as(value: Column, sql_type: str) -> Column:
    return F.try_variant_get(value, "$", sql_type)


def _typed_subcategory(value: Column) -> Column:
    """An integer, a whole number, true/false or a string of digits; else NULL."""
    kind = _json_type(value)
    whole_decimal = _as(value, "decimal(38,10)")
    whole_double = _as(value, "double")
    text = _as(value, "string")
    return (
        F.when(kind == "BIGINT", _as(value, "int"))
        .when(
            kind.startswith("DECIMAL") & (whole_decimal == F.floor(whole_decimal)),
            _as(value, "int"),
        )
        .when(
            kind.isin("DOUBLE", "FLOAT")
            & (whole_double == F.floor(whole_double))
            & whole_double.between(_INT_MIN, _INT_MAX),
            whole_double.cast("int"),
        )
        .when(kind == "BOOLEAN", F.when(_as(value, "boolean"), 1).otherwise(0))
        .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("int"))
    )


def _typed_text(value: Column) -> Column:
    return F.when(_json_type(value) == "STRING", _as(value, "string"))


def _typed_money(value: Column) -> Column:
    """A number, true/false or a string holding a decimal number, as DECIMAL(15,4)."""
    kind = _json_type(value)
    text = _as(value, "string")
    return (
        F.when(kind == "BIGINT", _as(value, "decimal(15,4)"))
        .when(kind.startswith("DECIMAL"), _as(value, "decimal(15,4)"))
        .when(kind.isin("DOUBLE", "FLOAT"), _as(value, "decimal(15,4)"))
        .when(kind == "BOOLEAN", F.when(_as(value, "boolean"), 1).otherwise(0).cast(MONEY))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast(MONEY))
    )


def with_validation(changes: DataFrame) -> DataFrame:
    """Add ``valid``, ``errors`` and the 10 typed fields (NULL unless valid).

    ``errors`` holds the sorted names of failing fields, or ``["body"]`` when the
    body is missing, unreadable or not a JSON object. The body is parsed once and
    each field extracted once, in separate projections that Spark keeps apart
    rather than re-evaluating the parse per field.
    """
    parsed = changes.withColumn("_body", lone_json(F.col("body")))
    fields = parsed.select(
        "*",
        is_json_object(F.col("_body")).alias("_is_object"),
        *[_field(F.col("_body"), n).alias(f"_raw_{n}") for n in PRODUCT_FIELDS],
    )
    typed = []
    for name in PRODUCT_FIELDS:
        raw = F.col(f"_raw_{name}")
        if name in PRODUCT_TEXT_FIELDS:
            typed.append(_typed_text(raw).alias(f"_typed_{name}"))
        elif name in PRODUCT_MONEY_FIELDS:
            typed.append(_typed_money(raw).alias(f"_typed_{name}"))
        else:
            typed.append(_typed_subcategory(raw).alias(f"_typed_{name}"))
    staged = fields.select(*changes.columns, "_is_object", *typed)
    field_errors = F.array_sort(
        F.array_compact(
            F.array(*[F.when(F.col(f"_typed_{n}").isNull(), F.lit(n)) for n in PRODUCT_FIELDS])
        )
    )
    errors = F.when(~F.col("_is_object"), F.array(F.lit("body"))).otherwise(field_errors)
    checked = staged.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return checked.select(
        *changes.columns,
        "valid",
        "errors",
        *[F.when(F.col("valid"), F.col(f"_typed_{n}")).alias(n) for n in PRODUCT_FIELDS],
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Typed insert and update requests: change_id, valid, errors and the 10 fields."""
    bodies = spread(changes.where(F.col("op").isin("insert", "update")), "change_id")
    return with_validation(bodies).select("change_id", "valid", "errors", *PRODUCT_FIELDS)


def within_length_limits() -> Column:
    """True when no typed text field exceeds its product-table length limit."""
    checks = [
        F.coalesce(F.length(F.col(name)) <= F.lit(limit), F.lit(True))
        for name, limit in PRODUCT_LENGTH_LIMITS.items()
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out
