"""JSON texts that hold one object and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lone_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows. Inside an array
    a second value shows as a second element, and other text as an error. Only a text
    that closes that array itself could still hide something; it is parsed once more
    inside an object.
    """
    text = F.trim(text, F.lit(" \t\n\r"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.try_variant_get(in_array, "$[1]", "variant").isNull() & F.when(
        text.rlike(r"\}\s*\]"), in_object.isNotNull()
    ).otherwise(True)
    return F.when(alone, F.try_variant_get(in_array, "$[0]", "variant"))


def is_json_object(value: Column) -> Column:
    """True for a VARIANT that is an object, false for any other and for NULL."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
