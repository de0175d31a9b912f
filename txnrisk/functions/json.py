"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` keeps each JSON token's type, so a quoted number, a
JSON null and a missing key can be told apart without Python code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


_END = "end of text"


def with_json(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Add the VARIANT ``name`` of a text, NULL when it is not one valid JSON value.

    The parser stops after the first value, so the text is read as the first
    element of an array; text behind it then breaks the array.  Exploding a
    one-element array keeps Spark from copying the parser into every expression
    that reads the result, so each text is parsed once.
    """
    text = F.col(text) if isinstance(text, str) else text
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    whole = F.transform(F.array(array), lambda a: F.when(
        F.try_variant_get(a, "$[1]", "string") == _END, F.try_variant_get(a, "$[0]", "variant")))
    return df.select("*", F.explode(whole).alias(name))


def with_values(df: DataFrame, parsed: str, read: dict[str, Callable[[Column], Column]], name: str) -> DataFrame:
    """Add the struct ``name``: for each key of ``read``, what its function makes of the VARIANT value.

    The object ``parsed`` is searched once for all keys; a missing key is a NULL VARIANT, and
    so is every key when the value is not an object.  Exploding works as in ``with_json``.
    """
    found = F.try_variant_get(parsed, "$", f"struct<{', '.join(f'`{key}`: variant' for key in read)}>")
    values = F.transform(F.array(found), lambda s: F.struct(*[f(s[key]).alias(key) for key, f in read.items()]))
    return df.select("*", F.explode(values).alias(name))


def is_json_object(text: Column | str, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """The value under key ``name`` as VARIANT; NULL when the key is missing."""
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """The JSON type of a VARIANT value: 'STRING', 'BIGINT', 'DECIMAL(4,2)', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    """True when the VARIANT value is a JSON number."""
    k = kind(value)
    return F.coalesce(k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL"),
                      F.lit(False))


def is_integer(value: Column) -> Column:
    """True when the VARIANT value is a JSON integer."""
    return F.coalesce(kind(value).isin(*_INTEGER_KINDS), F.lit(False))


def is_string(value: Column) -> Column:
    """True when the VARIANT value is a JSON string."""
    return F.coalesce(kind(value) == "STRING", F.lit(False))


def number_value(value: Column, to: str = "double") -> Column:
    """The number as ``to``, NULL unless the JSON value is a number."""
    return F.when(is_number(value), F.try_variant_get(value, "$", to))


def string_value(value: Column) -> Column:
    """The text, NULL unless the JSON value is a string."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def integer_value(value: Column) -> Column:
    """The integer as bigint, NULL unless the JSON value is an integer."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))
