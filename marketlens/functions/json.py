"""Typed access to landed JSON through Spark's VARIANT type.

``try_parse_json`` reads each payload once; fields are then pulled out with their JSON
type checked, so an absent key, a JSON null and a value of the wrong type can be told
apart (a typed ``from_json`` would blur them all into NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_INTEGER = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: str | Column) -> Column:
    """The payload as a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(_c(text))


def field(v: str | Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT: SQL NULL when the key is absent, a variant
    holding JSON null when the key holds null."""
    return F.variant_get(_c(v), path, "variant")


def has_key(v: str | Column, path: str) -> Column:
    return field(v, path).isNotNull()


def json_type(v: str | Column, path: str = "$") -> Column:
    """``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``, ``BOOLEAN``, ``VOID`` (JSON null),
    ``OBJECT<...>`` or ``ARRAY<...>``; NULL when absent."""
    return F.schema_of_variant(field(v, path))


def is_number(v: str | Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).rlike(_NUMBER), F.lit(False))


def as_double(v: str | Column, path: str = "$") -> Column:
    """A JSON number as a double; NULL for absent, null, text, booleans and containers."""
    return F.when(is_number(v, path), F.try_variant_get(_c(v), path, "double"))


def as_int(v: str | Column, path: str = "$") -> Column:
    """A JSON whole number as an int; NULL for anything else, fractions included."""
    ok = F.coalesce(json_type(v, path).rlike(_INTEGER), F.lit(False))
    return F.when(ok, F.try_variant_get(_c(v), path, "int"))


def as_long(v: str | Column, path: str = "$") -> Column:
    ok = F.coalesce(json_type(v, path).rlike(_INTEGER), F.lit(False))
    return F.when(ok, F.try_variant_get(_c(v), path, "bigint"))


def as_string(v: str | Column, path: str = "$") -> Column:
    """A JSON string; NULL for anything else."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(_c(v), path, "string"))


def as_text(v: str | Column, path: str = "$") -> Column:
    """A JSON scalar as text (numbers in their JSON form); NULL for null and containers."""
    t = json_type(v, path)
    return F.when(~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID")), F.try_variant_get(_c(v), path, "string"))


def as_array(v: str | Column, path: str = "$") -> Column:
    """A JSON array as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def as_object(v: str | Column, path: str = "$") -> Column:
    """A JSON object as ``map<string, variant>``; NULL when absent or not an object."""
    return F.try_variant_get(_c(v), path, "map<string,variant>")
