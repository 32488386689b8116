"""JSON field type checks on text, without giving up on malformed rows.

A JSON text is parsed once with every known key typed as ``variant``; the
variant keeps the JSON token type, so a quoted number, a float where an
integer is required, or a string where a boolean is required can be told
apart from an absent or null key.  Parsing options reject NaN and single
quotes, and text after the first complete object is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.functions.once import with_columns_once

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

INTEGER = "integer"
NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SQL_TYPE = {INTEGER: "bigint", NUMBER: "double", STRING: "string", BOOLEAN: "boolean"}


def parse_variant_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """A struct with one ``variant`` per known key (null struct fields when absent)."""
    schema = ", ".join(f"`{name}` variant" for name in fields)
    return F.from_json(text, schema, JSON_OPTIONS)


def with_token_types(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add ``__k_<name>`` for each named field of the parsed ``__v``: its :func:`token_type`.

    The schema of a variant is costly to find and looked at many times, so it is found once.
    """
    names = list(names)
    schemas = F.array(*[F.schema_of_variant(F.col(f"__v.`{name}`")) for name in names])
    df = with_columns_once(df, {"__kinds": F.transform(schemas, token_type)})
    return df.withColumns({f"__k_{name}": F.col("__kinds")[i] for i, name in enumerate(names)}).drop("__kinds")


def token_type(t: Column) -> Column:
    """JSON token type from the schema of a variant: ``INTEGER``, ``NUMBER``, ``STRING``, ``BOOLEAN``,
    ``null`` (JSON null), ``other`` (object or array), or SQL null when absent."""
    return (F.when(t.isNull(), F.lit(None))
            .when(t.isin(*_INTEGER_TYPES), F.lit(INTEGER))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
            .when(t == "STRING", F.lit(STRING))
            .when(t == "BOOLEAN", F.lit(BOOLEAN))
            .when(t == "VOID", F.lit("null"))
            .otherwise(F.lit("other")))


def has_type(kind: Column, wanted: str) -> Column:
    """Whether a token type satisfies ``wanted`` (an integer is also a number)."""
    if wanted == NUMBER:
        return kind.isin(INTEGER, NUMBER)
    return kind == F.lit(wanted)


def typed_value(v: Column, wanted: str) -> Column:
    """The variant as the SQL type for ``wanted``."""
    return F.try_variant_get(v, "$", _SQL_TYPE[wanted])
