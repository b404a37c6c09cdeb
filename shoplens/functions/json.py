"""JSON message helpers built on Spark's variant type.

A message is parsed once into a variant; field reads and type checks on the
variant are cheap and exact (a JSON integer and a quoted number are told
apart), which plain ``from_json`` with a fixed schema cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_json_object(text: Column | str) -> Column:
    """Variant of ``text`` when it is one JSON object and nothing else, else null.

    The parser ignores what follows a complete value. Inside an array, with the
    text's own hash after it, only a lone object leaves the hash in second place.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    first = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "bigint") == mark
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & F.coalesce(alone, F.lit(False)), first)


def is_json_object(variant: Column) -> Column:
    """True when the variant holds a JSON object (false for arrays, scalars, null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def field_kind(variant: Column, name: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(..), DOUBLE, OBJECT<..>,
    ARRAY<..>, BOOLEAN, VOID (JSON null), or null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(variant, _path(name), "variant"))


def field_text(variant: Column, name: str) -> Column:
    """A top-level field as text: strings as sent, numbers and nested values as JSON
    text, null when the field is absent or JSON null."""
    return F.try_variant_get(variant, _path(name), "string")


def json_text(*columns: Column | str) -> Column:
    """Columns as one JSON object text (names as keys; null fields omitted)."""
    return F.to_json(F.struct(*columns))


def decode_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``fields`` computed once per row.

    ``fields`` come out of a one-row generator. A filter on a decoded field
    (a day, an hour) then runs on the decoded value; without the generator
    the optimizer pushes such a filter below the projection and re-evaluates
    the JSON parse inside the predicate for every reference to it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))))


def _path(name: str) -> str:
    return f"$['{name}']" if not name.isidentifier() else f"$.{name}"
