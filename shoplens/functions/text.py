"""Text expressions: search tokens, phone masking, key renaming, form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: each Han character alone, or a maximal run of letters and
# digits that are not Han characters (Java regex, evaluated in the JVM).
HAN_OR_WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A masked phone keeps only what follows its seventh character.
PHONE_MASK = "*******"


def tokens(text: Column) -> Column:
    """Lower-cased search tokens of ``text`` in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(HAN_OR_WORD_PATTERN), 0)


def mask_phone(phone: Column) -> Column:
    """Seven asterisks, then the text after the seventh character; null stays null."""
    return F.when(phone.isNotNull(), F.concat(F.lit(PHONE_MASK), F.substr(phone, F.lit(8))))


def snake_to_camel_name(name: Column) -> Column:
    """``consignee_tel`` -> ``consigneeTel``; a name without underscores is unchanged."""
    parts = F.split(name, "_")
    head = F.get(parts, 0)
    tail = F.slice(parts, F.lit(2), F.size(parts))
    return F.concat(head, F.array_join(F.transform(tail, lambda p: F.initcap(p)), ""))


def snake_to_camel(mapping: Column) -> Column:
    """Rename every key of a string map from snake_case to lowerCamelCase."""
    return F.transform_keys(mapping, lambda k, _v: snake_to_camel_name(k))


def form_field(body: Column, name: str) -> Column:
    """Form-decoded value of field ``name`` in an ``a=1&b=2`` body.

    Null when the field is missing or its percent-encoding is broken.
    """
    raw = F.regexp_extract(body, rf"(?:^|&){name}=([^&]*)", 1)
    present = body.rlike(rf"(?:^|&){name}=")
    return F.when(present, F.try_url_decode(raw))
