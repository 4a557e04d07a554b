"""Reading top-level fields of JSON text.

The text is parsed once, into a struct of the fields asked for. Spark's JSON readers re-print
numbers, so ``12.50`` would come back as ``12.5``; the original text of such a number is
therefore recovered from the document and checked against the parsed value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"

#: What Spark's parser would accept beyond JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: An innermost object or array that is a value.
_NESTED = r"(?<=[:,\[])\s*+[\{\[][^\{\}\[\]]*+[\}\]]"


#: A value that is nested, or a number that can be written in several ways. Text may match as well.
_INTRICATE = r":[ \t\r\n]*+(?:[\[\{]|-0|-?[0-9]++[.eE])"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _pair(raw: Column | str, keys: Iterable[str], kind: str = "variant") -> Column:
    fields = ", ".join(f"`{key}`: {kind}" for key in keys)
    return F.from_json(F.concat(F.lit("["), _c(raw), F.lit(", {}]")), f"array<struct<{fields}>>", STRICT)


def _first_of(pair: Column) -> Column:
    return F.when(F.size(pair) == 2, pair[0])


def parse_fields(raw: Column | str, keys: Iterable[str]) -> Column:
    """Struct of the top-level fields ``keys`` as variants, NULL when the text is NULL or not one
    valid JSON object. Of a repeated key the last value counts.

    The parser stops after the first value and ignores what follows. The text is therefore
    parsed as the first of two array elements, and counts only if the second one is found."""
    return _first_of(_pair(raw, keys))


def json_is_object(raw: Column | str, fields: Column | None = None) -> Column:
    """True when the text is a valid JSON object (NULL text gives NULL)."""
    found = parse_fields(raw, ["_"]) if fields is None else fields
    return F.when(_c(raw).isNotNull(), found.isNotNull())


def json_field_kind(raw: Column | str, key: str, fields: Column | None = None) -> Column:
    """Type name of a top-level field (``STRING``, ``BIGINT``, ``DECIMAL(4,2)``,
    ``OBJECT<...>``, ``ARRAY<...>``, ``BOOLEAN``, ``VOID`` for JSON null), NULL when
    the document is invalid, not an object, or lacks the key."""
    found = parse_fields(raw, [key]) if fields is None else fields
    return F.schema_of_variant(found[key])


def json_field_text(raw: Column | str, key: str, fields: Column | None = None) -> Column:
    """Text of a top-level scalar field: a string without quotes, a number or boolean
    as written in the document. NULL for invalid JSON, a missing key, or a value that
    is null, an object or an array."""
    found = parse_fields(raw, [key]) if fields is None else fields
    field = found[key]
    kind, text, value = F.schema_of_variant(field), F.try_variant_get(field, "$", "string"), F.try_variant_get(field, "$", "double")
    pattern = '"' + re.escape(key) + r'"\s*:\s*' + _NUMBER
    # Keys of nested values may have the same name; two levels of them are taken out first.
    outer = F.regexp_replace(F.regexp_replace(_c(raw), _NESTED, " null"), _NESTED, " null")
    same = lambda texts: F.try_element_at(F.filter(F.regexp_extract_all(texts, F.lit(pattern), 1), lambda t: t.try_cast("double") == value), F.lit(-1))
    written = F.coalesce(same(outer), same(_c(raw)), text)
    # Whole numbers have one form only, but for a zero with a sign.
    return F.when(kind.isin("STRING", "BOOLEAN") | ((kind == "BIGINT") & (text != "0")), text).when(
        kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT"), written
    )


def with_field_texts(df: DataFrame, raw: str, keys: Iterable[str], prefix: str) -> DataFrame:
    """Add the text of each top-level field as :func:`json_field_text` gives it, named ``prefix`` and key.

    Where all values are strings, whole numbers, booleans or null, the parser returns them as written.
    Only other documents are parsed into variants, whose types and number forms take longer to find."""
    keys = list(keys)
    intricate = F.col(raw).rlike(_INTRICATE)
    # As columns of their own, the parsed pairs are not parsed again by each expression on them.
    parsed = df.withColumns(
        {"__texts": F.when(~intricate, _pair(raw, keys, "string")), "__fields": F.when(intricate, _pair(raw, keys))}
    )
    texts, fields = _first_of(F.col("__texts")), _first_of(F.col("__fields"))
    found = {f"{prefix}{k}": F.coalesce(texts[k], json_field_text(raw, k, fields)) for k in keys}
    return parsed.withColumns(found).drop("__texts", "__fields")


def json_integer_text(text: Column) -> Column:
    """True when a number's text has no fraction or exponent."""
    return text.rlike(r"^-?(0|[1-9][0-9]*)$")
