"""JSON text helpers.

One test decides everywhere whether a text is a JSON object: it must be a whole object
and nothing else, with double quotes only.
"""

from __future__ import annotations

from json.decoder import JSONDecoder, scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANKS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text, schema: T.StructType | T.MapType) -> Column:
    """The fields of a text that is one JSON object, as a struct or a map; null for any other text.

    A field of the wrong type is null, unknown fields are dropped, and a non-text value
    of a text field becomes its JSON text.  As the only element of an array, an object
    with text after it, or a second object, does not pass.
    """
    text = _col(text)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _STRICT)
    # Named once, so that each text is parsed once.
    alone = F.get(F.filter(F.array(found), lambda objects: F.size(objects) == 1), F.lit(0))
    return F.when(F.rtrim(text, F.lit(_BLANKS)).endswith("}"), F.get(alone, F.lit(0)))


def is_json_object(text) -> Column:
    """True when the text is one JSON object, false otherwise (never null)."""
    return json_object(text, T.StructType().add("_", "boolean")).isNotNull()


def is_filled(text) -> Column:
    """True for a text that holds more than blanks."""
    return _col(text).rlike("[^" + _BLANKS + "]")


def json_kind(variant) -> Column:
    """Kind of a JSON value: bigint, double, boolean, string, struct, array or null."""
    s = F.schema_of_variant(_col(variant))
    return (
        F.when(s.isNull() | (s == "VOID"), F.lit("null"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("bigint"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .when(s.startswith("OBJECT"), F.lit("struct"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(s))
    )


def other_values(text: str) -> dict[str, str]:
    """The members of a JSON object that are neither text nor null, as they are written."""

    def past_blanks(at: int) -> int:
        while text[at] in _BLANKS:
            at += 1
        return at

    at, found, decoder = past_blanks(past_blanks(0) + 1), {}, JSONDecoder(strict=False)
    while text[at] != "}":
        name, at = scanstring(text, past_blanks(at + (text[at] == ",")) + 1, False)
        start = past_blanks(past_blanks(at) + 1)
        value, at = decoder.raw_decode(text, start)
        found.pop(name, None)  # the last member of a name counts
        if value is not None and not isinstance(value, str):
            found[name] = text[start:at]
        at = past_blanks(at)
    return found


def values_as_written(text, names: list[str]) -> Column:
    """The values of ``names`` in a JSON object that are neither text nor null, as they are written.

    Spark's own parser writes nested values and fractions anew, with other blanks and
    digits.  Only texts that hold some reach Python; all others give null.
    """
    text = _col(text)

    @F.pandas_udf("array<string>")
    def written(texts: pd.Series) -> pd.Series:
        found = (None if t is None else other_values(t) for t in texts)
        return pd.Series([None if f is None else [f.get(n) for n in names] for f in found], dtype=object)

    rewritten = text.rlike(r'[^\\]"[ \t\r\n]*:[ \t\r\n]*([{\[]|-0|-?[0-9]+[.eE])')
    return written(F.when(rewritten & is_json_object(text), text))


def rows_to_json(*cols: str) -> Column:
    """The columns of a row as one JSON object text; null fields are left out."""
    return F.to_json(F.struct(*cols))
