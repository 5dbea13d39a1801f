"""Permissive JSON decoding of post records.

A text holds JSON lines.  Each non-empty line is one JSON text: an object is one
record, a top-level array is one record per element, and anything else
(truncated or non-JSON text, a bare scalar) is one corrupt record.  A record is
read under the fixed post schema: names match exactly, unknown names are
ignored, a mistyped integer field becomes NULL and marks the record corrupt
while its neighbours survive, and text fields take any non-string value as its
compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schemas import CORRUPT_COLUMN, INTEGER_FIELDS, POST_FIELDS, RAW_POST_WITH_CORRUPT

# Strict JSON: no single quotes, comments or unquoted names.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}
_STRICT = {k: v for k, v in JSON_READ_OPTIONS.items() if k.startswith("allow")}
# Put behind a text inside an array: it comes out as the second element only if the text is one JSON value.
_MARKER = "end of text"


def starts_object(text: Column) -> Column:
    """True when the text, after JSON whitespace, opens an object."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_one_json(text: Column) -> Column:
    """True when the whole text is one JSON value, with nothing behind it."""
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(parts) == 2) & (parts[1] == _MARKER), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return starts_object(text) & is_one_json(text)


def _starts_array(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\["), F.lit(False))


def json_records(text: Column) -> Column:
    """The JSON texts of the records a multi-line JSON text holds, in order.

    Lines are split at ``\\n``.  An empty line gives nothing, a top-level array
    gives the JSON text of each element, any other line gives itself.  An array
    that is not valid JSON gives the line itself, so it reads as one corrupt
    record.  NULL and empty text give an empty array.
    """

    def per_line(line: Column) -> Column:
        # A string element would come out of array<string> without its quotes, like an object.
        values = F.from_json(line, "array<variant>", _STRICT)
        texts = F.from_json(line, "array<string>", _STRICT)
        quoted = lambda value, text: F.when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(text)
        return (
            F.when(line == "", F.array().cast("array<string>"))
            .when(_starts_array(line) & is_one_json(line), F.zip_with(values, texts, quoted))
            .otherwise(F.array(line))
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.flatten(F.transform(lines, per_line))


def parse_post(record_text: Column) -> Column:
    """Struct of the eleven typed post fields plus the corrupt-record text."""
    return F.from_json(record_text, RAW_POST_WITH_CORRUPT, JSON_READ_OPTIONS)


def post_is_corrupt(is_object: Column, parsed: Column) -> Column:
    """True unless the record text is one JSON object (``is_object``) with cleanly typed fields."""
    return ~is_object | parsed.isNull() | parsed[CORRUPT_COLUMN].isNotNull()


# A character beyond U+FFFF written as an escaped surrogate pair.
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
# Control characters whose escape has a hex letter, upper and lower case.
_CONTROL_ESCAPES = [(f"\\u00{hi}{lo}", f"\\u00{hi}{lo.lower()}") for hi, los in (("0", "BEF"), ("1", "ABCDEF")) for lo in los]


def plain_json_text(text: Column, was_text: Column | None = None) -> Column:
    """JSON text of a nested value with characters written plainly.

    When Spark reads a non-string value into a text field it re-serialises it,
    escaping characters beyond U+FFFF as surrogate pairs and control
    characters with upper-case hex.  This gives the plain compact form
    instead: such characters as themselves, control escapes in lower case.
    Only texts that open an array or object, hold a ``\\u`` escape and are
    valid JSON are rewritten; every other text is returned as it is, as is one
    for which ``was_text`` holds: a JSON string that happens to hold such text.
    """
    pieces = F.split(text, _SURROGATE_PAIR, -1)
    pairs = F.regexp_extract_all(text, F.lit(f"({_SURROGATE_PAIR})"), 1)
    chars = F.transform(pairs, lambda e: F.from_json(F.concat(F.lit('["'), e, F.lit('"]')), "array<string>")[0])
    joined = F.array_join(
        F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.try_element_at(chars, i + 1), F.lit("")))),
        "",
    )
    for upper, lower in _CONTROL_ESCAPES:
        joined = F.regexp_replace(joined, upper.replace("\\", "\\\\"), lower.replace("\\", "\\\\"))
    nested = (
        text.rlike(r"^[\[{]")
        & text.contains("\\u")
        & (F.json_object_keys(text).isNotNull() | F.from_json(text, "array<string>").isNotNull())
    )
    if was_text is not None:
        nested = nested & ~F.coalesce(was_text, F.lit(False))
    return F.when(nested, joined).otherwise(text)


TEXT_NAMES = [name for name in POST_FIELDS if name not in INTEGER_FIELDS]


def plain_texts(parsed: Column, record_text: Column) -> Column:
    """The text fields of a record, parsed from ``record_text``, in order, through ``plain_json_text``.

    One ``transform`` holds the rewrite, so it is a single expression however
    many fields there are; callers keep the array as a column of its own.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("name"), parsed[name].alias("text")) for name in TEXT_NAMES])

    def plain(field: Column) -> Column:
        # Evaluated only for the rare texts that would otherwise be rewritten.
        values = F.from_json(record_text, "map<string,variant>", _STRICT)
        return plain_json_text(field["text"], F.schema_of_variant(values[field["name"]]) == "STRING")

    return F.transform(fields, plain)


def post_fields(parsed: Column, is_object: Column, plain: Column) -> list[Column]:
    """The eleven fields of a parsed record; all NULL unless it is an object.

    ``plain`` is the column holding ``plain_texts(parsed)``.
    """
    texts = TEXT_NAMES
    out = []
    for name in POST_FIELDS:
        value = parsed[name] if name in INTEGER_FIELDS else plain[texts.index(name)]
        out.append(F.when(is_object, value).alias(name))
    return out
