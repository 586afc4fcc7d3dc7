"""Typed parsing of delimited and JSON text lines, with a reason for each bad line.

Parsing stays in Spark's own expressions (``from_csv``, ``from_json``,
``try_cast``), so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Marks an unquoted empty field while splitting; it cannot occur in text lines.
_UNQUOTED_EMPTY = "\u0000"

# Instants in landed files: date, time, up to six fraction digits, then " UTC".
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? UTC\z"
# Instants without a zone, as trip messages carry them (read as UTC).
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_INTEGER_PATTERN = r"^[+-]?\d+$"
# Decimal notation, with or without an exponent, and the words an export writes.
_FLOAT_PATTERN = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)$"


def parse_utc_text(text: Column, pattern: str = UTC_TEXT_PATTERN) -> Column:
    """Instant of 'YYYY-MM-DD HH:MM:SS[.ffffff] UTC' text; NULL for anything else.

    End a ``pattern`` with ``\\z``: ``$`` lets a line break follow, which the cast ignores.
    """
    bare = F.replace(text, F.lit(" UTC"), F.lit(""))
    return F.when(text.rlike(pattern), F.concat(bare, F.lit("Z")).try_cast("timestamp"))


def typed_value(text: Column, kind: DataType) -> Column:
    """Text converted to ``kind``, or NULL where it does not parse."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, (LongType, IntegerType)):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))
    if isinstance(kind, DoubleType):
        return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast(kind))
    if isinstance(kind, TimestampType):
        return parse_utc_text(text)
    if isinstance(kind, DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast(kind))
    if isinstance(kind, BooleanType):
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    raise ValueError(f"unsupported column type {kind.simpleString()}")


def delimited_options(sep: str) -> dict[str, str]:
    """Spark's CSV options for fields quoted as ``split_delimited`` describes."""
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": _UNQUOTED_EMPTY,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt",
    }


def split_delimited(line: Column, columns: list[str], sep: str = ",") -> Column:
    """Split one delimited line into text fields.

    A field may be double-quoted, with a doubled quote standing for one quote;
    an unquoted empty field becomes NULL and a quoted empty field ''.  A
    trailing carriage return is dropped.  The struct's ``_corrupt`` field holds
    the line when its field count differs from ``columns``.
    """
    ddl = ", ".join(f"`{c}` string" for c in columns) + ", `_corrupt` string"
    return F.from_csv(F.regexp_replace(line, "\r$", ""), ddl, delimited_options(sep))


def with_record(lines: DataFrame, line: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Add ``_record``, the text fields of a delimited line, for ``parse_delimited``.

    The record comes out of a generator.  Spark copies plain expressions into
    every column and filter that uses them, which would split a line once each.
    """
    names = [f.name for f in schema.fields]
    return lines.select("*", F.explode(F.array(split_delimited(F.col(line), names, sep))).alias("_record"))


def parse_delimited(
    line: Column | None,
    schema: StructType,
    required: tuple[str, ...] = (),
    sep: str = ",",
    record: Column | None = None,
    report: Callable[[str], Column] = F.lit,
) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` and a reason column (NULL for good lines).

    A line is bad when its field count differs from the schema, when a
    non-empty field does not parse as its column's type, or when a required
    field is NULL.  ``record`` is the line's record where it is already split;
    ``line`` is None for records that may span lines.  ``report`` turns a problem's
    text into the reason's value, or into an error.
    """
    names = [f.name for f in schema.fields]
    rec = split_delimited(line, names, sep) if record is None else record
    malformed = rec["_corrupt"].isNotNull()
    if line is not None:
        # The splitter takes an empty line for a record of NULLs.
        empty = line.isin("", "\r") if len(names) > 1 else F.lit(False)
        malformed = malformed | line.isNull() | empty
    typed, problems = [], [F.when(malformed, report(f"expected {len(names)} fields"))]
    for field in schema.fields:
        raw = rec[field.name]
        value = typed_value(raw, field.dataType)
        typed.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            problems.append(
                F.when(
                    raw.isNotNull() & (raw != "") & value.isNull(),
                    report(f"{field.name}: not a {field.dataType.simpleString()}"),
                )
            )
    for name in required:
        problems.append(F.when(rec[name].isNull(), report(f"{name}: required field is NULL")))
    return typed, F.coalesce(*problems)


def json_value_type(doc: Column, key: str) -> Column:
    """Type name of ``key``'s value in a parsed JSON document: STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{key}", "variant"))


def json_object(line: Column) -> tuple[Column, Column]:
    """The line parsed as a JSON document and whether it is one JSON object.

    The parser stops after the first value.  Inside an array with a marker after
    the line, any further text breaks the array or moves the marker.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"line end"]')))
    doc = F.try_variant_get(listed, "$[0]", "variant")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    marker_next = F.try_variant_get(listed, "$[1]", "string") == "line end"
    alone = marker_next & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return doc, F.coalesce(is_object & alone, F.lit(False))


# Type names a JSON integer can take inside a parsed document.
JSON_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_json_object(
    line: Column, schema: StructType, timestamp_pattern: str = UTC_TEXT_PATTERN
) -> tuple[list[Column], Column]:
    """Typed fields of one JSON object per line, matched by name, and a reason column.

    Unknown keys are ignored and missing keys or JSON null give NULL.  A line
    is bad when it is not one JSON object, when a value has the wrong JSON type
    (a quoted number for a numeric field, a number for a text field) or when an
    instant does not follow ``timestamp_pattern``.
    """
    doc, is_object = json_object(line)
    typed, problems = [], [F.when(~is_object, F.lit("not a JSON object"))]
    for field in schema.fields:
        kind = field.dataType
        vtype = json_value_type(doc, field.name)
        present = vtype.isNotNull() & (vtype != "VOID")
        text = F.try_variant_get(doc, f"$.{field.name}", "string")
        if isinstance(kind, StringType):
            value = F.when(vtype == "STRING", text)
        elif isinstance(kind, TimestampType):
            value = F.when(vtype == "STRING", parse_utc_text(text, timestamp_pattern))
        elif isinstance(kind, (LongType, IntegerType)):
            value = F.when(vtype.isin(*JSON_INTEGER_TYPES), F.try_variant_get(doc, f"$.{field.name}", kind.simpleString()))
        elif isinstance(kind, DoubleType):
            value = F.when(
                vtype.isin(*JSON_INTEGER_TYPES) | vtype.startswith("DECIMAL") | (vtype == "DOUBLE"),
                F.try_variant_get(doc, f"$.{field.name}", "double"),
            )
        else:
            value = F.try_variant_get(doc, f"$.{field.name}", kind.simpleString())
        typed.append(value.alias(field.name))
        problems.append(
            F.when(is_object & present & value.isNull(), F.lit(f"{field.name}: wrong JSON type or format"))
        )
    return typed, F.coalesce(*problems)
