"""Decoding message bodies into declared row fields, JVM-side.

A body is usable when it is valid UTF-8 holding exactly one JSON value whose
top level is an object.  Declared fields are taken from it by exact name:

* an INTEGER field is absent, null, an integer literal, or a string of an
  optional '-' and ASCII digits, within signed 64-bit range;
* a STRING field is absent, null or a string, kept exactly as given;
* a DOUBLE is a JSON number within double range, a BOOLEAN true or false, a
  TIMESTAMP a string such as "2026-03-05T00:00:00.000Z";
* a DECIMAL(p, s) is a JSON number, or a string that is exactly one, whose value
  it holds without rounding;
* a STRUCT is an object whose declared fields fit.

Everything is built from Spark's own expressions (``try_parse_json`` into a
VARIANT, ``schema_of_variant`` for the JSON type of one field), so decoding
stays inside whole-stage code generation with no Python in the row path.
Only a number that is no 64-bit integer needs its literal text; that branch
parses the body again and is taken rarely.  Of a repeated key the last counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WS = "[ \\t\\n\\r]"
DIGITS = "^-?[0-9]+\\z"
# A whole string, or a number outside strings.
STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+.eE0-9]*+)'

# Reasons a body can never become a row, in the order they are tested.
EMPTY = "empty"
NOT_UTF8 = "not utf-8"
NOT_JSON = "not json"
NOT_OBJECT = "not an object"
NOT_INTEGER = "not an integer"
OUT_OF_RANGE = "out of range"
NOT_STRING = "not a string"
NOT_NUMBER = "not a number"
NOT_EXACT = "too many digits"
NOT_TIMESTAMP = "not a timestamp"
NOT_BOOLEAN = "not a boolean"
NOT_RECORD = "not a record"
DECODE_REASONS = (EMPTY, NOT_UTF8, NOT_JSON, NOT_OBJECT)

# The declared row of the consolidated (wide) table; keyed tables hold its first two fields.
WIDE_FIELDS = (("id", "INTEGER"), ("name", "STRING"), ("extra_field", "STRING"))

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
NUMBER_PARTS = r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?"
UTC_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

#: A top-level field's name, or the names on the way to a nested one.
Field = str | tuple[str, ...]

TEXT = "_payload_text"
JSON = "_payload_json"


def _path(field: Field) -> str:
    names = (field,) if isinstance(field, str) else field
    return "$" + "".join("['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']" for name in names)


def decode_error(payload: Column, text: Column, parsed: Column) -> Column:
    """First reason the body is not one UTF-8 JSON object, or NULL."""
    first = F.regexp_extract(text, f"^{JSON_WS}*(.)", 1)
    return (F.when(payload.isNull() | (F.octet_length(payload) == 0), F.lit(EMPTY))
            .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
            .when(parsed.isNull(), F.lit(NOT_JSON))
            .when(first != "{", F.lit(NOT_OBJECT)))


def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds the helper columns ``_payload_text`` and ``_payload_json`` (VARIANT).

    JSON allows repeated keys, which Spark's parser takes only if the session says so.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(payload).cast("string")
    # The parser ignores what follows a value.  As the first of exactly two
    # elements of an array, the body must be one complete value.
    pair = F.when(F.is_valid_utf8(F.col(TEXT)), F.try_parse_json(F.concat(F.lit("["), F.col(TEXT), F.lit(",0]"))))
    element = lambda i: F.variant_get(F.col(JSON), f"$[{i}]", "variant")
    return (df.withColumn(TEXT, text).withColumn(JSON, pair)
              .withColumn(JSON, computed_once(F.when(element(1).isNotNull() & element(2).isNull(), element(0)))))


def computed_once(value: Column) -> Column:
    """``value`` for ``withColumn``, kept as a result that later filters read.

    A filter on a plain column moves below it and repeats its expression at each
    use, which for a body's fields means to parse the body dozens of times.
    Filters don't move below an explode.
    """
    return F.explode(F.array(value))


def field_type(field: Field) -> Column:
    """JSON type of a field: NULL when absent, 'VOID' for null."""
    return F.schema_of_variant(F.variant_get(F.col(JSON), _path(field), "variant"))


def field_facts(field: Field) -> tuple[Column, Column, Column]:
    """What the value and error of a field follow from: its JSON type, its text, and a wide number's literal."""
    t = field_type(field)
    # DECIMAL(p,0) and DOUBLE are either an integer literal too long for
    # 64 bits or a fraction such as 1.0 or 1e3; the literal text decides.
    return t, F.variant_get(F.col(JSON), _path(field), "string"), F.when(wide_number(t), number_text(field))


def wide_number(t: Column) -> Column:
    return t.startswith("DECIMAL(") & t.endswith(",0)") | (t == "DOUBLE")


def integer_field(field: Field, facts: tuple[Column, Column, Column] | None = None) -> tuple[Column, Column]:
    """(value BIGINT, error) of an INTEGER field; error NULL when it fits."""
    t, as_text, literal = facts or field_facts(field)
    digits = as_text.rlike(DIGITS)
    is_int = t.isin(*INTEGERS)
    value = F.when(is_int | ((t == "STRING") & digits), as_text.try_cast("bigint"))
    error = (F.when(t.isNull() | (t == "VOID") | is_int, F.lit(None).cast("string"))
              .when(t == "STRING",
                    F.when(~digits, F.lit(NOT_INTEGER))
                     .when(as_text.try_cast("bigint").isNull(), F.lit(OUT_OF_RANGE)))
              .when(wide_number(t) & literal.rlike(DIGITS), F.lit(OUT_OF_RANGE))
              .otherwise(F.lit(NOT_INTEGER)))
    return value, error


def string_field(field: Field, facts: tuple[Column, Column, Column] | None = None) -> tuple[Column, Column]:
    """(value STRING, error) of a STRING field; error NULL when it fits."""
    t, as_text, _ = facts or field_facts(field)
    value = F.when(t == "STRING", as_text)
    error = F.when(t.isNotNull() & (t != "VOID") & (t != "STRING"), F.lit(NOT_STRING))
    return value, error


def number_field(field: Field) -> tuple[Column, Column]:
    """(value DOUBLE, error) of a field that holds any JSON number."""
    t = field_type(field)
    number = t.isin(*INTEGERS, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")
    value = F.when(number, F.variant_get(F.col(JSON), _path(field), "double"))
    error = (F.when(F.abs(value) == float("inf"), F.lit(OUT_OF_RANGE))
             .when(t.isNotNull() & (t != "VOID") & ~number, F.lit(NOT_NUMBER)))
    return value, error


def decimal_field(field: Field, kind: T.DecimalType) -> tuple[Column, Column]:
    """(value, error) of a field whose number the decimal type holds exactly, whatever its spelling."""
    t, as_text = field_type(field), F.variant_get(F.col(JSON), _path(field), "string")
    text = F.when(t.isin(*INTEGERS, "STRING"), as_text).when(t.startswith("DECIMAL(") | t.isin("DOUBLE", "FLOAT"), number_text(field))
    number = text.rlike(JSON_NUMBER) | (text.rlike(DIGITS) & text.try_cast("bigint").isNotNull())
    whole, fraction, power = (F.regexp_extract(text, NUMBER_PARTS, i) for i in (1, 2, 3))
    digits, shift = F.concat(whole, fraction), F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    zero = digits.rlike("^0+$")
    decimals = F.length(F.regexp_replace(digits, "0+$", "")) - F.length(whole) - shift
    integers = F.length(F.regexp_replace(digits, "^0+", "")) - F.length(fraction) + shift
    held = F.coalesce(zero | ((decimals <= kind.scale) & (integers <= kind.precision - kind.scale)), F.lit(False))
    value = F.when(number & held, F.when(zero, F.lit(0).cast(kind)).otherwise(text.try_cast(kind)))
    error = F.when(t.isNotNull() & (t != "VOID"), F.when(~F.coalesce(number, F.lit(False)), F.lit(NOT_NUMBER)).when(~held, F.lit(NOT_EXACT)))
    return value, error


def timestamp_field(field: Field) -> tuple[Column, Column]:
    t, as_text = field_type(field), F.variant_get(F.col(JSON), _path(field), "string")
    value = F.when((t == "STRING") & as_text.rlike(UTC_MILLIS), as_text.try_cast("timestamp"))
    return value, F.when(t.isNotNull() & (t != "VOID") & value.isNull(), F.lit(NOT_TIMESTAMP))


def boolean_field(field: Field) -> tuple[Column, Column]:
    t = field_type(field)
    return (F.when(t == "BOOLEAN", F.variant_get(F.col(JSON), _path(field), "boolean")),
            F.when(t.isNotNull() & (t != "VOID") & (t != "BOOLEAN"), F.lit(NOT_BOOLEAN)))


def record_field(field: Field, kind: T.StructType) -> tuple[Column, Column]:
    """(value STRUCT, error) of an object; the first of its declared fields that doesn't fit decides."""
    t, names = field_type(field), (field,) if isinstance(field, str) else field
    inner = [(f.name, *typed_field((*names, f.name), f.dataType)) for f in kind.fields]
    value = F.when(t.startswith("OBJECT"), F.struct(*(v.alias(name) for name, v, _ in inner)))
    error = F.when(t.startswith("OBJECT"), F.coalesce(*(e for _, _, e in inner))).when(t.isNotNull() & (t != "VOID"), F.lit(NOT_RECORD))
    return value, error


def typed_field(field: Field, kind: T.DataType) -> tuple[Column, Column]:
    """(value, error) of a field declared with a Spark type; error NULL when it fits."""
    if isinstance(kind, T.DecimalType):
        return decimal_field(field, kind)
    if isinstance(kind, T.StructType):
        return record_field(field, kind)
    simple = {T.LongType: integer_field, T.StringType: string_field, T.DoubleType: number_field,
              T.TimestampType: timestamp_field, T.BooleanType: boolean_field}
    if type(kind) not in simple:
        raise ValueError(f"message bodies can't be decoded into {kind.simpleString()}")
    return simple[type(kind)](field)


def decode_row(schema: T.StructType) -> Column:
    """The body as one struct: ``reason`` (first failure, or NULL) and the declared columns, NULL unless all fit.

    For frames with the helper columns of :func:`with_parsed` and ``decode_error``.
    """
    fields = [(f.name, *typed_field(f.name, f.dataType)) for f in schema.fields]
    reason = F.coalesce(F.col("decode_error"), *(e for _, _, e in fields))
    return F.struct(reason.alias("reason"), *(F.when(reason.isNull(), v).alias(name) for name, v, _ in fields))


def number_text(field: Field) -> Column:
    """The literal of a number, as the body spells it.

    Parsing turns 17e3 into 17000.0.  So every number outside strings is put in
    quotes first; U+0001, which no JSON text may hold, marks where they go.
    """
    marked = F.regexp_replace(F.col(TEXT), STRING_OR_NUMBER, "$1\u0001$2\u0001")
    quoted = F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))
    return F.variant_get(F.try_parse_json(quoted), _path(field), "string")


def field_text(field: str) -> Column:
    """A field as written: a string's content, a number's literal; NULL if absent or null."""
    t, as_text = field_type(field), F.variant_get(F.col(JSON), _path(field), "string")
    return F.when(t.startswith("DECIMAL(") | t.isin("DOUBLE", "FLOAT") | ((t != "STRING") & (as_text == "0")), number_text(field)).otherwise(as_text)


def decode_fields(df: DataFrame, payload: str = "payload",
                  fields: Iterable[tuple[str, str]] = WIDE_FIELDS,
                  keep_helpers: bool = False) -> DataFrame:
    """Decode ``payload`` and fit it to ``fields`` (name, INTEGER|STRING).

    Adds ``payload_bytes``, ``decode_error`` (the body is not a JSON object),
    ``reason`` (first failure, decoding first, then the fields in order) and
    one column per field, NULL unless the whole row fits.
    """
    parsed = with_parsed(df, payload)
    fields = list(fields)
    values, errors, facts = [], [], {}
    for i, (name, kind) in enumerate(fields):
        # Looked up once in columns of their own, as value and error name them many times.
        own = dict(zip((f"_field_{i}_{fact}" for fact in ("type", "text", "literal")), field_facts(name)))
        facts |= own
        value, error = (integer_field if kind == "INTEGER" else string_field)(name, tuple(map(F.col, own)))
        values.append((name, value))
        errors.append(error)
    parsed = parsed.withColumns({"decode_error": decode_error(F.col(payload), F.col(TEXT), F.col(JSON)), **facts})
    derr = F.col("decode_error")
    # Type checks only run for decodable bodies; only string errors follow
    # integer errors, as both fail the row.
    int_errors = [e for (n, k), e in zip(fields, errors) if k == "INTEGER"]
    str_errors = [e for (n, k), e in zip(fields, errors) if k != "INTEGER"]
    reason = F.coalesce(derr, *int_errors, *str_errors) if (int_errors or str_errors) else derr
    out = parsed.withColumn("payload_bytes", F.octet_length(F.col(payload))).withColumn("reason", computed_once(reason))
    out = out.withColumns({name: F.when(F.col("reason").isNull(), value) for name, value in values}).drop(*facts)
    if not keep_helpers:
        out = out.drop(TEXT, JSON)
    return out
