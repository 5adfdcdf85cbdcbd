"""Column expressions over HTTP response bodies.

A body is usable when it is a JSON array of records (or, for some callers, the JSON
literal ``null`` meaning "no data"). Classification uses Spark's streaming JSON readers
(``json_array_length`` / ``json_object_keys``), which never build the records; the
records themselves are decoded, with an explicit schema, by ``body_records``.

Those readers stop at the end of the first value, so text after it would go unnoticed. A
body is therefore read inside an array and inside an object as well: only one whole JSON
value fits into both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.schema import RAW_RECORD_SCHEMA


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Insignificant white space around a JSON text: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def trimmed(body: str | Column = "body") -> Column:
    """The body without surrounding JSON white space."""
    return F.btrim(_col(body), F.lit(JSON_WHITESPACE))


def _is_one_value(text: Column) -> Column:
    """The text is exactly one valid JSON value, with nothing after it."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def array_length(body: str | Column = "body") -> Column:
    """Element count when the trimmed body is a JSON array, else null."""
    t = trimmed(body)
    return F.when(t.startswith("[") & _is_one_value(t), F.json_array_length(t))


def is_json_null(body: str | Column = "body") -> Column:
    """The trimmed body is the JSON literal ``null`` (a missing body is not)."""
    return F.coalesce(trimmed(body) == "null", F.lit(False))


def is_json_array(body: str | Column = "body") -> Column:
    """The trimmed body is a JSON array (of any length)."""
    t = trimmed(body)
    return F.coalesce(t.startswith("["), F.lit(False)) & _is_one_value(t)


def body_kind(body: str | Column = "body") -> Column:
    """'array', 'null', 'object' or 'invalid' for the trimmed body."""
    t = trimmed(body)
    return (
        F.when(t == "null", F.lit("null"))
        .when(t.startswith("[") & _is_one_value(t), F.lit("array"))
        .when(t.startswith("{") & _is_one_value(t), F.lit("object"))
        .otherwise(F.lit("invalid"))
    )


def is_usable(status: str | Column = "status", body: str | Column = "body",
              null_ok: bool = True) -> Column:
    """Status 200 with an array body; with ``null_ok`` the literal ``null`` counts too."""
    ok = is_json_array(body)
    if null_ok:
        ok = ok | is_json_null(body)
    return F.coalesce(_col(status) == 200, F.lit(False)) & ok


# A text element that might read like an object, such as "{...}" in quotes.
_OBJECT_IN_QUOTES = r'[\[,]\s*"\s*\{'
# A number that Spark's JSON readers would write anew, such as 2019.50 or 1.0e3.
_REWRITTEN_NUMBER = r"[:,\[]\s*(-?[0-9]+[.eE]|-0)"
# Everything up to the next number outside quotes, then the number. Every match starts where the last one ended.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Stands before a number kept as text. It is no character that a text may hold.
NUMBER_MARK = "\ufdd0"


def mark_numbers(text: str | Column) -> Column:
    """A JSON text with every number as a string that starts with ``NUMBER_MARK``."""
    return F.regexp_replace(_col(text), F.lit(_NEXT_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))


def unmark_numbers(value: str | Column) -> Column:
    """A value read from a marked text, its numbers as they were written."""
    value = _col(value)
    nested = F.regexp_replace(value, F.lit(f'"{NUMBER_MARK}([^"]*)"'), F.lit("$1"))
    return F.when(value.startswith(NUMBER_MARK), F.substr(value, F.lit(2))).when(F.contains(value, F.lit(NUMBER_MARK)), nested).otherwise(value)


def object_elements(body: str | Column = "body") -> Column:
    """The objects of a JSON array as JSON texts; null stands for every other element.

    A text that reads like an object is none. Only where it stands beside an object that repeats a
    key can't the two be told apart.
    """
    t = trimmed(body)
    elements = F.from_json(t, T.ArrayType(T.StringType()))
    values = F.from_json(t, T.ArrayType(T.VariantType()))
    looks_like_one = F.transform(elements, lambda e: F.when(e.startswith("{"), e))
    is_one = F.transform(elements, lambda e, i: F.when(F.schema_of_variant(F.get(values, i)).startswith("OBJECT"), e))
    return F.when(t.rlike(_OBJECT_IN_QUOTES) & values.isNotNull(), is_one).otherwise(looks_like_one)


def body_records(body: str | Column = "body", record_schema: T.StructType = RAW_RECORD_SCHEMA) -> Column:
    """The array elements decoded as records of text fields.

    Values are the text in the body: numbers keep their digits (``2019.50``), JSON null and absent keys
    give null, nested values their JSON text. Unknown keys are ignored. An element that is no object,
    also a text that reads like one, gives a record of nulls and costs no other record.
    """
    def decoded(text: Column) -> Column:
        one_by_one = F.transform(object_elements(text), lambda element: F.from_json(element, record_schema))
        return F.coalesce(F.from_json(text, T.ArrayType(record_schema)), one_by_one)

    t = trimmed(body)
    exact = F.transform(decoded(mark_numbers(t)), lambda record: F.when(record.isNotNull(), F.struct(
        *[unmark_numbers(record[f]).alias(f) for f in record_schema.names])))
    return F.when(t.rlike(_REWRITTEN_NUMBER), exact).otherwise(decoded(t))
