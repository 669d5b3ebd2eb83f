"""Strict decoding of message payloads that should each hold one JSON object.

A payload is well-formed when its bytes are valid UTF-8 and the text is exactly one JSON
object with optional white space around it; NaN, Infinity and -Infinity are accepted as
number tokens. Spark's JSON reader stops after the first value and ignores what follows, so
the text is wrapped in an array, followed by an end mark that holds the text's own hash. The mark must
come out as the second of two elements. Trailing text fails the parse, closes the array early or adds
elements, and no text can hold its own hash to pass for the mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Reader options: standard JSON except the non-numeric number tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                "allowUnquotedFieldNames": "false", "allowComments": "false",
                "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false",
                "allowUnquotedControlChars": "false"}


def payload_text(payload: Column) -> Column:
    """Payload bytes as text (invalid bytes become U+FFFD; check ``is_valid_utf8`` first)."""
    return payload.cast("string")


_STRING = r'"(?:[^"\\]++|\\.)*+"'


def plain_ending(text: Column) -> Column:
    """Whether ``text`` ends with an object and has no number token but the three allowed ones; Spark's
    reader also takes +Infinity, +INF and -INF. Strings are removed only from texts that may hold those."""
    suspect = text.contains("+I") | text.contains("-INF")
    tokens = F.regexp_replace(text, _STRING, "")
    allowed = ~(tokens.contains("+I") | tokens.contains("-INF"))
    return F.rtrim(text, F.lit(" \t\r\n")).endswith("}") & F.when(suspect, allowed).otherwise(F.lit(True))


_END = "_end"


def _end_mark(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_wrapped(payload: Column, element_type: T.DataType) -> Column:
    """The payload and its end mark as an array of ``element_type``, NULL when unparseable."""
    if isinstance(element_type, T.StructType):
        element_type = T.StructType([*element_type.fields, T.StructField(_END, T.StringType())])
    wrapped = F.concat(F.lit("["), payload_text(payload), F.lit(f',{{"{_END}":"'), _end_mark(payload), F.lit('"}]'))
    return F.from_json(wrapped, T.ArrayType(element_type), JSON_OPTIONS)


def single_object(arr: Column, payload: Column) -> Column:
    """``arr`` (from ``parse_wrapped``) when the payload is valid UTF-8 holding exactly one
    object, else NULL. Exploding it yields the object once, or drops a malformed message."""
    ok = F.is_valid_utf8(payload) & (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & (F.get(arr, 1)[_END] == _end_mark(payload)) \
        & plain_ending(payload_text(payload))
    return F.when(ok, F.slice(arr, 1, 1))


def explode_objects(df: DataFrame, payload: str, element_type: T.DataType, alias: str,
                    keep_malformed: bool = False) -> DataFrame:
    """Keep the rows of ``df`` whose payload is one JSON object, adding it as ``alias``; with
    ``keep_malformed`` the other rows stay too, with NULL there.

    The payload is parsed once, in its own projection; the object is then emitted by a
    generator, so no filter repeats the parse.
    """
    cols = df.columns
    parsed = df.withColumn("_arr", parse_wrapped(F.col(payload), element_type))
    explode = F.explode_outer if keep_malformed else F.explode
    return parsed.select(*cols, explode(single_object(F.col("_arr"), F.col(payload))).alias(alias))


def malformed_rows(df: DataFrame, payload: str) -> DataFrame:
    """Keep the rows of ``df`` whose payload is not one JSON object (parsed once, as above)."""
    cols = df.columns
    parsed = df.withColumn("_arr", parse_wrapped(F.col(payload), T.StructType([])))
    bad = single_object(F.col("_arr"), F.col(payload)).isNull()
    return parsed.select(*cols, F.explode(F.when(bad, F.array(F.lit(True)))).alias("_bad")).drop("_bad")


def string_fields(names: list[str]) -> T.StructType:
    """Struct of STRING fields: each value is read as its JSON text, so numbers stay exact."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# All top-level fields of an object, values as JSON text.
MAP = T.MapType(T.StringType(), T.StringType())


def first_object(payload: Column, element_type: T.DataType) -> Column:
    """The payload's object read as ``element_type``, or NULL for a malformed payload.

    A column expression for ad-hoc use; the jobs use ``explode_objects`` and
    ``malformed_rows``, which parse each payload only once.
    """
    return F.get(single_object(parse_wrapped(payload, element_type), payload), 0)


def sorted_keys(obj: Column) -> Column:
    """Sorted distinct key names of a decoded object map (code point order)."""
    return F.array_sort(F.array_distinct(F.map_keys(obj)))


def object_keys(payload: Column) -> Column:
    """Sorted distinct top-level key names of a well-formed payload, else NULL."""
    return sorted_keys(first_object(payload, MAP))


def to_message(cols: list[str]) -> Column:
    """One JSON object per row with every named column as a key, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
