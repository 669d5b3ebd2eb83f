"""Decoding broker messages of the motion and weather topics into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from .. import schemas
from ..functions import json, numbers, text


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages whose topic is exactly ``topic`` (case matters)."""
    return messages.where(F.col("topic") == topic)


def with_fields(messages: DataFrame, names: list[str], keep_malformed: bool = False) -> DataFrame:
    """Well-formed messages with ``_obj``: the named top-level fields as JSON text. Malformed ones are
    left out or, with ``keep_malformed``, have a NULL ``_obj``."""
    return json.explode_objects(messages, "payload", json.string_fields(names), "_obj", keep_malformed)


def _typed(objects: DataFrame, keep: tuple, schema: T.StructType) -> DataFrame:
    """The fields of ``_obj`` by the types of ``schema``. Each step is its own projection, so that no text is
    unquoted or stripped more than once and the generated methods stay small enough to be compiled."""
    kept = objects.select(*keep).columns
    texts = objects.select(*keep, *[numbers.unquote_special(F.col("_obj")[f.name]).alias(f.name) for f in schema])
    stripped = texts.select(*kept, *[F.col(f.name) if f.dataType == schemas.S else text.strip(F.col(f.name)).alias(f.name) for f in schema])
    return stripped.select(*kept, *[_CONVERT[f.dataType](F.col(f.name)).alias(f.name) for f in schema])


_CONVERT = {schemas.S: lambda c: c, schemas.I: numbers.json_int, schemas.L: numbers.json_bigint, schemas.D: numbers.json_double}


def decode_motion(messages: DataFrame, keep: tuple = (), keep_malformed: bool = False) -> DataFrame:
    """Well-formed motion messages as the seven typed motion columns.

    Absent keys and JSON nulls give NULL; numbers written as strings convert; fractions in the
    integer fields truncate toward zero; NaN and Infinity tokens are doubles; values that do
    not convert are NULL; other keys are ignored. ``keep`` names input columns to carry along.
    """
    return _typed(with_fields(messages, schemas.MOTION_COLUMNS, keep_malformed), keep, schemas.MOTION)


def decode_weather(messages: DataFrame, keep: tuple = (), keep_malformed: bool = False) -> DataFrame:
    """Well-formed weather messages as the eleven typed weather columns (same rules as motion;
    an empty object gives an all-NULL row)."""
    return _typed(with_fields(messages, schemas.WEATHER_COLUMNS, keep_malformed), keep, schemas.WEATHER)


DECODED, MALFORMED = "decoded", "malformed"


def sort_out(messages: DataFrame, decode) -> DataFrame:
    """Every message parsed once: its ``kind`` (decoded or malformed), the columns of ``decode`` and, for
    malformed messages, where they were found and their payload. Written by ``kind``, the two stay apart."""
    bad = F.col("_obj").isNull()
    found = [F.when(bad, F.col(c)).alias(f"bad_{c}") for c in ("topic", "part_no", "msg_offset", "payload")]
    return decode(messages, keep=(F.when(bad, MALFORMED).otherwise(DECODED).alias("kind"), *found), keep_malformed=True)


def read_sorted(rows: DataFrame, path: str, kind: str = DECODED) -> DataFrame:
    """The decoded or the malformed messages of a folder to which ``rows``, made by ``sort_out``, were written."""
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("kind") == kind)
    bad = [c for c in rows.columns if c.startswith("bad_")]
    if kind == MALFORMED:
        return stored.select(*[F.col(c).alias(c.removeprefix("bad_")) for c in bad])
    return stored.drop("kind", *bad)


def malformed(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object."""
    return json.malformed_rows(messages, "payload")


def motion_messages(messages: DataFrame) -> DataFrame:
    """Decoded motion rows of topic smart with their arrival time."""
    return decode_motion(of_topic(messages, schemas.MOTION_TOPIC), keep=("arrival_time",))


def weather_messages(messages: DataFrame) -> DataFrame:
    """Decoded weather rows of topic aemet with their arrival time."""
    return decode_weather(of_topic(messages, schemas.WEATHER_TOPIC), keep=("arrival_time",))
