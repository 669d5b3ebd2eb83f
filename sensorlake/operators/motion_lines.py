"""Validation of raw motion sensor lines.

Lines come from files directly under ``raw/{phone,watch}/{accel,gyro}/`` whose names do not
start with '.' or '_'; the folder gives the sensor tag, such as ``phone_gyro``. A line is
stripped; one with at most one character left is blank and skipped. Otherwise one trailing
';' is dropped and the rest split on ',' into exactly six stripped fields: usid an ASCII
integer within INT range, action any text, ts an ASCII integer within BIGINT range and x, y,
z decimal numbers or nan/inf/infinity. Every other non-blank line is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import numbers, text

# The four sensor folders and the tag each gives its records.
SENSOR_FOLDERS = {
    "raw/phone/accel/": "phone_accel",
    "raw/phone/gyro/": "phone_gyro",
    "raw/watch/accel/": "watch_accel",
    "raw/watch/gyro/": "watch_gyro",
}
_SENSOR_FILE = r"^raw/(phone|watch)/(accel|gyro)/[^/._][^/]*$"

# An ordinary line: no white space or signs before integers, and numbers that fit their types. Most lines are, and skip
# the rules for stripping and for special numbers.
_NUMBER = r"-?[0-9]{1,15}(?:\.[0-9]{1,15})?"
_ORDINARY = rf"^[0-9]{{1,9}},[!-+\--~]*+,[0-9]{{1,18}},{_NUMBER},{_NUMBER},{_NUMBER};?\z"

BLANK, REJECTED, RECORD = "blank", "rejected", "record"


def sensor_of_path(path: Column) -> Column:
    """Sensor tag of a file path, or NULL when the file is not a sensor data file."""
    device = F.regexp_extract(path, _SENSOR_FILE, 1)
    kind = F.regexp_extract(path, _SENSOR_FILE, 2)
    return F.when(path.rlike(_SENSOR_FILE), F.concat(device, F.lit("_"), kind))


def sensor_files(lines: DataFrame) -> DataFrame:
    """Lines of sensor data files only, with their ``sensor`` tag."""
    return lines.withColumn("sensor", sensor_of_path(F.col("path"))).where(F.col("sensor").isNotNull())


def classify(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (blank, rejected or record) and the typed fields of accepted lines.

    The frame keeps all its columns; usid, action, ts, x, y, z are NULL unless the line is
    a record. Each step is its own projection so that every regex runs once per line.
    """
    cols = lines.columns
    plain = F.col("_plain")
    df = lines.withColumn("_plain", F.coalesce(F.col("value").rlike(_ORDINARY), F.lit(False)))
    df = df.withColumn("_s", F.when(plain, F.col("value")).otherwise(text.strip(F.col("value"))))
    body = F.when(F.col("_s").endswith(";"), F.expr("substring(_s, 1, length(_s) - 1)")).otherwise(F.col("_s"))
    df = df.withColumn("_body", body)
    df = df.withColumn("_parts", F.split(F.when(plain, F.col("_body")).otherwise(text.strip_cells(F.col("_body"))), ",", -1))
    df = df.select(*cols, "_plain", "_s", (F.size("_parts") == 6).alias("_six"), *[F.get(F.col("_parts"), i).alias(f"_f{i}") for i in range(6)])
    f = [F.col(f"_f{i}") for i in range(6)]
    df = df.select(*cols, "_s", "_six",
                   F.when(plain | f[0].rlike(numbers.INT_TEXT), numbers.try_cast(f[0], "int")).alias("_usid"), f[1].alias("_action"),
                   F.when(plain | f[2].rlike(numbers.INT_TEXT), numbers.try_cast(f[2], "bigint")).alias("_ts"),
                   *[F.when(plain | f[i].rlike(numbers.FLOAT_TEXT), numbers.special_or_double(f[i])).alias(f"_{a}")
                     for i, a in zip((3, 4, 5), "xyz")])
    valid = (F.col("_six") & F.col("_usid").isNotNull() & F.col("_ts").isNotNull()
             & F.col("_x").isNotNull() & F.col("_y").isNotNull() & F.col("_z").isNotNull())
    kind = F.when(F.length("_s") <= 1, F.lit(BLANK)).when(valid, F.lit(RECORD)).otherwise(F.lit(REJECTED))
    df = df.withColumn("line_kind", kind)
    ok = F.col("line_kind") == RECORD
    out = [F.col(c) for c in cols] + [F.col("line_kind")] + \
        [F.when(ok, F.col(f"_{c}")).alias(c) for c in ("usid", "action", "ts", "x", "y", "z")]
    # Emitted through a one-row generator: a later filter on line_kind then stays above the
    # parsing instead of being rewritten into one condition that repeats every step.
    return df.select(F.inline(F.array(F.struct(*out))))


def motion_records(lines: DataFrame) -> DataFrame:
    """Accepted lines of sensor files as the seven typed motion columns (repeats kept)."""
    return (classify(sensor_files(lines)).where(F.col("line_kind") == RECORD)
            .select("sensor", "usid", "action", "ts", "x", "y", "z"))
