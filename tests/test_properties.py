"""Property checks against Python's own csv reader and str.strip, on generated text."""

import csv
import json
import re
import io

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from sensorlake.functions import csv as spark_csv, text

CELL_CHARS = st.sampled_from(list('ab ,"x1\t'))
cells = st.lists(st.text(CELL_CHARS, max_size=6), min_size=1, max_size=6)


def python_row(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line))) if line else [""]


def render(row: list[str], quote_mask: int) -> str:
    out = []
    for i, c in enumerate(row):
        if (quote_mask >> i) & 1 or "," in c or '"' in c:
            out.append('"' + c.replace('"', '""') + '"')
        else:
            out.append(c)
    return ",".join(out)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cells, st.integers(0, 63)), min_size=40, max_size=40))
def test_cells_match_python_csv(spark, rows):
    lines = [render(r, m) for r, m in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["c"] for r in df.select("i", spark_csv.cells(F.col("line")).alias("c")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_row(line), line


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from(list("a ;\t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　​é")), max_size=8),
                min_size=40, max_size=40))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["s"] for r in df.select("i", text.strip(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == v.strip(), repr(v)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from(list('a,"')), max_size=10), min_size=40, max_size=40))
def test_cells_of_any_line_match_python_csv(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["c"] for r in df.select("i", spark_csv.cells(F.col("line")).alias("c")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_row(line), line


# A plain-Python statement of the motion line rules, used as the model.
_INT = re.compile(r"[-+]?[0-9]+")
_FLOAT = re.compile(r"[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)", re.IGNORECASE)


def model_line(line: str):
    s = line.strip()
    if len(s) <= 1:
        return "blank", None
    if s.endswith(";"):
        s = s[:-1]
    f = [p.strip() for p in s.split(",")]
    if len(f) != 6:
        return "rejected", None
    if not (_INT.fullmatch(f[0]) and _INT.fullmatch(f[2]) and all(_FLOAT.fullmatch(v) for v in f[3:])):
        return "rejected", None
    usid, ts = int(f[0]), int(f[2])
    if not (-2**31 <= usid < 2**31 and -2**63 <= ts < 2**63):
        return "rejected", None
    return "record", (usid, f[1], ts, *[float(v) for v in f[3:]])


TOKENS = st.sampled_from(["1600", "+7", "-3", "3000000000", "9223372036854775808", "1.5", ".5", "5.", "1e-3",
                          "NaN", "-inf", "Infinity", "1.5d", "0x1p3", "", " 2 ", "A", "é", "1_0", "--1", "e5"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(TOKENS, min_size=4, max_size=7), st.sampled_from(["", ";", ";;", " ;\r"])),
                min_size=60, max_size=60))
def test_motion_lines_match_model(spark, drawn):
    from sensorlake import schemas
    from sensorlake.operators import motion_lines as ml
    lines = [",".join(fields) + end for fields, end in drawn]
    df = spark.createDataFrame([("raw/phone/accel/a.txt", i, v) for i, v in enumerate(lines)], schemas.LINES)
    got = {r["line_no"]: r for r in ml.classify(df).collect()}
    for i, line in enumerate(lines):
        kind, values = model_line(line)
        r = got[i]
        assert r["line_kind"] == kind, line
        if values:
            actual = (r["usid"], r["action"], r["ts"], r["x"], r["y"], r["z"])
            assert all((a == b) or (a != a and b != b) for a, b in zip(actual, values)), (line, actual)


# A plain-Python statement of the weather number rule, used as the model.
_PREFIX = re.compile(r"[-+]?[0-9]*\.?[0-9]+")
_DOTTED = re.compile(r"[-+]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")
_SENTINELS = {"", "null", "none", "nan", "-", "varias"}


def model_number(cell: str):
    s = cell.strip()
    if s.lower() in _SENTINELS:
        return None
    s = s.replace(",", ".")
    if "." in s and _DOTTED.fullmatch(s):
        return float(s)
    if "." not in s and _INT.fullmatch(s):
        return float(int(s))
    m = _PREFIX.match(s)
    return float(m.group()) if m else None


NUMBER_CHARS = st.sampled_from(list("0123456789,.-+eEaI p"))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(NUMBER_CHARS, max_size=7), min_size=60, max_size=60))
def test_weather_numbers_match_model(spark, cells):
    from sensorlake.functions import numbers
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["v"] for r in df.select("i", numbers.weather_number(text.clean_text(F.col("c"))).alias("v")).collect()}
    for i, c in enumerate(cells):
        assert got[i] == model_number(c), repr(c)


VALUES = st.sampled_from(['1', '-2.5', '1e3', 'NaN', 'Infinity', '-Infinity', '"7"', '"a"', 'null', 'true',
                          '[1]', '{"n": 1}', '01', '1.', '+1', "'q'", '"\\u00e9"', '2E-2', '-0'])
KEYS = st.sampled_from(['x', 'usid', 'x', 'meta', 'é'])
TAILS = st.sampled_from(['', ' ', '\n', ' x', '}', ',{}', '  \t', ']', '] x', '],[{}'])


def model_payload(text_: str):
    """Python's json reader: one object, NaN and Infinity allowed, nothing after it."""
    try:
        obj = json.loads(text_)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(st.tuples(KEYS, VALUES), max_size=4), TAILS, st.booleans()),
                min_size=40, max_size=40))
def test_payloads_match_python_json(spark, drawn):
    from sensorlake import schemas
    from sensorlake.operators import messages as msg
    texts = []
    for pairs, tail, truncate in drawn:
        body = "{" + ", ".join(f'"{k}": {v}' for k, v in pairs) + "}" + tail
        texts.append(body[:-1] if truncate else body)
    rows = [("smart", 0, i, None, t.encode()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    decoded = {r["msg_offset"]: r for r in msg.decode_motion(df, keep=("msg_offset",)).collect()}
    for i, t in enumerate(texts):
        obj = model_payload(t)
        assert (i in decoded) == (obj is not None), t
        if obj is not None and isinstance(obj.get("x"), float):
            x = decoded[i]["x"]
            assert x == obj["x"] or (x != x and obj["x"] != obj["x"]), t
