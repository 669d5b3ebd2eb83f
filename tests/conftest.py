import math
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from sensorlake.config import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def root():
    return data_root()


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v + 1e-9, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, limit=5):
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        missing = list((e - a).elements())[:limit]
        extra = list((a - e).elements())[:limit]
        raise AssertionError(f"{sum((e - a).values())} expected rows missing, e.g. {missing}; "
                             f"{sum((a - e).values())} unexpected rows, e.g. {extra}")
