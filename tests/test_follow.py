"""Motion files that grow between runs, and the cap on ingestion. The sensor lines are made up for the tests."""

import tempfile
from pathlib import Path

import pytest

from sensorlake import schemas
from sensorlake.operators import messages as msg
from sensorlake.plans import follow, ingest
from sensorlake.sinks import runs


def line(n):
    return f"1600,A,{n},1.5,é,3;\n" if n % 5 == 0 else f"1600,A,{n},1.5,2,3;\n"  # every fifth is no record


def published(spark, target):
    return sorted(r["ts"] for r in msg.decode_motion(follow.published_messages(spark, target)).collect())


def test_each_completed_line_is_published_once(spark, monkeypatch):
    root, target = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    folder = Path(root, "raw/phone/accel")
    folder.mkdir(parents=True)
    first, other = folder / "a.txt", folder / "b.txt"

    def run():
        rows = follow.follow_motion_files(spark, root, target).collect()
        last = max(r["run"] for r in rows)
        return {r["path"][-5:]: (r["records"], r["read_to"]) for r in rows if r["run"] == last}

    text = "".join(map(line, range(1, 9)))
    first.write_bytes(text.encode() + b"1600,A,9,1.")
    other.write_bytes(b"1600,A,100,1,2,3")
    assert run() == {"a.txt": (7, len(text.encode())), "b.txt": (0, 0)}
    assert run() == {"a.txt": (0, len(text.encode())), "b.txt": (0, 0)}  # nothing new
    text += "".join(map(line, range(9, 12)))
    first.write_bytes(text.encode())
    with monkeypatch.context() as stopped:
        stopped.setattr(runs.fs, "create_once", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            run()
    assert run() == {"a.txt": (2, len(text.encode())), "b.txt": (0, 0)}
    other.write_bytes(b"1600,A,100,1,2,3\r\n")
    assert run() == {"a.txt": (0, len(text.encode())), "b.txt": (1, 18)}
    assert published(spark, target) == [1, 2, 3, 4, 6, 7, 8, 9, 11, 100]


def test_folder_without_sensor_files(spark):
    assert follow.follow_motion_files(spark, tempfile.mkdtemp(dir="/tmp")).collect() == []


def test_small_caps_leave_most_files_unread(spark, monkeypatch):
    folder = tempfile.mkdtemp(dir="/tmp")
    rows = [("raw/phone/accel/a.txt", n, f"1600,A,{n},1,2,3;") for n in range(320)]
    spark.createDataFrame(rows, schemas.LINES).repartition(32).write.parquet(f"{folder}/motion_lines.parquet")
    seen = []
    groups = ingest._file_groups
    monkeypatch.setattr(ingest, "_file_groups", lambda *a: (seen.append(len(g.inputFiles())) or g for g in groups(*a)))
    for cap, expected, opened in ((15, 15, [1, 2]), (320, 320, [1, 2, 4, 8, 16, 1]), (999, 320, [1, 2, 4, 8, 16, 1]), (0, 0, [1])):
        assert ingest.capped_ingest_motion(spark, folder, cap).count() == expected
        assert seen == opened
        seen.clear()
