"""Loading text files gives the same offsets however the files are divided for reading."""

import random

import pytest

from strider.plans.loader import KEYED_LOGS, LOAD_ORDER, load_text_files


@pytest.fixture(scope="module")
def loads(tmp_path_factory):
    """Made up for the test: odd line ends, blank lines, a byte-order mark, missing keys and an empty file."""
    rng, folder, expected = random.Random(2), tmp_path_factory.mktemp("loads"), {log: [] for log in LOAD_ORDER}
    for load in ("load-10", "load-9", "load +é %41", "Load-1"):
        (folder / load).mkdir()
    for load in sorted(("load-10", "load-9", "load +é %41", "Load-1"), key=str.encode):
        for log in LOAD_ORDER:
            lines = []
            for k in range(0 if (load, log) == ("load-9", "users") else 200):
                key = f"{k}|" if log in KEYED_LOGS else ""
                line = rng.choice([f'{key}{{"n": "{"x" * rng.randint(0, 30)}|é\\u2028 \u2028 \x0b"}}', "  ", "\r", "", "no separator", f"{key}a\rb"])
                lines.append(line + rng.choice(["", "\r"]))
                text = line.removesuffix("\r") if lines[-1] == line else line
                if text.strip(" \t\n\x0b\f\r") and (not key or "|" in text):
                    expected[log].append((load, *((text.split("|", 1)) if key else (None, text))))
            text = ("\ufeff" if log == "users" else "") + "\n".join(lines)
            (folder / load / f"{log}.json").write_bytes(text.encode())
    return str(folder), [(log, k, *row) for log, rows in expected.items() for k, row in enumerate(rows)]


@pytest.mark.parametrize("part_bytes", ["300", "128m"])
def test_offsets_have_no_gaps(spark, loads, tmp_path, part_bytes):
    folder, expected = loads
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        found = load_text_files(spark, folder, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).where("line not like 'no separator%'").count() == 0
