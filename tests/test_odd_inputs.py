"""Payload edge cases, tables stored as folders, empty first batches and reject outputs."""

import os

import pytest
from pyspark.sql import functions as F

from strider import jobs, session
from strider.functions.json_fields import is_object, whole_number_value, with_parsed
from strider.sources.logs import distinct_records, read_table
from strider.streaming.alerts import WindowStore
from strider.streaming.views import RankingStore

# Payloads made up for the test.
PAYLOADS = {
    '{"id": 1}': 1, ' \n\t{"id": 2}\n': 2, '{"id": 3} trailing': None, '{"id": 4}}': None, '{"id": 5},{"id": 5}': None, '[{"id": 6}]': None,
    '{"id": 1.00000000001}': None, '{"id": "9007199254740993.0"}': 9007199254740993, '{"id": "12"}': 12, '{"id": 1.2e1}': 12, '{"id": 1.5}': None,
    '{"id": 9223372036854775807}': 9223372036854775807, '{"id": 9223372036854775808}': None, '{"id": ': None, "": None, '{"id": true}': None,
}


def test_payload_ids(spark):
    rows = with_parsed(spark.createDataFrame([(p,) for p in [*PAYLOADS, None]], "payload string"), "payload", ["id"])
    value = F.when(is_object(F.col("payload"), F.col("_j")), whole_number_value(F.col("_j.id")))
    found = {r.payload: r.id for r in rows.select("payload", value.alias("id")).collect()}
    assert found == {**PAYLOADS, None: None}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each stored as a folder of part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("view_log", "fix_log", "activity_log", "user_log", "loader_lines"):
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name).repartitionByRange(
            2, "log_offset" if name != "loader_lines" else "line_no").write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", ["view_stream_scan", "fix_stream_from_offsets", "enriched_view_stream"])
def test_streams_read_folders(spark, folders, job):
    single = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = getattr(jobs, job)(spark, folders)
    assert rows.count() == getattr(jobs, job)(spark, single).count() > 0


def test_stores_may_start_with_an_empty_batch(spark, folders):
    logs = [read_table(spark, folders, name) for name in ("view_log", "activity_log", "user_log", "fix_log")]
    rankings = RankingStore(spark, session.job_dir(spark, "empty-start"))
    windows = WindowStore(spark, session.job_dir(spark, "empty-start"))
    rankings.merge(*(log.limit(0) for log in logs[:3]), batch_id=0)
    windows.merge(logs[3].limit(0), 0)
    assert rankings.rankings().count() == 0 == windows.alerts().count()
    rankings.merge(*logs[:3], batch_id=1)
    windows.merge(logs[3], 1)
    assert rankings.rankings().count() > 0 < windows.alerts().count()


def test_rejects_are_written_once_per_record(spark, folders, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "job_dir", lambda spark, name: made.append(session.job_dir(spark, name)) or made[-1])
    for job, log, path in (("view_decode", "view_log", "records/rejected=true"), ("fix_decode", "fix_log", "records/rejected=true")):
        accepted = getattr(jobs, job)(spark, folders).count()
        rejects = spark.read.parquet(f"{made[-1]}/{path}")
        assert rejects.where("payload is not null and reason is null").count() == 0 < rejects.count()
        assert accepted + rejects.count() == distinct_records(read_table(spark, folders, log)).count()
    jobs.activity_table_current(spark, folders)
    rejects = spark.read.parquet(f"{made[-1]}/rejects")
    assert rejects.count() == distinct_records(rejects).count()
