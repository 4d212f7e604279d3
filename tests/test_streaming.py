"""Streams reach the batch result, also when stopped and resumed from their checkpoint."""

import shutil

import pyarrow.parquet as pq
import pytest
from tableshift.streaming import jobs as S
from tableshift.streaming import streaming_sql as Q
from tests.oracle import assert_same, data_root

CASES = [
    ("grant_stream_current_grants", S.grant_stream_current_grants, Q.GRANT_STREAM_CURRENT_GRANTS),
    ("access_decision_stream", S.access_decision_stream, Q.ACCESS_DECISION_STREAM),
    ("file_listing_stream_detail", S.file_listing_stream_detail, Q.FILE_LISTING_STREAM_DETAIL),
    ("grant_audit_stream", S.grant_audit_stream, Q.GRANT_AUDIT_STREAM),
    ("grant_events_per_day_stream", S.grant_events_per_day_stream, Q.GRANT_EVENTS_PER_DAY_STREAM),
]

LOGS = {"grant_stream_current_grants": "grant_log", "access_decision_stream": "access_requests",
        "file_listing_stream_detail": "data_files", "grant_audit_stream": "grant_log",
        "grant_events_per_day_stream": "grant_log"}
ORDER = {"grant_log": "ingested_at", "access_requests": "ts", "data_files": "path"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_final_result_matches_sql(spark, name, job, sql):
    root = data_root() / "sf0.01"
    assert_same(job(spark, str(root)), sql, root)


def _split_export(src_root, dst_dir, name, parts):
    """Write an export as ``parts`` Parquet files in arrival order (made from the test tables)."""
    table = pq.read_table(f"{src_root}/{name}.parquet").sort_by(ORDER[name])
    n = table.num_rows
    dst_dir.mkdir(parents=True)
    files = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        f = dst_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), f)
        files.append(f)
    return files


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_resume_from_checkpoint(spark, name, job, sql, tmp_path):
    """Process the first half of the log, stop, add the rest, resume: same final result."""
    src = data_root() / "odd"
    log = LOGS[name]
    parts = _split_export(src, tmp_path / "staged", log, 4)
    live = tmp_path / "live"
    live.mkdir()
    for t in ["schema_listing", "table_listing", "dest_listing", "data_files", "ext_locations", "memberships",
              "grant_log", "ownership_log", "access_requests"]:
        if t != log:
            shutil.copy(src / f"{t}.parquet", live / f"{t}.parquet")
    (live / f"{log}.parquet").mkdir()
    work = str(tmp_path / "work")
    for p in parts[:2]:
        shutil.copy(p, live / f"{log}.parquet" / p.name)
    job(spark, str(live), work=work)
    for p in parts[2:]:
        shutil.copy(p, live / f"{log}.parquet" / p.name)
    final = job(spark, str(live), work=work)
    assert_same(final, sql, src)


def test_replayed_batch_is_not_added_twice(spark, tmp_path):
    import datetime as dt

    from tableshift.streaming.io import add_by_key
    t = dt.datetime(2024, 5, 1)
    part = spark.createDataFrame([("d", "a", 2, 10, t), ("d", "b", 1, 5, t)],
                                 "database string, tableName string, num_files long, size_bytes long, "
                                 "last_modified timestamp_ntz")
    path = str(tmp_path / "detail")
    keys = ["database", "tableName"]
    add_by_key(spark, path, part, keys, 0, 4)
    add_by_key(spark, path, part.filter("tableName = 'a'"), keys, 1, 4)
    add_by_key(spark, path, part.filter("tableName = 'a'"), keys, 1, 4)   # replay of batch 1
    got = {r.tableName: (r.num_files, r.size_bytes, r.last_batch) for r in spark.read.parquet(path).collect()}
    assert got == {"a": (4, 20, 1), "b": (1, 5, 0)}
