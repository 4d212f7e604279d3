"""The saved table history grows batch by batch, never rewrites saved files and ignores reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableshift.operators import history as hist
from tableshift.sources import read_table
from tests.oracle import data_root, spark_rows


def _files(path):
    return {p.name: p.read_bytes() for p in path.rglob("*.parquet")}


@pytest.mark.parametrize("late_first", [False, True])
def test_batches_merged_one_by_one_equal_the_whole_history(spark, tmp_path, late_first):
    listing = read_table(spark, str(data_root() / "odd"), "table_listing")
    early = F.col("listed_at") < F.lit(dt.datetime(2025, 1, 7))
    path = tmp_path / "history"
    assert hist.upsert_history(listing.filter(~early if late_first else early), str(path))
    before = _files(path)
    assert hist.upsert_history(listing, str(path))
    assert not hist.upsert_history(listing, str(path))     # same listing again: nothing to do
    assert before.items() <= _files(path).items()
    got = spark_rows(hist.read_history(spark, str(path)))
    want = spark_rows(hist.table_history(listing))
    assert got == want


def test_batches_of_other_tables_with_equal_or_older_times_are_all_kept(spark, tmp_path):
    listing = read_table(spark, str(data_root() / "odd"), "table_listing")
    path = str(tmp_path / "history")
    part = F.pmod(F.xxhash64("database", "tableName"), F.lit(3))
    assert not hist.upsert_history(listing.limit(0), path)
    assert hist.read_history(spark, path).isEmpty()
    for k in (2, 0, 1):
        assert hist.upsert_history(listing.filter(part == k), path)
    assert spark_rows(hist.read_history(spark, path)) == spark_rows(hist.table_history(listing))
