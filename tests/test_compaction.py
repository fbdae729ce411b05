"""Merging small lake files keeps every row, also when a run stops in the middle."""

import pytest

from meterline.plans import jobs
from meterline.sources import compaction
from meterline.sources.compaction import compact_lake


@pytest.fixture()
def lake(spark, odd_dir, scratch):
    rows = jobs.lake_scan(spark, odd_dir)
    rows.repartition(6).write.partitionBy("source_month").parquet(f"{scratch}/lake")
    return f"{scratch}/lake", f"{scratch}/journal", rows


def same_rows(spark, path, rows):
    now = spark.read.parquet(path).select(rows.columns)
    return now.exceptAll(rows).isEmpty() and rows.exceptAll(now).isEmpty()


@pytest.mark.parametrize("target_rows", [20, 1_000_000])
def test_months_get_the_wanted_number_of_files(spark, lake, target_rows):
    path, journal, rows = lake
    found = {r.source_month: r for r in compact_lake(spark, path, journal, target_rows).collect()}
    assert {m: r.trip_rows for m, r in found.items()} == {r.source_month: r["count"] for r in rows.groupBy("source_month").count().collect()}
    for r in found.values():
        assert r.files_after == min(r.files_before, -(-r.trip_rows // target_rows))
    if all(r.files_after < r.files_before for r in found.values()):
        files = spark.read.parquet(path).groupBy("_metadata.file_path").count()
        assert files.where(f"count > 2 * {target_rows}").isEmpty()
    assert same_rows(spark, path, rows)
    names = set(spark.read.parquet(path).inputFiles())
    again = compact_lake(spark, path, journal, target_rows)
    assert again.where("files_before <> files_after").isEmpty() and names == set(spark.read.parquet(path).inputFiles())


def test_a_stopped_run_is_completed(spark, lake, monkeypatch):
    path, journal, rows = lake
    plain = compaction.replace_partitions

    def stop(frame, target):
        # Only one row of the first month has arrived when the run stops.
        plain(frame.orderBy("source_month").limit(1), target)
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "replace_partitions", stop)
        with pytest.raises(OSError):
            compact_lake(spark, path, journal)
    assert not same_rows(spark, path, rows)
    compact_lake(spark, path, journal)
    assert same_rows(spark, path, rows)


def test_changed_rows_never_replace_the_lake(spark, lake, monkeypatch):
    path, journal, rows = lake
    plain = compaction._fingerprints
    monkeypatch.setattr(compaction, "_fingerprints", lambda frame: plain(frame.limit(5) if "file_number" in frame.columns else frame))
    with pytest.raises(RuntimeError):
        compact_lake(spark, path, journal)
    assert same_rows(spark, path, rows)
