"""Segment names, borders and retention cutoffs on hand-written names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from logwarden.functions.names import retention_cutoff, segment_stem, segment_time_or_sentinel
from logwarden.operators import retention, segments

SENTINEL = datetime(3999, 12, 31)


def _times(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return [r.t for r in df.select(segment_time_or_sentinel("name").alias("t")).collect()]


def test_segment_time_reads_minutes_and_drops_seconds(spark):
    assert _times(spark, ["20240129130559.lgp", "20240129130000.lgx", "20240129130000.lgp\n"]) == [
        datetime(2024, 1, 29, 13, 5), datetime(2024, 1, 29, 13, 0), datetime(2024, 1, 29, 13, 0)]


def test_malformed_names_get_the_sentinel(spark):
    names = ["1Cv8.lgf", "a.b.lgp", "foolgp", "", "junk.lgp", "20241329000000.lgp",
             "20240230000000.lgp", "x.lgp.lgp", "20240101000000.LGP", "20240101000000.txt"]
    assert _times(spark, names) == [SENTINEL] * len(names)


def test_stems_and_cutoffs(spark):
    df = spark.createDataFrame([("20240130110000.lgp", datetime(2024, 1, 30, 11)),
                                ("20240301000000.lgp", datetime(2024, 3, 1))],
                               "name string, t timestamp_ntz")
    rows = df.select(segment_stem("name").alias("s"), retention_cutoff("t", 20).alias("c20"),
                     retention_cutoff("t", 1).alias("c1")).collect()
    assert rows[0].s == "20240130110000" and rows[0].c20 == "20240110230000.lgp"
    assert rows[1].c1 == "20240229230000.lgp"


def _log(spark, names, source="main"):
    rows = [(i, datetime(2024, 1, 1), "u", "pc", "app", 1, "e", "", "", 1, "", n, source)
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "id bigint, event_time timestamp_ntz, user_name string, "
                                 "computer string, application string, connection bigint, "
                                 "event string, metadata string, data_presentation string, "
                                 "session bigint, data string, file_name string, source string")


def test_retention_deletes_by_segment_name_from_the_border(spark):
    log = _log(spark, ["20240110000000.lgp", "20240110220000.lgp", "20240110230000.lgp",
                       "20240111000000.lgp", "20240130110000.lgp", "junk.lgp"])
    gone = sorted(r.file_name for r in retention.expired_rows(log, 20).collect())
    assert gone == ["20240110000000.lgp", "20240110220000.lgp"]
    kept = retention.retention_survivors(log, 20)
    assert kept.count() + len(gone) == log.count()


def test_border_ignores_malformed_names_and_empty_source_loses_nothing(spark):
    log = _log(spark, ["20240101000000.lgp", "a.b.lgp", "x.lgp.lgp"]).unionByName(
        _log(spark, ["junk.lgp"], source="other"))
    border = {r.source: r.border_file for r in segments.file_border(log).collect()}
    assert border == {"main": "20240101000000.lgp", "other": None}
    assert retention.expired_rows(log).filter(F.col("source") == "other").count() == 0


def _files(spark, names, source="main"):
    rows = [(f"/logs/{source}/{n}", source, n, 10 if "20240104" not in n else 0,
             datetime(2024, 1, 5)) for n in names]
    return spark.createDataFrame(rows, "path string, source string, name string, length bigint, "
                                 "modification_time timestamp_ntz")


def test_archive_selection_and_members(spark):
    files = _files(spark, ["20240101000000.lgp", "20240101000000.lgx", "20240102000000.lgp",
                           "20240103000000.lgp", "20240103000000.lgx", "20240104000000.lgp",
                           "1Cv8.lgf", "20231231000000.lgx"])
    log = _log(spark, ["20240103000000.lgp"])
    sealed = segments.sealed_segments(log, files)
    manifest = {r.segment: (r.archive_name, list(r.members))
                for r in segments.archive_manifest(sealed, files).collect()}
    assert manifest == {
        "20240101000000.lgp": ("main_20240101000000.zip",
                               ["20240101000000.lgx", "20240101000000.lgp", "1Cv8.lgf"]),
        "20240102000000.lgp": ("main_20240102000000.zip", ["20240102000000.lgp", "1Cv8.lgf"])}
    lag = segments.ingest_lag(log, files).collect()[0]
    assert lag.lagging and lag.newest_time == datetime(2024, 1, 4)
    superseded = {r.name: r.fully_loaded for r in segments.superseded_segments(log, files).collect()}
    assert superseded == {"20240101000000.lgp": True, "20240102000000.lgp": True,
                          "20240103000000.lgp": False}
    assert [r.name for r in segments.orphan_index_files(files).collect()] == ["20231231000000.lgx"]


def test_segment_gaps_use_the_most_common_step(spark):
    # Made-up listing: hourly segments with 03:00 missing, plus index files that do not count.
    hours = [0, 1, 2, 4, 5, 6]
    names = [f"202401010{h}0000.lgp" for h in hours] + ["20240101000000.lgx", "20240101090000.lgx"]
    gaps = segments.segment_gaps(_files(spark, names)).collect()
    assert [(g.after_time.hour, g.before_time.hour, g.gap_s) for g in gaps] == [(2, 4, 7200)]
    # Steps of 1 h and 2 h occur equally often: the smaller one is the step.
    tie = segments.segment_gaps(_files(spark, [f"202401010{h}0000.lgp" for h in [0, 1, 3, 5, 6]]))
    assert sorted((g.after_time.hour, g.gap_s) for g in tie.collect()) == [(1, 7200), (3, 7200)]
