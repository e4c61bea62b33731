"""Log directories on disk: archiving with removal, the way back, and listings."""

from __future__ import annotations

import os
import zipfile
from logwarden.sources.directories import LogDirectories

FILES = "path string, source string, name string, content binary"


def _made_up(spark):
    """Files and a log made up for the test: one source can be archived, one has no catalogue file, one no border."""
    def files(source, catalogue=True):
        named = {"20240101000000.lgp": b"first " * 500, "20240101000000.lgx": b"index", "20240102000000.lgp": b"",
                 "20240103000000.lgp": b"border", "20240104000000.lgp": b"ahead", "20231231000000.lgx": b"orphan", "backup.lgp": b"?"}
        if catalogue:
            named["1Cv8.lgf"] = b"catalogue of " + source.encode()
        return [(f"/{source}/{n}", source, n, bytearray(c)) for n, c in named.items()]

    listing = spark.createDataFrame([*files("База_1 x"), *files("bare", catalogue=False), *files("idle"),
                                     ("/я/20240101000000.lgp", "База_1 x", "20240101000000.lgp", bytearray(b"a second path"))], FILES)
    log = spark.createDataFrame([("База_1 x", "20240103000000.lgp"), ("bare", "20240103000000.lgp")], "source string, file_name string")
    return listing, log


def _names(df):
    return {(r.source, r.name) for r in df.collect()}


def test_a_file_that_changed_since_it_was_archived_stays(spark, workdir):
    files, log = _made_up(spark)
    directories = LogDirectories(files)
    os.mkdir(f"{workdir}/zips")
    with zipfile.ZipFile(f"{workdir}/zips/a.zip", "w") as archive:
        archive.writestr("20240101000000.lgp", b"other bytes")
        archive.writestr("20240101000000.lgx", b"index")
    asked = spark.createDataFrame([("idle", n, "a.zip") for n in ("20240101000000.lgp", "20240101000000.lgx")],
                                  "source string, name string, archive_name string")
    got = {r.name: r.removed for r in directories.remove_archived(asked, f"{workdir}/zips").collect()}
    assert got == {"20240101000000.lgp": False, "20240101000000.lgx": True}
