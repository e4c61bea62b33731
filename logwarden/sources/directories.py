"""Working copies of the log directories: written, listed and pruned by the same run.

Some tools need the log as files in a folder per source.  ``LogDirectories`` lays
stored files out that way in a new folder of its own.  It removes files only from
there, so no path from a table or an argument is ever deleted.
"""

from __future__ import annotations

import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import new_workdir
from logwarden.sources.listing import filesystem, list_folders, source_folders
from logwarden.sources.storage import materialize


class LogDirectories:
    """One folder per source below a new folder, holding the files of a listing with ``content``.

    Of rows with equal source and name the one with the smallest path is written.
    Names that are no plain file names are refused.
    """

    def __init__(self, files: DataFrame):
        self.spark: SparkSession = files.sparkSession
        self.root = new_workdir(self.spark, "log-directories")
        root = self.root

        def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fs, base = filesystem(root)
            for b in batches:
                for source, name, content in zip(b["source"], b["name"], b["content"]):
                    if "/" in name or name in ("", ".", ".."):
                        raise ValueError(f"not a file name: {name!r}")
                    folder = f"{base}/{quote(source, safe=' ')}"
                    fs.create_dir(folder, recursive=True)
                    tmp = f"{base}/_tmp-{uuid.uuid4().hex}"
                    with fs.open_output_stream(tmp) as fh:
                        fh.write(content)
                    fs.move(tmp, f"{folder}/{name}")
                yield b[["source", "name"]]

        once = files.groupBy("source", "name").agg(F.min("path").alias("path")).select("path")
        contents = files.join(once, "path", "left_semi").select("source", "name", "content")
        materialize(contents.mapInPandas(write, "source string, name string"), "written-files")

    def listing(self) -> DataFrame:
        """The files that are there now."""
        return list_folders(source_folders(self.spark, self.root))

    def remove_archived(self, archived: DataFrame, archive_dir: str) -> DataFrame:
        """Removes files whose bytes a published archive holds; returns (source, name, archive_name, removed).

        ``archived`` gives source, name and archive_name.  Length and checksum of each file
        are compared with the archive's entry first, so a file that changed since it was
        archived stays.  A task that is run again takes a missing file as removed.
        """
        root = self.root

        def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fs, base = filesystem(root)
            archives, folder = filesystem(archive_dir)
            for b in batches:
                gone = []
                for source, name, archive_name in zip(b["source"], b["name"], b["archive_name"]):
                    with archives.open_input_file(f"{folder}/{archive_name}") as fh, zipfile.ZipFile(fh) as archive:
                        entry = archive.getinfo(name)
                    path = f"{base}/{quote(source, safe=' ')}/{name}"
                    there = fs.get_file_info(path).is_file
                    if there:
                        size = crc = 0
                        with fs.open_input_stream(path) as fh:
                            while chunk := fh.read(1 << 20):
                                size, crc = size + len(chunk), zlib.crc32(chunk, crc)
                        if (size, crc) == (entry.file_size, entry.CRC):
                            fs.delete_file(path)
                            there = False
                    gone.append(not there)
                yield b.assign(removed=gone)

        tasks = self.spark.sparkContext.defaultParallelism
        return materialize(archived.select("source", "name", "archive_name").repartition(tasks, "source", "name").mapInPandas(
            remove, "source string, name string, archive_name string, removed boolean"), "removed-files")
