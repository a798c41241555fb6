"""Real files in folders: listed, read, written and moved by Spark tasks.

The driver only names folders. Lists of files, their bytes and their moves are tables, so
neither a folder with very many files nor a large file passes through the driver.
Paths may be URIs of any file system that ``pyarrow.fs`` knows; a path without a scheme
lies on the cluster's default file system.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# URI scheme and authority at the front of a path, e.g. 'file:' or 'hdfs://host:8020'.
SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

LISTED = "path string, modification_time timestamp, length bigint"
MOVED = "source string, target string, moved boolean"

# Rows of a listing, and bytes of file contents, that a task hands on at once.
LISTED_AT_ONCE = 10_000
READ_AT_ONCE = 32 << 20


def qualified(spark: SparkSession, location: str) -> str:
    """The location as a full URI, by the cluster's default file system where it names none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return str(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path))


def open_location(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system of a full URI, and the path in it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(SCHEME_RE, "", uri)
    return pafs.FileSystem.from_uri(uri)


def milliseconds(info: pafs.FileInfo) -> int:
    """Modification time in whole milliseconds, which every file system keeps."""
    return info.mtime_ns // 1_000_000


def names_in(folder: str) -> Iterator[list[str]]:
    """Paths of everything directly in a local folder, some thousand at a time, so that a huge folder needs no memory."""
    try:
        with os.scandir(folder) as entries:
            yield from iter(lambda: [entry.path for entry in islice(entries, LISTED_AT_ONCE)], [])
    except FileNotFoundError:
        return


def file_rows(infos: list[pafs.FileInfo]) -> Iterator[pa.RecordBatch]:
    """Listing rows of the files among ``infos``."""
    for start in range(0, len(infos), LISTED_AT_ONCE):
        files = [info for info in infos[start:start + LISTED_AT_ONCE] if info.type == pafs.FileType.File]
        yield pa.RecordBatch.from_arrays([
            pa.array([info.path for info in files], pa.string()),
            pa.array([milliseconds(info) * 1000 for info in files], pa.timestamp("us", "UTC")),
            pa.array([info.size for info in files], pa.int64())], names=["path", "modification_time", "length"])


def list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Files directly in the folders: path without scheme, modification_time in whole milliseconds, length.

    Each folder is listed by a task of its own. A folder that doesn't exist holds no files. Local folders give names
    only, and looking up time and length takes far longer, so all tasks share that.

    Spark takes the size of the result for that of the few folder names. The hint keeps it from sending
    all files, with their contents if these are read, to every executor when they are joined.
    """
    uris = [qualified(spark, folder) for folder in folders]

    def table(chosen: list[str], column: str) -> DataFrame:
        return spark.createDataFrame([(uri,) for uri in chosen], f"{column} string").repartition(len(chosen), column)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                for paths in names_in(open_location(uri)[1]):
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = pafs.LocalFileSystem()
        for batch in batches:
            yield from file_rows(fs.get_file_info(batch.column(0).to_pylist()))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, base = open_location(uri)
                yield from file_rows(fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)))

    local = [uri for uri in uris if uri.startswith("file:")]
    others = [uri for uri in uris if uri not in local]
    found = []
    if local:
        names = table(local, "uri").mapInArrow(named, "path string")
        found.append(names.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(looked_up, LISTED))
    if others:
        found.append(table(others, "uri").mapInArrow(listed, LISTED))
    return reduce(DataFrame.unionAll, found).hint("merge")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """The listed versions with ``content``: the bytes of ``root`` + path.

    A file that is gone, or was written again since it was listed, gives no row; the next listing shows its new version.
    """
    columns = files.select("path", "modification_time", "length")
    location = qualified(files.sparkSession, root or "/").rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_location(location + "/")
        names = ["path", "modification_time", "length", "content"]
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                path = base.rstrip("/") + row["path"]
                try:
                    with fs.open_input_file(path) as source:
                        content = source.read()
                except FileNotFoundError:
                    continue
                info = fs.get_file_info(path)
                if info.type != pafs.FileType.File or milliseconds(info) != round(row["modification_time"].timestamp() * 1000):
                    continue
                rows.append({**row, "length": len(content), "content": content})
                held += len(content)
                if held > READ_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")), ("length", pa.int64()),
                        ("content", pa.binary())])
    return columns.mapInArrow(read, LISTED + ", content binary")


def move_files(moves: DataFrame) -> DataFrame:
    """Carry out moves given as source and target (full URIs) and the source's modification_time.

    One row per move: source, the target it has in the end, and whether it is there. Nothing is deleted or overwritten: if
    the target is taken while the source is there, the file gets the next free number after its name. A source
    that is gone has been moved by an earlier attempt; one that was written again in the meantime keeps its place.
    """
    columns = moves.select("source", "target", F.unix_millis("modification_time").alias("millis"))

    def kind(fs: pafs.FileSystem, path: str) -> pafs.FileType:
        return fs.get_file_info(path).type

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                (fs, source), (_, target) = open_location(row["source"]), open_location(row["target"])
                taken, free = 0, target
                found = fs.get_file_info(source)
                if found.type == pafs.FileType.File and milliseconds(found) == row["millis"]:
                    while kind(fs, free) != pafs.FileType.NotFound:
                        taken += 1
                        free = f"{target}.{taken}"
                    fs.create_dir(target.rpartition("/")[0], recursive=True)
                    try:
                        fs.move(source, free)
                    except FileNotFoundError:
                        free = target  # another attempt of this task was faster
                rows.append({"source": row["source"], "target": row["target"] + free[len(target):],
                             "moved": kind(fs, free) == pafs.FileType.File and kind(fs, source) == pafs.FileType.NotFound})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("source", pa.string()), ("target", pa.string()), ("moved", pa.bool_())])
    return columns.mapInArrow(moved, MOVED)
