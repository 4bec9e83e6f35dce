"""Executor-side file I/O: list directories and read files that Spark's readers handle poorly.

This module is pickled by value and shipped to the executors, so it must not import other playmart
modules. A ``source`` is a Hadoop path with its mount points resolved so that Arrow can open it.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "file"
FOLDER = "folder"
UNREACHED = "unreached"
# Map Hadoop URI schemes and file extensions to Arrow scheme and codec names.
ARROW_SCHEMES = {"s3a": "s3"}
ARROW_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}

HADOOP_PATH_PATTERN = re.compile(r"([\w+.-]+):(//[^/]*)?(.*)", re.DOTALL)
URI_UNSAFE_CHARS_PATTERN = re.compile(r"""[\x00-\x20"#%<>?\[\\\]^`{|}\x7f]""")
# Concurrent requests per task, since each request is dominated by storage latency.
IO_THREADS = 8
# A task lists the next directory level itself if that level has at most this many directories.
SMALL_LISTING_MAX_FOLDERS = 128
BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20


class FileSystemCache:
    """Cache of Arrow file systems, keyed by root URI."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, source: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``source`` to an Arrow file system and path."""
        scheme, authority, path = HADOOP_PATH_PATTERN.fullmatch(source).groups()
        root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = fs.FileSystem.from_uri(root_uri)
        arrow_fs, base_path = self._roots[root_uri]
        return arrow_fs, base_path.rstrip("/") + path

    def open(self, source: str) -> pa.NativeFile:
        """Open ``source`` for reading, decompressing it based on its file extension."""
        arrow_fs, path = self.locate(source)
        codec = ARROW_CODECS.get(path.rpartition(".")[2])
        return (
            arrow_fs.open_input_stream(path, codec)
            if codec
            else arrow_fs.open_input_file(path)
        )


def make_child_entry(
    folder: dict, name: str, kind: str, n_bytes: int | None, modified_us: int
) -> dict:
    """Build the listing entry for the child ``name`` of ``folder``."""
    encoded_name = URI_UNSAFE_CHARS_PATTERN.sub(lambda match: quote(match[0]), name)
    return {
        "name": f"{folder['name']}/{name}".lstrip("/"),
        "file_path": f"{folder['file_path'].rstrip('/')}/{encoded_name}",
        "source": f"{folder['source'].rstrip('/')}/{name}",
        "n_bytes": n_bytes,
        "delivered_at": modified_us,
        "kind": kind,
        "stem": "",
    }


def list_folders(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Recursively list each directory's entries whose names start with its ``stem`` prefix.

    Subdirectories deferred to other tasks are returned as ``FOLDER``, and directories that Arrow
    cannot list as ``UNREACHED``.
    """

    def iter_entries() -> Iterator[dict]:
        level = [row for batch in batches for row in batch.to_pylist()]
        stores = FileSystemCache()
        with ThreadPoolExecutor(IO_THREADS) as pool:
            while level:
                next_level = []
                for entries in pool.map(partial(_list_folder_entries, stores), level):
                    next_level += (
                        entry for entry in entries if entry["kind"] == FOLDER
                    )
                    yield from (entry for entry in entries if entry["kind"] != FOLDER)
                if len(next_level) > SMALL_LISTING_MAX_FOLDERS:
                    yield from next_level
                    return
                level = next_level

    return _to_record_batches(iter_entries(), schema)


def read_whole(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the full contents of each listed file into ``text``."""
    stores = FileSystemCache()

    def read_file(entry: dict) -> dict:
        with stores.open(entry["source"]) as stream:
            return {**entry, "text": stream.read()}

    with ThreadPoolExecutor(IO_THREADS) as pool:
        for batch in batches:
            yield from _to_record_batches(
                pool.map(read_file, batch.to_pylist()), schema
            )


def read_lines(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start in each split, from ``split_start`` to ``split_end`` or EOF."""
    stores = FileSystemCache()
    lines = (
        {**split, "position": position, "text": line.removesuffix(b"\n")}
        for batch in batches
        for split in batch.to_pylist()
        for position, line in enumerate(_read_split_lines(stores, split))
    )
    return _to_record_batches(lines, schema)


def _list_folder_entries(stores: FileSystemCache, folder: dict) -> list[dict]:
    try:
        arrow_fs, path = stores.locate(folder["source"])
        file_infos = arrow_fs.get_file_info(fs.FileSelector(path))
    except (OSError, pa.ArrowException):
        return [{**folder, "kind": UNREACHED}]
    kinds = {fs.FileType.File: FILE, fs.FileType.Directory: FOLDER}
    return [
        make_child_entry(
            folder,
            info.base_name,
            kinds[info.type],
            info.size,
            (info.mtime_ns or 0) // 1000,
        )
        for info in file_infos
        if info.type in kinds and info.base_name.startswith(folder["stem"])
    ]


def _read_split_lines(stores: FileSystemCache, split: dict) -> Iterator[bytes]:
    offset = split["split_start"]
    end = split["split_end"]
    with io.BufferedReader(stores.open(split["source"]), 1 << 20) as stream:
        if offset:
            stream.seek(offset - 1)
            offset += len(stream.readline()) - 1
        while (end is None or offset < end) and (line := stream.readline()):
            yield line if offset else line.removeprefix(codecs.BOM_UTF8)
            offset += len(line)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("text", b""))
        if len(batch) == BATCH_ROWS or batch_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
