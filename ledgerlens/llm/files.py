"""Binary files in the shared storage, written and read by executors.

Locations are URIs (``file:``, ``hdfs:``, ``s3:`` ...).  A file gets a name of
its own per attempt and appears under it only when it is complete.  Only the
names that a finished task reports are used later, so repeated or lost tasks
leave no half or double data behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs, parquet


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def write_new(folder: str, data: bytes, ending: str) -> str:
    """Write ``data`` to a new file of ``folder`` and return the file's name."""
    system, path = _open(folder)
    name = f"{uuid.uuid4().hex}{ending}"
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}.part") as out:
        out.write(data)
    system.move(f"{path}/{name}.part", f"{path}/{name}")
    return name


def open_file(folder: str, name: str):
    """A file of ``folder`` for random access."""
    system, path = _open(folder)
    return system.open_input_file(f"{path}/{name}")


def read_parquet_parts(folder: str) -> Iterator[pa.Table]:
    """The Parquet table that Spark wrote to ``folder``, one row group at a time."""
    system, path = _open(folder)
    for info in sorted(system.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
        if info.base_name.startswith("part-") and info.base_name.endswith(".parquet"):
            with system.open_input_file(info.path) as source:
                file = parquet.ParquetFile(source)
                for group in range(file.num_row_groups):
                    yield file.read_row_group(group)
