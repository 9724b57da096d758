"""File I/O for tasks that read and write a shared folder through PyArrow filesystems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from hearthmark.sources.folders import Folder

_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder at ``path``. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty.")
    folder.write_text("_STARTED", "")
    return Folder(spark, folder.uri())


def part_file_name(file_index: int, extension: str) -> str:
    """Return a part file name for the current task. Names sort by partition, then file index."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.{extension}"


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries leave one intact copy."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(temp_path, None, _BUFFER_BYTES)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


def open_input_file(path: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(path)
    return file_system.open_input_file(path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
