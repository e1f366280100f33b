"""Lightweight metadata operations on any Hadoop-compatible file system. Not used to read or write table data."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def qualify_path(context: SparkContext, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_path(context, location)
    return file_system.makeQualified(path).toString()


def exists(context: SparkContext, location: str) -> bool:
    """Check whether a file or folder exists at ``location``."""
    file_system, path = _resolve_path(context, location)
    return file_system.exists(path)


def is_empty_file(context: SparkContext, location: str) -> bool:
    """Check whether a zero-byte file exists at ``location``."""
    file_system, path = _resolve_path(context, location)
    return file_system.exists(path) and file_system.getFileStatus(path).getLen() == 0


def list_names(context: SparkContext, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    file_system, path = _resolve_path(context, folder)
    entries = file_system.listStatus(path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def read_text(context: SparkContext, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve_path(context, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(context: SparkContext, location: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, path = _resolve_path(context, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def rename(context: SparkContext, location: str, new_location: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, path = _resolve_path(context, location)
    if exists(context, new_location) or not file_system.rename(
        path, _resolve_path(context, new_location)[1]
    ):
        raise OSError(f"Could not rename {location} to {new_location}.")


def create_folder(context: SparkContext, parent: str, prefix: str) -> str:
    """Create a randomly named folder under ``parent``."""
    return _create_random_folder(context, parent, prefix)[1].toString()


def create_transient_folder(context: SparkContext, parent: str, prefix: str) -> str:
    """Create a randomly named folder under ``parent`` that is deleted when the application exits."""
    file_system, path = _create_random_folder(context, parent, prefix)
    file_system.deleteOnExit(path)
    return path.toString()


def create_removable_folder(
    context: SparkContext, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a randomly named folder under ``parent`` and return its path with a callback that deletes it."""
    file_system, path = _create_random_folder(context, parent, prefix)
    return path.toString(), lambda: file_system.delete(path, True)


def _create_random_folder(
    context: SparkContext, parent: str, prefix: str
) -> tuple[JavaObject, JavaObject]:
    file_system, path = _resolve_path(context, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    return file_system, path


def _resolve_path(
    context: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
