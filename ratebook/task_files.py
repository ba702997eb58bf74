"""Ordinary files that tasks write and read themselves, on storage that all executors share.

A ``folder`` is a complete URI, as :func:`ratebook.storage.qualified` gives it, of a kind that ``pyarrow.fs`` opens.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow have different names for the same object store.
    file_system, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return file_system, f"{root}/{name}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream to the file ``name``, which appears only once it is complete, so that a failed task leaves no half."""
    file_system, path = _resolve_path(folder, name)
    parent = posixpath.dirname(path)
    file_system.create_dir(parent)
    draft = f"{parent}/.draft-{uuid.uuid4().hex}"
    sink = file_system.open_output_stream(draft, compression=None)
    try:
        with sink:
            yield sink
        file_system.move(draft, path)
    except BaseException:
        file_system.delete_file(draft)
        raise


def open_file(folder: str, name: str) -> pa.NativeFile:
    """The file ``name``, for reading at any position."""
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)
