"""Files that tasks write and read themselves, in any shared folder.

A task gives each file a name of its own and returns that name with its
result.  Only files named by the tasks that succeeded count, so a task can be
repeated after the loss of its executor.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_file(folder: str, kind: str, data: bytes) -> str:
    """Write a new file and return its path."""
    system, inside = _place(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}.{kind}"
    with system.open_output_stream(f"{inside}/{name}", compression=None) as out:
        out.write(data)
    return f"{folder}/{name}"


def open_file(path: str) -> pa.NativeFile:
    """A file for reading, at any position."""
    system, inside = _place(path)
    return system.open_input_file(inside)
