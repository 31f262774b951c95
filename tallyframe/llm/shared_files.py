"""Files that tasks write and read themselves, in the folder that all executors share.

A task writes under a name of its own, and the names reach later steps only through a table that
Spark has committed. So a file of a failed or repeated attempt is never read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow.fs as pafs


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """Open a new output stream below ``folder``, a path or URI; returns its name and the stream."""
    system, path = pafs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(name: str):
    """Open a file for reading from its start."""
    system, path = pafs.FileSystem.from_uri(name)
    return system.open_input_stream(path, compression=None)


def mapped_array(name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the file system is mounted, else read whole."""
    system, path = pafs.FileSystem.from_uri(name)
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype=dtype)
