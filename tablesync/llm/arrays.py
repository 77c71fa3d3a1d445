"""NumPy arrays in the shared folder, written by tasks and mapped into memory by workers."""

from __future__ import annotations

import io
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name. It appears whole or not at all, and a task that runs again
    replaces it by the same values."""
    files, path = _filesystem(folder)
    files.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out:
        head = io.BytesIO()
        np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(values))
        out.write(head.getvalue())
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    files.move(unfinished, f"{path}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray:
    """An array mapped into memory: from the shared folder where that is mounted, otherwise from a
    copy on the worker's disk that goes with the process."""
    files, path = _filesystem(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, files.open_input_stream(f"{path}/{name}.npy") as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def smallest(values: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
