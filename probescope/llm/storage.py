"""Files that tasks write to and read from the shared folder, wherever it is."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file in ``folder`` (a path or an address such as ``hdfs://...``), and its name.

    A repeated or lost task leaves a file that nobody refers to: readers open
    only the names that finished tasks have returned.
    """
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    files, path = FileSystem.from_uri(name)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return name, files.open_output_stream(path, compression=None)


def read(name: str) -> NativeFile:
    """A file by the name that ``create`` gave it, open at its start."""
    files, path = FileSystem.from_uri(name)
    return files.open_input_stream(path, compression=None)
