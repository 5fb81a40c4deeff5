"""Files that tasks read and write themselves, on the storage that Spark uses."""

from __future__ import annotations

import pyarrow.fs as pafs

#: Names that Spark accepts for a storage, and what the same storage is called here.
SAME_STORAGE = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def plain_uri(folder: str) -> str:
    """``folder`` under the name of its storage that file libraries know. A path without one is a local file's."""
    for name, known in SAME_STORAGE.items():
        if folder.startswith(name):
            return known + folder.removeprefix(name).lstrip("/")
    return folder


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``folder``, and the path in it."""
    return pafs.FileSystem.from_uri(plain_uri(folder))
