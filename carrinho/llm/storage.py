"""Files that tasks write and read themselves, in folders that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """(file system, path in it) of a folder or file given as a Hadoop-style URI or an absolute path."""
    uri = re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", uri))
    return fs.FileSystem.from_uri(uri)
