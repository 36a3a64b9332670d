"""Files of the library's own formats in any store that PyArrow reaches."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a local path or a ``file:``, ``s3a:``, ``hdfs:`` ... address."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    if local:
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create(uri: str):
    """A stream into a new file; folders above it are made as needed."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)
