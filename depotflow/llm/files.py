"""Opening files of the cluster's shared store from Spark tasks."""

from __future__ import annotations

import posixpath
import re

from pyarrow import fs


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as Spark names it, and the path there."""
    local = re.sub(r"^file:/+", "/", uri)
    if local.startswith("/"):
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def writing(uri: str):
    """A binary stream that writes a new file, with its folder."""
    store, path = store_of(uri)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return store.open_output_stream(path, compression=None)


def reading(uri: str, seekable: bool = False):
    """A binary stream that reads a file as it is."""
    store, path = store_of(uri)
    return store.open_input_file(path) if seekable else store.open_input_stream(path, compression=None)
