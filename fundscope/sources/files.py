"""Files on any store that tasks can reach, opened by path or URI."""

import io
import re

from pyarrow import fs

from fundscope.functions.portable import ship_by_value

ship_by_value(__name__)

BUFFER = 1 << 20


def file_system(path: str):
    """File system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


def open_at(path: str):
    """The file as a binary stream that can jump to any position; only a file within one buffer is read at once."""
    store, name = file_system(path)
    f = store.open_input_file(name)
    if f.size() > BUFFER:
        return io.BufferedReader(f, BUFFER)
    with f:
        return io.BytesIO(f.read())
