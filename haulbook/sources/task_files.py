"""Files that tasks open themselves, through pyarrow: in local and mounted folders, HDFS, S3, GCS and Azure."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 1 << 20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which unlike a URI has nothing escaped."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name once it is whole, so a task that is lost or run twice does no harm."""
    store, location = locate(path)
    folder = location.rpartition("/")[0]
    store.create_dir(folder)
    draft = f"{folder}/_{uuid.uuid4().hex}.draft"
    with store.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    store.move(draft, location)
