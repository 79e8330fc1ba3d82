"""Read gzipped or uncompressed files in chunks to bound memory usage."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

from citemill.sources.folder import Folder

GZIP_SUFFIX = ".gz"
CHUNK_BYTES = 4 << 20

# Exceptions raised for a corrupt archive. Anything else is a storage error, which fails the task
# so that Spark retries it instead of marking a valid file as corrupt.
CORRUPT_ARCHIVE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)


def read_chunks(folder: Folder, name: str, offset: int = 0) -> Iterator[bytes]:
    """Yield decompressed chunks from ``offset``; corrupt files raise ``CORRUPT_ARCHIVE_ERRORS``."""
    with folder.open(name) as file:
        if file.size() == 0:
            raise EOFError(f"{name} has no bytes")
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if name.endswith(GZIP_SUFFIX)
            else file
        )
        stream.seek(offset)
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk
