"""Read and write multi-member gzip files from tasks, on any file system that Arrow supports."""

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
SCAN_BYTES = 1 << 16

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class GzipMemberWriter:
    """Writes gzip members to a temporary file, then publishes it under a content-addressed name.

    A retried task either overwrites its file with identical content or leaves it untouched, so offsets
    reported by another attempt always remain valid.
    """

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_file_system(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append one gzip member and return its offset and compressed length."""
        member = zlib.compress(content, COMPRESSION_LEVEL, GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its final name and return that name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


class GzipMemberReader:
    """Reads gzip members from the files in one folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_file_system(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Fetch one member with a range read and decompress it."""
        return zlib.decompress(self._open(name).read_at(length, offset), GZIP_WBITS)

    def scan(self, name: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield the offset, compressed length and decompressed content of each member in a file."""
        file, offset, pending = self._open(name), 0, b""
        file.seek(0)
        while pending or (pending := file.read(SCAN_BYTES)):
            decompressor = zlib.decompressobj(GZIP_WBITS)
            chunks = []
            length = 0
            while not decompressor.eof:
                if not (pending := pending or file.read(SCAN_BYTES)):
                    raise EOFError(f"{name} ends inside the member at {offset}")
                chunks.append(decompressor.decompress(pending))
                length = length + len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length

    def close(self) -> None:
        """Close the open file, if any."""
        if self._file is not None:
            self._file.close()
        self._name, self._file = None, None

    def _open(self, name: str):
        if name != self._name:
            self.close()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, adding the percent-encoding that Arrow expects."""
    scheme, colon, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        quote(ARROW_SCHEMES.get(scheme, scheme) + colon + rest, safe="/:@")
    )
