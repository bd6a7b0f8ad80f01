"""Direct file writes and range reads from tasks, in a directory shared by all executors."""

import hashlib
import uuid
import zlib
from urllib.parse import quote

from pyarrow import fs

GZIP_WBITS = 16 + zlib.MAX_WBITS


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` as a standalone gzip member, so that it can be read from the middle of a file."""
    return zlib.compress(content, level, GZIP_WBITS)


def gunzip_member(member: bytes) -> bytes:
    """Decompress a gzip member. Raises ``zlib.error`` if it is corrupt."""
    return zlib.decompress(member, GZIP_WBITS)


class TaskFolder:
    """A fully qualified directory on a file system supported by PyArrow: a shared mount, HDFS, S3, GCS or Azure."""

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range of a file, or the whole file by default."""
        with self.system.open_input_file(f"{self.path}/{name}") as file:
            return file.read_at(file.size() if length is None else length, offset)


class AtomicFileWriter:
    """Write to a hidden temporary file and rename it to its content hash once complete.

    A retried task therefore cannot expose a partial file or change one that is already referenced.
    """

    def __init__(self, folder: TaskFolder):
        folder.system.create_dir(folder.path)
        self.size = 0
        self._folder = folder
        self._hidden = f"{folder.path}/.{uuid.uuid4().hex}.partial"
        self._stream = folder.system.open_output_stream(
            self._hidden, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha1()

    def append(self, content: bytes) -> int:
        """Append ``content`` and return its start offset."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus ``suffix``, and return that name."""
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._folder.system.move(self._hidden, f"{self._folder.path}/{name}")
        return name
