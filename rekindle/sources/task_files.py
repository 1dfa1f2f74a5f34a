"""Direct file I/O on shared storage from Spark tasks.

Spark's writers generate their own file names and discard the output of failed tasks. The record of a sent
batch must survive task failure, and a file consumed by another program needs a predictable name.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

# File systems that expose partially written files. Object stores expose only complete ones.
_NON_ATOMIC_WRITE_FILESYSTEMS = ("local", "hdfs")
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class TaskFolder:
    """A folder that Python tasks access by its Hadoop URI. It is created on first use."""

    uri: str

    def __truediv__(self, name: str) -> "TaskFolder":
        return TaskFolder(f"{self.uri}/{name}")

    @cached_property
    def _files(self) -> fs.SubTreeFileSystem:
        scheme, _, rest = self.uri.partition(":")
        scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
        filesystem, path = fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
        filesystem.create_dir(path)
        return fs.SubTreeFileSystem(path, filesystem)

    def __contains__(self, name: str) -> bool:
        return self._files.get_file_info(name).type != fs.FileType.NotFound

    def count_records(self) -> int:
        """Count the JSON files in this folder, excluding subfolders."""
        return sum(
            entry.extension == "json"
            for entry in self._files.get_file_info(fs.FileSelector(""))
        )

    def read_record(self, name: str) -> dict:
        with self._files.open_input_stream(name) as stream:
            return json.loads(stream.read())

    def write_record(self, name: str, record: dict) -> None:
        self.write_text(name, [json.dumps(record)])

    def write_text(self, name: str, chunks: Iterable[str]) -> None:
        self.write_bytes(name, (chunk.encode() for chunk in chunks))

    def read_bytes(self, name: str) -> Iterator[bytes]:
        with self._files.open_input_stream(name) as stream:
            while block := stream.read(_BLOCK_BYTES):
                yield block

    def write_bytes(self, name: str, chunks: Iterable[bytes]) -> None:
        """Stream ``chunks`` to a file atomically."""
        has_atomic_writes = (
            self._files.base_fs.type_name not in _NON_ATOMIC_WRITE_FILESYSTEMS
        )
        write_path = name if has_atomic_writes else f"_draft-{uuid4().hex}"
        with self._files.open_output_stream(write_path) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if not has_atomic_writes:
            self._files.move(write_path, name)
