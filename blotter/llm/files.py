"""Binary files that tasks write to and read from the shared folder, wherever it lies."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark import TaskContext


def arrow_uri(path: str) -> str:
    """The path with Hadoop's names of the S3 scheme replaced by the one that Arrow knows."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(arrow_uri(path))
    return fs.LocalFileSystem(), os.path.abspath(path)


def open_input(path: str):
    system, name = _resolve(path)
    return system.open_input_file(name)


class TaskFile:
    """A file that appears under its name only when complete.

    Each task attempt writes a name of its own and renames it at the end, so a
    repeated or speculative task never leaves a half-written file behind.
    """

    def __init__(self, path: str):
        self.path = path
        self.system, self.name = _resolve(path)
        context = TaskContext.get()
        self.partial = f"{self.name}.attempt-{context.taskAttemptId() if context else 0}"
        self.system.create_dir(os.path.dirname(self.name), recursive=True)
        self.stream = self.system.open_output_stream(self.partial, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.partial, self.name)
