"""Files that tasks write to and read from the shared folder of a job."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an absolute path or URI such as ``file:/a`` or ``s3://b/c``."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, kind: str, part: int, suffix: str) -> str:
    """A name that no other attempt of the same task uses; the folder is made if needed."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{kind}-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"
