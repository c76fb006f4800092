"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".draft"


class Files:
    """Directory listings and small JSON file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at `location`."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names_in(self, directory: str) -> list[str]:
        """List a directory's entry names non-recursively; empty if it doesn't exist."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def size(self, location: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def stamp(self, uris: Sequence[str]) -> tuple[int, int]:
        """Return the first file's modification time and the total size of one directory's files."""
        fs, path = self._resolve(unquote(uris[0]))
        size = self.size(str(path.getParent() if uris[1:] else path))
        return fs.getFileStatus(path).getModificationTime(), size

    def move(self, source: str, destination: str) -> None:
        """Move a directory to a destination that must not already exist."""
        (fs, src_path), (_, dst_path) = self._resolve(source), self._resolve(
            destination
        )
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise FileExistsError(f"Cannot move {source} to {destination}")

    def read_json(self, location: str) -> dict[str, Any] | None:
        """Read a JSON document, or return None if it doesn't exist.

        Falls back to the temp file: without atomic rename, an interrupted write may leave only that.
        """
        if self.exists(location):
            return json.loads(self._content(location))
        if self.exists(location + _TEMP_SUFFIX):
            with suppress(json.JSONDecodeError):
                return json.loads(self._content(location + _TEMP_SUFFIX))
        return None

    def write_json(self, location: str, document: dict[str, Any]) -> None:
        """Write JSON to a temp file and rename it, so that readers never see a partial write."""
        fs, path = self._resolve(location)
        temp_path = path.suffix(_TEMP_SUFFIX)
        with closing(fs.create(temp_path, True)) as stream:
            stream.write(json.dumps(document).encode())
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileUtil.rename(fs, temp_path, path, options)

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Create a unique directory under `parent`, yield its name and delete it on success.

        On failure, the directory is kept because recovery needs it.
        """
        name = uuid4().hex
        fs, path = self._resolve(f"{parent}/{name}")
        fs.mkdirs(path)
        yield name
        fs.delete(path, True)

    def _content(self, location: str) -> bytes:
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._hadoop.Path(location)
        return path.getFileSystem(self._configuration), path
