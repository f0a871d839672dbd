"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, substr

RENAME_THREADS = 8


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        root = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        ]

    def contains(self, pattern: str) -> bool:
        """Return whether any path matches ``pattern``. Patterns without wildcards avoid a directory listing."""
        return bool(self._matches(pattern))

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file in sort order matching ``pattern``, or ``None``. For small files only."""
        matches = self._matches(pattern)
        if not matches:
            return None
        stream = self._fs.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically. Fails if ``name`` already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if ``new_name`` already exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {target.toString()}")


def rename_files(renames: DataFrame, root: str) -> None:
    """Rename each file under ``root``, identified by its full ``path``, to ``new_name`` in the same folder.

    Like Spark's job commit, this holds one name on the driver and makes one rename call per file, using
    Spark's connectors and credentials. Renames run concurrently.
    """
    folder = Folder(renames.sparkSession, root)
    rel_path = substr("path", lit(len(folder.path) + 2))
    moves = renames.select(
        rel_path, concat(regexp_replace(rel_path, "[^/]+$", ""), "new_name")
    ).collect()
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(lambda move: folder.rename(*move), moves))
