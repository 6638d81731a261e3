"""Helpers for paths, directory listings and small marker files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barwright.session import limit_listing_tasks

_CONCURRENT_CALLS = 16

# Entries allocated by this run and not yet deleted, keyed by name.
_own_entries: dict[str, "OwnEntry"] = {}


def join(folder: str, *parts: str) -> str:
    """Append path components to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers match ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files or directories, selecting the columns of ``schema`` in order."""
    if not paths:
        return empty_dataframe(spark, schema)
    limit_listing_tasks(spark)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(escape_glob, paths))
        .select(*schema.names)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class Folder:
    """A directory that may not exist yet. Handles only file metadata and marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._root = self._path_class(self.path)
        self._filesystem = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as it appears in the file paths Spark reports."""
        return self._filesystem.makeQualified(self._root).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._filesystem.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, *parts: str) -> bool:
        """Check whether the subpath ``parts`` exists, or the directory itself if none is given."""
        return self._filesystem.exists(self._entry(*parts))

    def holds(self, pattern: str) -> bool:
        """Check whether any entry matches a glob pattern."""
        return bool(self._matches(pattern))

    def is_bare(self) -> bool:
        """Check whether this is a directory that is empty apart from hidden entries, which Spark ignores."""
        return self._filesystem.isDirectory(self._root) and not self.holds("[^_.]*")

    def names(self, pattern: str) -> list[str]:
        """List the relative paths of entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def entries(self) -> dict[str, float]:
        """Map each entry name to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._filesystem.listStatus(self._root)
        }

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._filesystem.open(self._entry(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file in place, updating its modification time."""
        stream = self._filesystem.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file, overwriting any file at the destination. Names may include subdirectories."""
        source = self._entry(old_name)
        target = self._entry(new_name)
        if self._filesystem.isDirectory(target):
            raise IsADirectoryError(f"{join(self.path, new_name)} is a folder")
        if not self._filesystem.rename(source, target):
            # Some file systems only overwrite on rename through the FileContext API.
            options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
            options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
            context = self._hadoop.fs.FileContext.getFileContext(
                self._filesystem.getUri(), self._filesystem.getConf()
            )
            context.rename(
                *map(self._filesystem.makeQualified, (source, target)), options
            )

    def rename_all(self, new_names: Mapping[str, str]) -> None:
        """Rename entries concurrently, since calls to remote storage are I/O-bound."""
        with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
            list(pool.map(self.rename, new_names, new_names.values()))

    def new_entry(self) -> "OwnEntry":
        """Allocate a uniquely named entry owned by this run."""
        entry = OwnEntry(self)
        _own_entries[entry.name] = entry
        return entry

    def own_entry(self, name: str) -> "OwnEntry | None":
        """Return the named entry if this run allocated it in this directory, otherwise None."""
        entry = _own_entries.get(name)
        return entry if entry and entry._parent.uri() == self.uri() else None

    def file_count(self, *parts: str) -> int:
        """Count the files under an entry recursively."""
        return self._filesystem.getContentSummary(self._entry(*parts)).getFileCount()

    def _matches(self, pattern: str):
        if "/" in pattern or not self._filesystem.isDirectory(self._root):
            return (
                self._filesystem.globStatus(
                    self._path_class(join(escape_glob(self.path), pattern))
                )
                or []
            )
        # Unlike globStatus, a filtered listStatus does not fail on names that contain a colon.
        return self._filesystem.listStatus(
            self._root, self._hadoop.fs.GlobFilter(pattern)
        )

    def _entry(self, *parts: str):
        return self._path_class(join(self.path, *parts))


class OwnEntry:
    """A uniquely named file or directory owned by this run. The library never deletes anything else."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self.name = uuid.uuid4().hex
        self.path = join(parent.path, self.name)

    def delete(self, *parts: str) -> None:
        """Recursively delete this entry, or only the subpath given by ``parts``."""
        self._parent._filesystem.delete(self._parent._entry(self.name, *parts), True)
        if not parts:
            _own_entries.pop(self.name, None)
