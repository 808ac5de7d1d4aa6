"""Manage small metadata files through the same Hadoop file system that Spark uses for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper for the Hadoop file system containing ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(root)
        self._system = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def qualified(self, name: str = ".") -> str:
        """Return the fully qualified path of ``name``, including the file system scheme."""
        return self._system.makeQualified(self._path(name)).toString()

    def root_uri(self) -> str:
        """Return the root URI as it appears at the start of Spark's ``_metadata.file_path``."""
        return self._new_path(self.qualified()).toUri().toString().rstrip("/")

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def parts_in(self, directory: str) -> list[str]:
        """List the part files that Spark wrote to a directory, in partition order."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        part_files = [name for name in names if name.startswith("part-")]
        return [
            f"{directory}/{name}"
            for name in sorted(part_files, key=lambda n: (len(n), n))
        ]

    def first_data_file(self) -> str | None:
        """Return the first non-hidden file found at or under the root, without a full listing."""
        root = self.qualified()
        files = self._system.listFiles(self._root, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            relative_path = path.removeprefix(root)
            if "/_" not in relative_path and "/." not in relative_path:
                return path
        return None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._path(name)} was written by another job")

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Create a staging directory, and delete it with any remaining contents on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.make_folder(name)
        try:
            yield name
        finally:
            self._system.delete(self._path(name), True)

    def move_into_place(self, staged_path: str, name: str) -> None:
        """Rename a staged file to ``name``, overwriting any existing file."""
        hadoop_fs = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        source, target = (
            self._system.makeQualified(self._path(path)) for path in (staged_path, name)
        )
        self._system.mkdirs(target.getParent())
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(source, target, options)

    def _path(self, name: str):
        return self._new_path(self._root, name)
