"""Basic file operations for any file system that Spark supports."""

import hashlib
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop FileSystem API for local paths, HDFS and object stores.

    Each instance tracks the paths it creates and refuses to delete any others.
    """

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._created: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI, resolving relative paths from the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> str:
        """Hash the name, size and modification time of a file or of each entry in a directory."""
        fs, hadoop_path = self._locate(path)
        file_stats = sorted(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in fs.listStatus(hadoop_path)
        )
        return hashlib.sha1(repr(file_stats).encode()).hexdigest()[:16]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, except markers and hidden files; empty for a missing path."""
        return [
            name for name in self._listing(directory) if not name.startswith(("_", "."))
        ]

    def markers(self, directory: str) -> list[str]:
        return [name for name in self._listing(directory) if name.startswith("_")]

    def _listing(self, directory: str) -> list[str]:
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def ensure_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_folder(self, path: str) -> None:
        """Create a directory, failing if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.ensure_folder(path)
        self._created.add(path)

    def touch(self, path: str) -> None:
        """Create an empty file, unless the path exists."""
        fs, hadoop_path = self._locate(path)
        if fs.createNewFile(hadoop_path):
            self._created.add(path)

    def has_created(self, path: str) -> bool:
        return path in self._created

    def discard(self, path: str) -> None:
        """Delete a file or directory created by this instance."""
        if not self.has_created(path):
            raise PermissionError(f"{path} was not created by this run")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        self._created.remove(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"cannot move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Rename a fully written file over ``target``, so readers never see a partial write."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        fs, hadoop_path = self._locate(self.absolute(target))
        if hadoop_path.toUri().getScheme() == "file":
            # Skip Hadoop's checksum file, which would make manual edits look like corruption.
            if not fs.getRawFileSystem().rename(self._path(source), hadoop_path):
                raise OSError(f"cannot move {source} to {target}")
            return
        jvm = self._gateway.jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        jvm.org.apache.hadoop.fs.FileUtil.rename(
            fs, self._path(source), hadoop_path, options
        )

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory and delete it on exit."""
        path = f"{parent}/_staging-{uuid4().hex}"
        self.create_folder(path)
        try:
            yield path
        finally:
            self.discard(path)
