"""Lightweight file system metadata operations through Spark's Hadoop FileSystem API."""

import re
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Hadoop FileSystem wrapper that lists folders and manages marker files with the session's credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _glob(self, folder: str, pattern: str):
        file_system, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return file_system.globStatus(hadoop_path) or []

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        file_system, hadoop_path = self._locate(path)
        return (
            file_system.exists(hadoop_path)
            and file_system.getFileStatus(hadoop_path).isFile()
        )

    def require_absent(self, path: str) -> None:
        """Fail fast with `FileExistsError` if an output path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def matches(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to `folder`."""
        depth = len(pattern.split("/"))
        if not (statuses := self._glob(folder, pattern)):
            return []
        # Join the paths in the JVM to avoid several Py4J round trips per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the name of the lexicographically last match in `folder`, or None if nothing matches."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def first_line(self, path: str) -> str:
        """Return the first non-blank line of a text file, or an empty string, without reading the rest."""
        file_system, hadoop_path = self._locate(path)
        stream_reader = self._java_class("java.io.InputStreamReader")(
            file_system.open(hadoop_path), "UTF-8"
        )
        with closing(
            self._java_class("java.io.BufferedReader")(stream_reader)
        ) as reader:
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), "")

    def publish(self, path: str, line: str) -> None:
        """Atomically create a single-line file. Raise `FileExistsError` if the path already exists."""
        folder, _, name = path.rpartition("/")
        file_system, temp_path = self._locate(f"{folder}/.{name}.{uuid4().hex}.draft")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(line.encode())
        target_path = self._path_class(path)
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was written by another run")

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to `target`, which must not exist."""
        self.require_absent(target)
        file_system, source_path = self._locate(source)
        if not file_system.rename(source_path, self._path_class(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_scratch_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/hazecast-{label}-{uuid4().hex}"
        file_system, hadoop_path = self._locate(path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return path
