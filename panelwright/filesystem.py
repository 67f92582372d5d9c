"""Small-file utilities for any file system Spark writes to: local disk, HDFS or an object store."""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_IDENTIFYING_FIELDS = re.compile(r"\b(?:path|length|modification_time)=[^;]*")


def get_parent_dir(path: str) -> str:
    return posixpath.dirname(path) or "."


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Join the paths in the JVM: one Py4J call per entry would make long-lived tables slow to open.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> str:
        """Return a hash of the paths, sizes and modification times of a file or a directory's entries."""
        entries = (
            self._java("scala.Predef")
            .genericWrapArray(self._fs.listStatus(self._path(path)))
            .mkString("\n")
        )
        metadata = sorted(
            _IDENTIFYING_FIELDS.findall(entry) for entry in entries.splitlines()
        )
        return hashlib.sha256(repr([metadata, self.size(path)]).encode()).hexdigest()

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically."""
        with self._create(path) as stream:
            stream.write(bytearray(content))

    def concatenate(self, parts: Sequence[str], path: str) -> None:
        """Atomically concatenate temporary part files from one directory into a new file. The first must be non-empty.

        File systems with native concat, such as HDFS, relink the blocks. On a shared mount, Spark tasks write each
        part at its offset. The driver copies the bytes only when neither is possible, as on an object store.
        """
        first_part, *other_parts = parts
        if self._fs.hasPathCapability(self._path(first_part), _CONCAT_CAPABILITY):
            other_parts = [part for part in other_parts if self.size(part)]
            sources = self._gateway.new_array(self._path, len(other_parts))
            for i, part in enumerate(other_parts):
                sources[i] = self._path(part)
            if other_parts:
                self._fs.concat(self._path(first_part), sources)
            self.publish(first_part, path)
            return
        if self._fs.getUri().getScheme() == "file":
            staging_path = f"{self.temporary_folder(get_parent_dir(first_part))}/joined"
            if self._join_in_tasks(parts, staging_path):
                self.publish(staging_path, path)
                return
        with self._create(path) as target:
            for part in parts:
                with closing(self._fs.open(self._path(part))) as source:
                    self._java("org.apache.hadoop.io.IOUtils").copyBytes(
                        source, target, COPY_BUFFER_BYTES, False
                    )

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path. Never overwrites: ``path`` must not exist yet."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._fs.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"Could not create {path}")

    @contextmanager
    def draft(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path next to ``path``, then rename it to ``path`` if the block succeeds."""
        staging_path = f"{get_parent_dir(path)}/.draft-{uuid.uuid4().hex}"
        yield staging_path
        self.publish(staging_path, path)

    def make_folder(self, folder: str) -> str:
        self._fs.mkdirs(self._path(folder))
        return folder

    def temporary_folder(self, parent: str) -> str:
        """Create a hidden temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = self.make_folder(f"{parent}/.scratch-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _join_in_tasks(self, parts: Sequence[str], output_path: str) -> bool:
        """Concatenate the parts on a shared mount using Spark tasks, and return whether the output matches exactly.

        Some mounts reject offset writes or keep only one writer's data, so the file is verified after all writes.
        """
        target, *sources = (
            self._fs.makeQualified(self._path(path)).toUri().getPath()
            for path in (output_path, *parts)
        )
        *offsets, total_bytes = accumulate(map(self.size, parts), initial=0)

        # Nested functions are pickled by value, so executors do not need this library installed.
        def read_chunks(source: str) -> Iterator[bytes]:
            with open(source, "rb") as part:
                while chunk := part.read(COPY_BUFFER_BYTES):
                    yield chunk

        def write_part(source: str, offset: int) -> bool:
            try:
                with open(target, "r+b") as file:
                    file.seek(offset)
                    file.writelines(read_chunks(source))
            except OSError:
                return False
            return True

        def verify_part(source: str, offset: int) -> bool:
            with open(target, "rb") as file:
                file.seek(offset)
                return all(
                    file.read(len(chunk)) == chunk for chunk in read_chunks(source)
                )

        try:
            with open(target, "xb") as target_file:
                target_file.truncate(total_bytes)
        except OSError:
            return False
        num_partitions = min(len(parts), self._context.defaultParallelism)
        part_offsets_rdd = self._context.parallelize(
            list(zip(sources, offsets, strict=True)), num_partitions
        )
        return (
            all(part_offsets_rdd.map(lambda pair: write_part(*pair)).collect())
            and all(part_offsets_rdd.map(lambda pair: verify_part(*pair)).collect())
            and os.path.getsize(target) == total_bytes
        )

    @contextmanager
    def _create(self, path: str):
        with self.draft(path) as staging_path, closing(
            self._fs.create(self._path(staging_path), False)
        ) as stream:
            yield stream

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
