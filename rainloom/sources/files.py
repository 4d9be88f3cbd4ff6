"""Path utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing and renaming a temporary file. The target must not exist yet."""
        temp_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has created {self.uri}")

    def rename(self, name: str) -> None:
        """Rename this file within its parent directory."""
        target_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), name
        )
        if not self._system.rename(self._path, target_path):
            raise OSError(f"Cannot rename {self.uri} to {name}")

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists; otherwise raise `FileNotFoundError` naming the missing input."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Cannot find {description} at {path}")
    return str(path)


def require_overwritable_path(spark: SparkSession, path: str) -> str:
    """Return `path` if it is unused or holds only previous output, so a rerun cannot overwrite unrelated files."""
    unexpected_names = [
        name
        for name in Location(spark, path).names()
        if not (name.startswith("part-") or "=" in name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not replace {path}, as {unexpected_names[0]} in it is not from an earlier run"
        )
    return str(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash file metadata under `paths` to detect added, removed or rewritten files. File contents are not read."""
    files_df = spark.read.load(
        sorted(set(paths)), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, modificationTime, length))"
    ).first()[0]
