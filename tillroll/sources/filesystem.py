"""File operations for any Hadoop-compatible filesystem.

There is no general-purpose delete: only directories created by this module in the current run are deleted.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size: int
    is_folder: bool


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_exists(spark: SparkSession, path: str, label: str) -> None:
    """Raise FileNotFoundError mentioning ``label`` if nothing matches ``path``, which may be a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{label} not found: {path}")


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    qualified_dir, qualified_path = (
        _qualify_path(spark, p).rstrip("/") + "/" for p in (directory, path)
    )
    return qualified_path.startswith(qualified_dir)


def list_entries(
    spark: SparkSession, path: str, include_hidden: bool = False
) -> Iterator[FileEntry]:
    """Lazily list ``path``, skipping names that start with ``_`` or ``.`` unless ``include_hidden``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if include_hidden or not name.startswith(("_", ".")):
            yield FileEntry(name, status.getLen(), status.isDirectory())


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories of ``path`` that have a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def make_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new directory under ``parent`` and delete it when the block exits."""
    fs, temp_dir = _make_unique_folder(spark, parent, prefix)
    try:
        yield temp_dir.toString()
    finally:
        fs.delete(temp_dir, True)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    fs, temp_dir = _make_unique_folder(spark, parent, prefix)
    fs.deleteOnExit(temp_dir)
    return temp_dir.toString()


def make_folder_with_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory, which must not already exist, and return a callback that deletes it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def concatenate_files(
    spark: SparkSession, header: bytes, part_paths: Iterable[str], target: str
) -> None:
    """Stream ``header`` and then each file in ``part_paths`` into the new file ``target``."""
    fs, target_path = _get_fs_and_path(spark, target)
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    # Skip the local checksum file, which would make the output unreadable after a manual edit.
    output_fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    with closing(output_fs.create(target_path, False)) as output_stream:
        output_stream.write(header)
        for part_path in part_paths:
            with closing(
                fs.open(_get_fs_and_path(spark, part_path)[1])
            ) as input_stream:
                copy_bytes(input_stream, output_stream, 2**20, False)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` to ``target``, overwriting an existing file but never a directory."""
    if exists(spark, target) and not is_file(spark, target):
        raise FileExistsError(f"{target} is a folder, so no file can take its name")
    hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs, target_path = _get_fs_and_path(spark, target)
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        _get_fs_and_path(spark, source)[1], fs.makeQualified(target_path), options
    )


def get_parent_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, fs.makeQualified(hadoop_path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
