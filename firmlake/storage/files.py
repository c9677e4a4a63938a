"""Hadoop file system operations that Spark's Python API does not expose."""

from collections.abc import Iterator
from contextlib import closing
from itertools import filterfalse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_dir(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names directly inside ``folder``, unordered, or nothing if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}.")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data from ``source`` into ``target``, merging subdirectories without overwriting."""
    existing_names = set(list_dir(spark, target))
    for name in filterfalse(is_hidden, list_dir(spark, source)):
        if name not in existing_names:
            rename(spark, f"{source}/{name}", f"{target}/{name}")
        elif not is_file(spark, f"{source}/{name}"):
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to the file ``target``, overwriting it if it exists."""
    target_fs, target_path = get_fs_and_path(spark, target)
    if target_fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *get_fs_and_path(spark, source),
        target_fs,
        target_path,
        False,
        target_fs.getConf(),
    )
