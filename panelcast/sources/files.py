"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_paths_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob, in descending name order."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().toString()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the basenames of the paths matching a glob, in descending name order."""
    return (path.rsplit("/", 1)[1] for path in list_paths_descending(spark, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, final_path = _locate(spark, path)
    temp_path = final_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, final_path):
        raise OSError(f"Could not publish {path}")


def folder_name_sql(text: str) -> str:
    """Return SQL for a short, portable directory name: a slug of ``text`` followed by its hash."""
    slug = f"regexp_replace(left({text}, 40), '[^A-Za-z0-9]+', '-')"
    return f"concat({slug}, '.', left(sha2({text}, 256), 16))"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
