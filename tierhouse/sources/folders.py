"""Helpers for file listing, moves and small text files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob, without recursing into matched directories."""
    fs, path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(path)
    if not matches:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return _paths_to_strings(spark, paths)


def list_input_files(df: DataFrame) -> list[str]:
    """List a DataFrame's input files. Like `inputFiles`, but scales to large file counts."""
    return _paths_to_strings(df.sparkSession, df._jdf.inputFiles())


def _paths_to_strings(spark: SparkSession, paths: JavaObject) -> list[str]:
    # Concatenate in the JVM to avoid several Py4J round trips per path.
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory path starting with `prefix`, and delete it on exit."""
    location = f"{prefix}-{uuid4().hex}"
    fs, path = _get_fs_and_path(spark, location)
    try:
        yield location
    finally:
        fs.delete(path, True)


def move_matching(
    spark: SparkSession, source_dir: str, pattern: str, target_dir: str
) -> None:
    """Move glob matches from `source_dir` to `target_dir`, preserving their relative paths."""
    depth = pattern.count("/") + 1
    for src_path in glob_paths(spark, f"{source_dir}/{pattern}"):
        fs, dst_path = _get_fs_and_path(
            spark, "/".join([target_dir, *src_path.split("/")[-depth:]])
        )
        fs.mkdirs(dst_path.getParent())
        if not fs.rename(_get_fs_and_path(spark, src_path)[1], dst_path):
            raise OSError(f"could not move {src_path} into {target_dir}")


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
