"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(iter_matching_descending(spark, pattern))


def iter_matching_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield glob matches in descending order, fetching each path from the JVM lazily."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or ()):
        yield status.getPath().toString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder, failing if the destination exists."""
    file_system, path = resolve_hadoop_path(spark, dst)
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, src)[1], path
    ):
        raise FileExistsError(f"{src} could not be renamed to {dst}.")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{location}.draft")
    stream = file_system.create(temp_path, False)
    stream.write(content)
    stream.close()
    rename(spark, f"{location}.draft", location)


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and folders that match a path or glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
