"""Path and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def join(location: str, *names: str) -> str:
    return "/".join([str(location).rstrip("/"), *names])


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each path under a folder that matches a glob pattern."""
    file_system, path = resolve(spark, join(folder, pattern))
    return file_system.globStatus(path) or []


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    return [
        status.getPath().getName() for status in glob_status(spark, folder, pattern)
    ]


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's Spark part files in task order, assuming one file per task."""
    file_system, path = resolve(spark, folder)
    names = [status.getPath().getName() for status in file_system.listStatus(path)]
    parts = [name for name in names if name.startswith("part-")]
    return [
        join(folder, name)
        for name in sorted(parts, key=lambda name: int(name.split("-")[1]))
    ]


def extend(spark: SparkSession, location: str, sources: Sequence[str]) -> None:
    """Append the bytes of ``sources`` to a small file, hiding it from readers until it is complete.

    The file is rewritten because many file systems do not support append.
    """
    folder, name = location.rsplit("/", 1)
    temp_location = join(folder, f"_{name}")
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    move(spark, location, temp_location)
    file_system, path = resolve(spark, temp_location)
    with closing(file_system.open(path)) as stream:
        existing_bytes = bytes(stream.readAllBytes())
    with closing(file_system.create(path, True)) as output:
        output.write(existing_bytes)
        for source in sources:
            source_file_system, source_path = resolve(spark, source)
            with closing(source_file_system.open(source_path)) as stream:
                copy_bytes(stream, output, _COPY_BUFFER_BYTES)
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve(spark, source)
    if not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_first_lines(
    spark: SparkSession, uris: Sequence[str]
) -> list[tuple[str | None, int]]:
    """Return each text file's first non-empty line (or None) and file size, buffering only the start of the file."""
    java_io = spark._jvm.java.io
    java_uri = spark._jvm.java.net.URI
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_path = hadoop.fs.Path
    stream_reader = java_io.InputStreamReader
    buffered_reader = java_io.BufferedReader
    configuration = spark._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory(configuration)

    def read_first_line(uri: str) -> tuple[str | None, int]:
        path = hadoop_path(java_uri(uri))
        file_system = path.getFileSystem(configuration)
        codec = codecs.getCodec(path)
        size = file_system.getFileStatus(path).getLen()
        stream = file_system.open(path)
        reader = buffered_reader(
            stream_reader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        )
        try:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next(filter(None, lines), None), size
        finally:
            reader.close()

    with ThreadPoolExecutor() as pool:
        return list(pool.map(read_first_line, uris))


def get_file_stats(
    spark: SparkSession, uris: Sequence[str]
) -> list[tuple[str, int, int]]:
    """Return each file's URI, size and modification time, sorted by URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    configuration = spark._jsc.hadoopConfiguration()

    def stat_file(uri: str) -> tuple[str, int, int]:
        path = hadoop_path(java_uri(uri))
        status = path.getFileSystem(configuration).getFileStatus(path)
        return uri, status.getLen(), status.getModificationTime()

    with ThreadPoolExecutor() as pool:
        return sorted(pool.map(stat_file, uris))


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
