"""File operations on any file system that Spark supports (HDFS, object stores, local disk)."""

from pyspark.sql import SparkSession

_COMMITTED = "_COMMITTED"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, normalized path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def mark_write_started(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as incomplete unless committed. The marker is a sibling file, so it survives an overwrite."""
    write_text_file(
        spark,
        _start_marker_path(folder),
        f"The dataset of this name is complete only if it holds {_COMMITTED}.\n",
    )


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a commit marker. Not every Spark output committer writes one of its own."""
    write_text_file(spark, f"{folder}/{_COMMITTED}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return any(
        exists(spark, f"{folder}/{marker}") for marker in (_COMMITTED, "_SUCCESS")
    )


def is_partially_written(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has an unfinished Spark write. Output of other writers never counts as partial."""
    if not exists(spark, folder) or is_committed(spark, folder):
        return False
    return exists(spark, _start_marker_path(folder)) or exists(
        spark, f"{folder}/_temporary"
    )


def has_unmanaged_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is non-empty and is not the output of a committed or interrupted Spark write."""
    if is_committed(spark, folder):
        return False
    return not all(
        name.startswith(("part-", "_", ".")) for name in list_names(spark, folder)
    )


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder created by ``make_temporary_folder``. No-op for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _start_marker_path(folder: str) -> str:
    parent, _, name = folder.rpartition("/")
    return f"{parent}/_BEGUN_{name}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
