"""Path utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

from pyspark.sql import SparkSession


def require_path(path: object, param_name: str = "path") -> str:
    """Return `path`, or raise if it is missing or blank."""
    if not isinstance(path, str) or not path.strip():
        raise ValueError(f"{param_name} must be a non-empty path, got {path!r}")
    return path


def join_path(folder: str, *parts: str) -> str:
    """Join `folder` and `parts` into a single path."""
    return "/".join([require_path(folder, "folder").rstrip("/"), *parts])


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, so that paths can be compared."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise if it already exists."""
    file_system, hadoop_path = _locate(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


class OwnedFolders:
    """Track the folders a writer creates during this run and restrict deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register `folder` as owned before writing to it, unless it already exists."""
        file_system, hadoop_path = _locate(self._spark, folder)
        if not file_system.exists(hadoop_path):
            self._made.add(folder)

    def retire(self, folder: str) -> None:
        """Delete `folder` if this instance owns it; otherwise do nothing."""
        if folder in self._made:
            self._made.remove(folder)
            file_system, hadoop_path = _locate(self._spark, folder)
            file_system.delete(hadoop_path, True)
