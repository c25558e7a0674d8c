"""Marker files and working directories on any file system that Spark is configured for."""

import atexit
import re
import shutil
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"

# Markers, checksums and staging folders that Spark, Hadoop and this library write alongside data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_RUN_\w+|_temporary|_spark_metadata|\.spark-staging-.+|\..+\.crc"
)


class Folder(NamedTuple):
    """A folder accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, including the file system scheme."""
        fs, path = self._open()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def children(self) -> list[str]:
        """List the folder's entry names, fetched from the JVM as a single string."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [
            entry.rpartition("/")[2]
            for entry in path_seq.mkString("\0").split("\0")
            if entry
        ]

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        fs, marker = self.child(_SUCCESS_MARKER)._open()
        return fs.exists(marker)

    def note(self, label: str, value: object) -> None:
        """Write a marker file that data readers ignore. It survives copies but not overwrites."""
        fs, path = self.child(f"_{label}_{value}")._open()
        fs.create(path).close()

    def noted(self, label: str) -> str | None:
        """Return the value of the marker file with the given label, if any."""
        markers = self._glob(f"_{label}_*")
        return (
            markers[0].getPath().getName().removeprefix(f"_{label}_")
            if len(markers)
            else None
        )

    def stamp(self, run_id: str) -> None:
        """Write a marker recording the run that produced the folder's contents."""
        self.note("RUN", run_id)

    def run(self) -> str | None:
        """Return the ID in the folder's run marker, if any."""
        return self.noted("RUN")

    def holds_unfinished_files(self) -> bool:
        """Return whether an interrupted write left its staging folder here."""
        return len(self._glob("{_temporary,.spark-staging-*}")) > 0

    def holds_foreign_files(self) -> bool:
        """Return whether the folder contains anything other than Spark output."""
        fs, path = self._open()
        if not fs.exists(path):
            return False
        return len(fs.listStatus(path)) > len(self._glob("{part-*,_*,.*,*=*}"))

    def hidden_entries(self) -> list[str]:
        """Recursively list the paths that Spark readers ignore, excluding known metadata files."""
        hidden_paths, glob_prefix = [], ""
        while len(self._glob(f"{glob_prefix}[^_.]*")) + len(
            matches := self._glob(f"{glob_prefix}[_.]*")
        ):
            paths = (status.getPath() for status in matches)
            hidden_paths += [
                str(path)
                for path in paths
                if not _METADATA_FILE_PATTERN.fullmatch(path.getName())
            ]
            glob_prefix += "[^_.]*/"
        return hidden_paths

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        fs, path = child._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def _glob(self, pattern: str):
        fs, path = self.child(pattern)._open()
        return fs.globStatus(path) or ()

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which survives executor loss.

    Only local mode may fall back to a temporary folder, which is deleted on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF_KEY} to a folder all executors can reach"
            )
        checkpoint_dir = _create_temp_folder()
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_work_folder(spark: SparkSession, job_name: str) -> str:
    """Create a temporary folder on shared storage for a job with no output location."""
    return (
        Folder(spark, get_shared_folder(spark))
        .temporary_child(f"vitalframe-{job_name}")
        .path
    )


def create_warehouse_folder(spark: SparkSession, job_name: str) -> str:
    """Create a folder in the session's warehouse for tables deleted on application exit."""
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    return warehouse.temporary_child(f"vitalframe-{job_name}").path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that all downstream reads see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="vitalframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
