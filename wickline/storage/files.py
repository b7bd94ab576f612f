"""File operations that Spark's readers and writers do not provide, for any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


def get_checkpoint_path(output: str) -> str:
    """Return a stream's checkpoint path. It is under `output` because table commit numbers follow its batch IDs."""
    return f"{output}/_checkpoint"


class Files:
    """File operations on HDFS, object stores or local disk, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._hadoop.Path

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, pattern: str) -> bool:
        """Return whether a path exists or a glob pattern has any matches."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def is_folder(self, path: str) -> bool:
        """Return whether a path exists and is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, folder: str) -> list[str]:
        """The names in a folder, sorted; none if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """The bytes in a file, or in all files below a folder; 0 if the path does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def modified_ms(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file; fail if it exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def copy(self, source: str, target: str) -> None:
        """Copy a file to `target` as a stream, overwriting any existing file."""
        self._hadoop.FileUtil.copy(
            *self._locate(source),
            *self._locate(target),
            False,
            True,
            self._configuration,
        )


class OwnFolder:
    """A directory that this process creates and can therefore safely delete."""

    def __init__(self, fs: Files, path: str):
        self._files = fs
        self._system, self._location = fs._locate(path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} already exists, so it is not this job's own")
        self._system.mkdirs(self._location)
        self.path = path

    def child(self, name: str) -> str:
        """Return the path of a direct child of this directory."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} does not name an entry of {self.path}")
        return f"{self.path}/{name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)
