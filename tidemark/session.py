"""Session settings and shared storage helpers.

Jobs keep intermediate tables in the shared folder the cluster names in
``spark.checkpoint.dir`` so that they survive the loss of an executor; a folder is
only created here when the session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make time bucketing independent of the machine's zone: report times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. Only a local session may lack one: it gets a
    fresh temporary folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job. All folders of an application lie together under
    the checkpoint root, so that their owner can remove them once it has ended."""
    return f"{checkpoint_root(spark)}/tidemark/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before files change, so that values drawn at random (generated uuids) and
    reads of the table being rewritten are fixed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Storage:
    """Path operations on the table's file system (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_file(self, path: str) -> bool:
        return bool(self._fs.isFile(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def rename(self, src: str, dst: str) -> bool:
        parent = self._p(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            s.getPath().getName()
            for s in self._fs.listStatus(self._p(path))
            if s.isDirectory()
        ]

    def glob(self, pattern: str) -> list[tuple[str, bool, int]]:
        """Paths matching a glob in one call: (path, is_dir, bytes)."""
        found = self._fs.globStatus(self._p(pattern))
        if found is None:
            return []
        return [(s.getPath().toString(), bool(s.isDirectory()), int(s.getLen())) for s in found]

    def files(self, path: str) -> list[tuple[str, int]]:
        """Data files directly in ``path``: (name, bytes), hidden files skipped."""
        if not self.exists(path):
            return []
        out = []
        for s in self._fs.listStatus(self._p(path)):
            name = s.getPath().getName()
            if s.isFile() and not name.startswith(("_", ".")):
                out.append((name, int(s.getLen())))
        return out

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex[:12]


# Small side tables (partition lists, zone cells, correction keys) are broadcast only
# after a count proves them small; beyond this the planner's shuffle join is used.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df``."""
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
