"""Where published tables live: Parquet folders under the cluster's shared checkpoint folder.

Every pipeline run writes into a folder of its own, and every table is written once into a
fresh path, so a rerun never overwrites or deletes what an earlier run produced. A table
that must be "replaced" (a quarantine on replay, a refreshed balance) is written as a new
version and readers pick the newest committed one. Written tables also cut lineage: a
later stage reads the files, so losing an executor never replays the whole pipeline.

What a stage writes becomes visible to later runs when the stage is complete, by one append to
the list of stages. A stage that died midway leaves folders that nobody reads, so it can be
run again and its log rows count once.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Tables are read far more often than written, and smaller in this codec than in Spark's default.
CODEC = "zstd"
STAGES = "_stages"
STAGE_LIST = "stage string, name string, folder string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none (a local test session), a temporary folder is created and
    set; on a cluster the setting is required, because executors must share the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_id(prefix: str = "run") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never repeats the work behind them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` marks a root this process created: nothing exists there except what it
        writes, so existence checks need no file-system probe."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.fresh = fresh
        self._known: set[str] = set()
        self._building: list[list[tuple[str, str]]] = []  # (table, folder) per stage under way
        self._stages: set[str] | None = set() if fresh else None
        self._folders: dict[str, list[str]] = {}

    def completed(self) -> set[str]:
        """The stages that are complete; of an existing root, the list is read once."""
        if self._stages is None:
            self._stages = set()
            if self.exists(STAGES):
                for row in self.spark.read.schema(STAGE_LIST).parquet(f"{self.root}/{STAGES}").collect():
                    self._stages.add(row["stage"])
                    if row["name"] is not None:
                        self._folders.setdefault(row["name"], []).append(row["folder"])
        return self._stages

    @contextmanager
    def stage(self, name: str):
        """Everything written inside becomes part of the store if the block succeeds."""
        self.completed()
        written: list[tuple[str, str]] = []
        self._building.append(written)
        try:
            yield
            rows = [(name, None, None), *((name, table, folder) for table, folder in written)]
            self.write_at(STAGES, self.spark.createDataFrame(rows, STAGE_LIST).coalesce(1),
                          mode="append")
            self._stages.add(name)
        except BaseException:
            for table, folder in written:
                self._folders[table].remove(folder)
            raise
        finally:
            self._building.pop()

    def new_path(self, name: str) -> str:
        """A fresh folder for ``name``, which belongs to the stage under way."""
        folder = f"{name}/{new_run_id('v')}"
        self._building[-1].append((name, folder))
        self._folders.setdefault(name, []).append(folder)
        return f"{self.root}/{folder}"

    def paths(self, name: str) -> list[str]:
        """The folders that hold a table: several for a log, one for any other."""
        self.completed()
        return [f"{self.root}/{folder}" for folder in self._folders.get(name) or [name]]

    def path(self, name: str) -> str:
        return self.paths(name)[-1]

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Writes a table of the stage under way."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(self.new_path(name), compression=CODEC)

    def write_at(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                 mode: str = "errorifexists") -> None:
        """Writes to the folder ``name`` itself, for tables with a commit log of their own."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}", compression=CODEC)
        self._known.add(name)

    def publish_once(self, name: str, df: DataFrame) -> bool:
        """Writes ``df`` as the folder ``name``, or returns False if another writer has published
        that name first. The rows are written aside and then renamed, which a shared file system
        does for one writer only."""
        from py4j.protocol import Py4JJavaError

        draft = f"_drafts/{new_run_id('draft')}"
        self.write_at(draft, df.coalesce(1))
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        source, target = (hadoop.Path(f"{self.root}/{path}") for path in (draft, name))
        conf = context._jsc.hadoopConfiguration()
        source = source.getFileSystem(conf).makeQualified(source)
        files = hadoop.FileContext.getFileContext(source.toUri(), conf)
        files.mkdir(target.getParent(), None, True)
        without_overwriting = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            files.rename(source, target, without_overwriting)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def published(self, name: str, schema: StructType) -> DataFrame:
        """What writers have published below ``name`` so far, wherever they run."""
        try:
            return (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                    .parquet(f"{self.root}/{name}"))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in (error.getCondition() or ""):
                raise
            return self.spark.createDataFrame([], schema)

    def append_log(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Appends rows to a fixed-schema log: columns aligned to ``schema`` (missing ones as
        typed NULLs, extra ones dropped)."""
        from ledgerflow.sources.tables import align_to_schema

        self.write(name, align_to_schema(df, schema))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*self.paths(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The table, or an empty frame of ``schema`` when it was never written."""
        self.completed()
        if self._folders.get(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        if name in self._known or self._folders.get(name):
            return True
        if self.fresh:
            return False
        try:
            self.spark.read.parquet(f"{self.root}/{name}").schema
        except AnalysisException:
            return False
        self._known.add(name)
        return True
