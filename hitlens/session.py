"""Where jobs keep their outputs, and session facts they depend on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session without one gets a fresh temporary folder; a cluster session must name it.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="hitlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` if the caller names a folder, else one no earlier run has used, under the
    shared root."""
    return out.rstrip("/") if out else f"{shared_root(spark)}/hitlens/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df, eager: bool = True):
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


class Workspace:
    """Tables of one run, written under the shared root and read back.

    Reading a table back cuts its lineage, prunes columns and gives the planner true
    sizes, which iterated joins over ``checkpoint()`` don't.  ``drop`` removes only
    folders that this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self.written: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{len(self.written)}"
        self.written.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, last: int = 0) -> None:
        """Remove the written tables, but for the ``last`` ones."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.written[:len(self.written) - last]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self.written = self.written[len(self.written) - last:]
