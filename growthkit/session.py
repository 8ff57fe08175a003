"""Session settings and shared storage locations.

Jobs that persist intermediate tables write them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local
temporary folder, so a lost executor can always re-read them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured to be small) and splits
# skewed partitions, such as the collective household's.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    A session in local mode that names none gets a fresh scratch folder on
    this machine (the only machine there is); on a cluster a missing setting
    is an error, since a machine-local folder would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="growthkit-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def stage_dir(spark: SparkSession, stage: str, *inputs: str) -> str:
    """A new folder for one run of a stage, under a folder named by the stage and its inputs.

    Every call returns a folder that does not exist yet, so a rerun never
    appends to or deletes an earlier run's output; the newest run folder is
    the current one.
    """
    key = hashlib.sha1("\x00".join(i if "://" in i else os.path.abspath(i) for i in inputs).encode()).hexdigest()[:12]
    run = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return os.path.join(checkpoint_root(spark), "growthkit", f"{stage}-{key}", f"run-{run}")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame that reads it back.

    The reloaded DataFrame has no lineage to the original plan, so later
    failures recompute from the written files, not from the raw inputs. An
    existing folder is an error, never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs that run inside hand rows to Python in batches of about ``size``, unless the session sets a size itself.

    Otherwise a batch is 10,000 rows, however long their texts are, and an executor holds
    several times its size outside the heap for every running task.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def write_and_measure(df: DataFrame, path: str, **measures: Column) -> tuple[DataFrame, dict]:
    """:func:`write_and_reload`, with aggregates of ``df`` that are taken while it is written.

    They belong to the tasks that write, whose results count once even when an
    executor is lost, so no further job has to read the rows again.
    """
    seen = Observation()
    first, *others = (measure.alias(name) for name, measure in measures.items())
    reloaded = write_and_reload(df.observe(seen, first, *others), path)
    return reloaded, seen.get


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of the files under ``paths``, hashed.

    Uses the Hadoop file system API, so it works for any store Spark reads.
    """
    parts = []
    for p in paths:
        fs, hpath = _hadoop_fs(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


@lru_cache(maxsize=1)
def code_signature() -> str:
    """A hash of this package's source files, so that stages made by other code are not reused."""
    found = sorted(Path(__file__).parent.rglob("*.py"))
    return hashlib.sha1(b"\x00".join(f.read_bytes() for f in found)).hexdigest()[:8]


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` whose write finished (they hold ``_SUCCESS``), in name order."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    done = []
    for st in fs.listStatus(hpath):
        if st.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(st.getPath().toString())
    return sorted(done)


def reuse_stage(spark: SparkSession, stage: str, inputs: list[str], build) -> DataFrame:
    """Read a stage written earlier from the same input files, or build, write and read it.

    The stage folder is named by the stage and signatures of its inputs and of this
    package's code, so changed inputs or code get a new folder and the rest is computed once.
    Each write goes to its own attempt folder; the first finished attempt is
    read, and an unfinished one is left alone rather than deleted.
    """
    root = checkpoint_root(spark)
    folder = os.path.join(root, "growthkit", "stages", f"{stage}-{input_signature(spark, inputs)}-{code_signature()}")
    done = complete_attempts(spark, folder)
    if done:
        return spark.read.parquet(done[0])
    return write_and_reload(build(), os.path.join(folder, f"attempt-{uuid.uuid4().hex[:12]}"))
