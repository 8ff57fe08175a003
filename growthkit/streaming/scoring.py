"""Streaming scorer: validate, score and explain scoring requests as they arrive.

Pipeline per micro-batch:

1. Requests are grouped by ``request_id`` in a streaming aggregation, whose state keeps
   each id's earliest arrival and the times of the first and the latest batch that held it.
   An id is new when those two are the same, so a retry of an answered id produces
   nothing, whichever batch it lands in. Spark records the time of every batch in the
   checkpoint, so a replayed batch decides alike. State lives on disk (RocksDB).
2. Each first arrival is checked against the input contract. Valid ones
   are scored and explained with the same column expressions as the batch
   jobs; invalid ones go to a quarantine table with their errors.
3. Both outputs are written under a folder named by the batch id, each
   write in its own attempt folder. A batch replayed after a failure finds
   its finished attempt and writes nothing again (an unfinished attempt is
   ignored and left alone), so restarts neither lose nor repeat outputs; the
   checkpoint records progress and state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthkit import presets
from growthkit.operators import score as sc
from growthkit.session import complete_attempts
from growthkit.sources.bundle import ScoringBundle
from growthkit.sources.modules import REFERENCE_TABLES

REQUEST_SCHEMA = REFERENCE_TABLES["score_requests"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTPUT_COLUMNS = ("request_id", "received_at", "prediction", "risk_label", "probability", "response")


def first_arrival_stream(requests: DataFrame) -> DataFrame:
    """First arrival of every request id that no earlier batch held; for output mode ``update``.

    Of several arrivals in one batch the earliest counts, ties by payload and source.
    """
    arrival = F.struct("received_at", "payload", "source", "hhid14", "sent_at")
    seen = requests.select("request_id", arrival.alias("arrival"), F.current_timestamp().alias("batch_time")).groupBy("request_id").agg(
        F.min("arrival").alias("first"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("latest_batch"))
    return seen.where("first_batch = latest_batch").select("request_id", "first.*")


def score_batch(batch: DataFrame, bundle: ScoringBundle) -> tuple[DataFrame, DataFrame]:
    """(responses of valid requests, rejected requests with errors) for first arrivals."""
    from growthkit.plans.requests import responses

    checked = sc.enforce_contract(batch).withColumn("received_at", F.col("received_at").cast("timestamp"))
    valid = checked.filter("valid").select("request_id", "received_at", *[F.col(f).cast("double") for f in presets.FEATURES])
    out = responses(valid, bundle).select(*OUTPUT_COLUMNS)
    bad = checked.filter(~F.col("valid")).select("request_id", "received_at", "source", "errors")
    return out, bad


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory.

    Each part of the state is committed with every batch, however few requests it got, so
    there are no more parts than cores. A restarted query keeps the number it began with.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE, "spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def start_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    bundle: ScoringBundle,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scorer over Parquet request files landing in ``source_dir``.

    ``files_per_batch`` caps the files read per micro-batch. With
    ``available_now`` the query processes what has landed and stops; without
    it, it keeps polling.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    firsts = first_arrival_stream(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        targets = {"out": f"{output_dir}/batch={batch_id}", "bad": f"{quarantine_dir}/batch={batch_id}"}
        pending = {k: t for k, t in targets.items() if not complete_attempts(spark, t)}
        if not pending:
            return
        # Both outputs read the batch, and computing it again would read the state again.
        held = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            out, bad = score_batch(held, bundle)
            attempt = uuid.uuid4().hex[:12]
            frames = {"out": out, "bad": bad}
            for key, target in pending.items():
                frames[key].write.parquet(f"{target}/attempt={attempt}")
        finally:
            held.unpersist()

    writer = firsts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def finished_batches(spark: SparkSession, folder: str) -> list[str]:
    """The first finished attempt of every batch written under ``folder``."""
    paths = []
    for batch in complete_batch_folders(spark, folder):
        done = complete_attempts(spark, batch)
        if done:
            paths.append(done[0])
    return paths


def complete_batch_folders(spark: SparkSession, folder: str) -> list[str]:
    from growthkit.session import _hadoop_fs

    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory() and st.getPath().getName().startswith("batch="))


def read_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stream's answers so far: one finished attempt per batch."""
    paths = finished_batches(spark, output_dir)
    if not paths:
        return spark.createDataFrame([], "request_id long, received_at timestamp, prediction int, risk_label string, probability double, response string")
    return spark.read.parquet(*paths).select(*OUTPUT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected first arrivals so far: one finished attempt per batch."""
    paths = finished_batches(spark, quarantine_dir)
    if not paths:
        return spark.createDataFrame([], "request_id long, received_at timestamp, source string, errors array<string>")
    return spark.read.parquet(*paths)
