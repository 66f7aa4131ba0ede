"""Streaming jobs over submitted records.

Submitted records arrive as Parquet files in a folder and are read with
their declared schema. Redeliveries repeat a message exactly (same
intake_id and received_at). Each micro-batch drops the messages that a log of
earlier batches already holds, so a copy may come any time later and messages
may arrive in any order: no watermark discards them.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to its own epoch folder with overwrite, so a restart after a
stop replays an unfinished epoch into the same folder: nothing is lost and
nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery

from twinseek.operators import intake as ik
from twinseek.session import output_dir

INTAKE_SCHEMA = T.StructType([
    T.StructField("intake_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in ["name", "first_name", "last_name", "full_name", "email", "phone",
                                                 "zip", "city", "state", "address", "dob", "amount"]],
])


def read_intake_stream(spark: SparkSession, folder: str, files: str = "intake*.parquet") -> DataFrame:
    """Submitted records as a stream: the Parquet files, or folders of part files, in ``folder`` whose names match ``files``."""
    return spark.readStream.schema(INTAKE_SCHEMA).parquet(f"{folder.rstrip('/')}/{files}")


def start_log(spark: SparkSession, log: str) -> None:
    """An empty first entry, so that a message log can be read before anything arrives."""
    spark.createDataFrame([], INTAKE_SCHEMA).write.mode("ignore").parquet(f"{log}/epoch=-1")


def log_first_deliveries(batch: DataFrame, epoch_id: int, log: str) -> DataFrame:
    """Store the messages of a micro-batch that no earlier one delivered, and return them.

    A redelivered copy keeps its arrival time, so only log entries within the
    batch's span of arrival times are read, however late the copy comes. A
    batch that is run again after a failure replaces its own entry.
    """
    spark = batch.sparkSession
    span = batch.agg(F.min("received_at").alias("low"), F.max("received_at").alias("high")).first()
    seen = spark.read.schema(INTAKE_SCHEMA).parquet(log).where(F.col("epoch") != epoch_id)
    if span["low"] is not None:
        seen = seen.where(F.col("received_at").isNull() | F.col("received_at").between(F.lit(span["low"]), F.lit(span["high"])))
    path = f"{log}/epoch={epoch_id}"
    batch.dropDuplicates(["intake_id"]).join(seen.select("intake_id"), "intake_id", "left_anti") \
        .select(*INTAKE_SCHEMA.names).write.mode("overwrite").parquet(path)
    return spark.read.schema(INTAKE_SCHEMA).parquet(path)


def _run(query_writer, trigger_once: bool) -> StreamingQuery:
    """Start a query; with ``trigger_once`` it has worked off all input when this returns."""
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def redelivery_dedup(spark: SparkSession, folder: str, sink: str | None = None, trigger_once: bool = True) -> str:
    """Stream submitted records to a Parquet table, each message once; returns the table folder."""
    sink = sink or output_dir(spark, "intake_dedup")
    start_log(spark, f"{sink}/data")

    def store(batch: DataFrame, epoch_id: int) -> None:
        log_first_deliveries(batch, epoch_id, f"{sink}/data")

    writer = read_intake_stream(spark, folder).writeStream.foreachBatch(store) \
        .option("checkpointLocation", f"{sink}/_checkpoint")
    _run(writer, trigger_once)
    return f"{sink}/data"


def intake_redelivery_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted message once, after streaming the whole intake."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(redelivery_dedup(spark, folder)).select(*INTAKE_SCHEMA.names)


def daily_counts(spark: SparkSession, folder: str, sink: str | None = None, trigger_once: bool = True) -> str:
    """Stream per-day submission counts, updating a day when late records arrive; returns the sink folder."""
    sink = sink or output_dir(spark, "intake_daily")
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")

    def store(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/updates/epoch={epoch_id}")

    # The engine keeps the ids seen and one row of counts a day between batches, so a batch reads only its own messages.
    days = read_intake_stream(spark, folder).select("intake_id", F.to_date("submitted_at").alias("day"), late.cast("long").alias("late")) \
        .dropDuplicates(["intake_id"]).where("day IS NOT NULL").groupBy("day") \
        .agg(F.count(F.lit(1)).alias("submissions"), F.sum("late").alias("late"))
    _run(days.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{sink}/_checkpoint"), trigger_once)
    return f"{sink}/updates"


def latest_per_key(updates: DataFrame, key: str) -> DataFrame:
    """The row of the newest epoch for every key of an update log."""
    w = Window.partitionBy(key).orderBy(F.col("epoch").desc())
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")


def intake_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions and late arrivals per day of submission, after streaming the whole intake."""
    updates = spark.read.parquet(daily_counts(spark, folder))
    return latest_per_key(updates, "day").select("day", F.col("submissions").cast("long"), F.col("late").cast("long"))


def continuous_check(spark: SparkSession, folder: str, sink: str | None = None, trigger_once: bool = True) -> str:
    """Run the duplicate check on every micro-batch of submitted records; returns the results folder.

    The stored records' keys are derived once and written below the sink
    before the stream starts, and the model and cluster map are read once,
    so a micro-batch only scans the keyed stored records and its own rows.
    """
    from twinseek.plans.intake import check_batch
    from twinseek.plans.persons import keyed_persons, stored_model
    from twinseek.sources.sinks import write_parquet
    from twinseek.sources.tables import read_table

    sink = sink or output_dir(spark, "intake_check_stream")
    stored = write_parquet(keyed_persons(spark, folder), f"{sink}/stored_keys")
    n = stored.count()
    model = stored_model(spark, folder)
    clusters = write_parquet(read_table(spark, folder, "cluster_map").select("unique_id", "cluster_id"),
                             f"{sink}/cluster_map")

    start_log(spark, f"{sink}/messages")

    def check(batch: DataFrame, epoch_id: int) -> None:
        batch = log_first_deliveries(batch, epoch_id, f"{sink}/messages")
        _, quarantine = ik.conform(batch)
        quarantine.write.mode("overwrite").parquet(f"{sink}/quarantine/epoch={epoch_id}")
        result = check_batch(spark, folder, batch, n, stored, model, clusters)
        result.write.mode("overwrite").parquet(f"{sink}/results/epoch={epoch_id}")

    writer = read_intake_stream(spark, folder).writeStream.foreachBatch(check).option("checkpointLocation", f"{sink}/_checkpoint")
    _run(writer, trigger_once)
    return f"{sink}/results"


def check_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate check of every submitted message, after streaming the whole intake."""
    results = spark.read.parquet(continuous_check(spark, folder))
    return results.select("intake_id", "result", "cluster_id", "match_probability", "best_unique_id")
