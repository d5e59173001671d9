"""Current state of every stored file, kept up to date as scan rows stream in.

Scan rows may arrive in any order, late or repeated.  A streaming
aggregation keyed by path keeps, per file, the observation with the greatest
scan time (ties broken by size, then checksum, so replays agree) and the
number of rows seen.  No watermark is used: a late row must still count, so
the state holds one small row per distinct path, in the state store under
the checkpoint folder.

Each micro-batch appends its changed rows, tagged with the batch id, to a
changes table.  The current state of a file is its row from the highest
batch.  A batch replayed after a failure appends identical rows for the same
batch id, which the final reduction absorbs, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.schemas import CATALOG_SCHEMAS

STATE_COLUMNS = ["file_link", "file_size", "file_md5", "scanned_at", "scans"]


def scan_state_updates(scans: DataFrame) -> DataFrame:
    """Streaming aggregate: per path the latest observation and the number of rows."""
    latest = F.max(F.struct("scanned_at", "file_size", "file_md5")).alias("s")
    return (scans.groupBy("file_link").agg(latest, F.count(F.lit(1)).alias("scans"))
            .select("file_link", F.col("s.file_size").alias("file_size"),
                    F.col("s.file_md5").alias("file_md5"),
                    F.col("s.scanned_at").alias("scanned_at"), "scans"))


def _stream_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file source watches a folder; a single file is watched through its parent."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def run_file_scan(spark: SparkSession, source: str, run_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every scan file available under ``source`` and stop.

    Calling it again with the same ``run_dir`` resumes from the checkpoint and
    only reads files added since.
    """
    reader = spark.readStream.schema(CATALOG_SCHEMAS["stored_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _stream_folder(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    updates = scan_state_updates(reader.parquet(folder))
    changes = f"{run_dir}/changes"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(changes)

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{run_dir}/checkpoint")
             .foreachBatch(append_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_file_state(spark: SparkSession, run_dir: str) -> DataFrame:
    """(file_link, file_size, file_md5, scanned_at, scans): each path's row from its latest batch."""
    changes = spark.read.parquet(f"{run_dir}/changes")
    row = F.struct(*STATE_COLUMNS[1:])
    return (changes.groupBy("file_link").agg(F.max_by(row, "batch_id").alias("r"))
            .select("file_link", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS[1:]]))
