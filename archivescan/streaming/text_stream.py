"""Lines of text archives extracted continuously as the archives land.

Each micro-batch expands its archives and writes the lines to a Parquet
folder partitioned by batch id; a batch replayed after a restart overwrites
its own partition, and the checkpoint records the archives already read, so
every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from archivescan.operators.text_lines import chunk_lines, scan_text
from archivescan.session import ensure_workers, intermediates_mark, release_intermediates, stage_path
from archivescan.sources.files import select_files
from archivescan.streaming.sources import listing_stream, run_to_end


def start_lines(files: DataFrame, out: str, checkpoint: str, glob: str = "*.zip", available_now: bool = True):
    """Start a query writing the lines of arriving archives to ``out``, one folder per batch."""
    ensure_workers(files.sparkSession)

    spark = files.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        mark = intermediates_mark()
        scan = scan_text(select_files(batch, glob=glob, recursive=True))
        chunk_lines(scan.chunks).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        scan.rejections.write.mode("overwrite").parquet(f"{out}_quarantine/batch_id={batch_id}")
        release_intermediates(spark, since=mark)

    writer = files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def zip_text_stream_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stream ``text_archives`` into a folder of lines and return what was written."""
    out = stage_path(spark, "stream-lines")
    checkpoint = stage_path(spark, "stream-lines-checkpoint")
    run_to_end(start_lines(listing_stream(spark, tables, "text_archives"), out, checkpoint))
    return spark.read.parquet(out).select("archive", "member_index", "member", "line_no", "text")
