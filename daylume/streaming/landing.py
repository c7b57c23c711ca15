"""Read landing folders as streams, and run streaming queries to completion or until they are asked to stop."""

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Event
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_millis
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from daylume.operators.evaluation import cached, disable_broadcast
from daylume.session import configure_for_large_rows
from daylume.sinks.tables import append_idempotent, read_log, write_log
from daylume.sources.files import is_packed, read_listed_spectra, validate_contents
from daylume.sources.folders import LISTING_SCHEMA, list_source_files
from daylume.sources.tables import SCHEMAS
from daylume.storage import StoragePath

FILES_PER_BATCH = 256

_POLL_SECONDS = 0.2

Handler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming job.

    The job resumes from ``checkpoint``. With ``once`` it processes the available input and exits. Otherwise it
    triggers every ``interval`` (each job has its own default) until ``stop`` is set. An in-flight batch always
    completes before the job stops.

    A backlog is processed in full, ``max_files_per_batch`` Parquet files at a time. The driver keeps the name of
    every such file in memory, about 200 bytes each, because a late-arriving file can be of any age.
    """

    checkpoint: str
    once: bool = False
    interval: str | None = None
    max_files_per_batch: int = FILES_PER_BATCH
    stop: Event = field(default_factory=Event)

    def replies(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read the Parquet files of captured API replies at ``landing`` as a stream."""
        return self._reader(spark, SCHEMAS["api_replies"]).parquet(
            _to_stream_source_path(spark, landing)
        )

    def process_spectro_files(
        self,
        spark: SparkSession,
        landing: str,
        handler: Handler,
        default_interval: str,
        rejects_path: str,
    ) -> None:
        """Run ``process`` on the spectrometer files at ``landing``, either raw or packed into a Parquet table.

        Raw files are listed on the executors, and new ones are appended to a manifest in the checkpoint folder. The
        stream reads the manifest, so the driver never holds their names. Empty and unreadable files are logged to
        ``rejects_path``.
        """
        if is_packed(landing):
            packed_stream = self._reader(spark, SCHEMAS["spectro_files"]).parquet(
                _to_stream_source_path(spark, landing)
            )
            self.process(packed_stream, handler, default_interval)
            return
        manifest_path = f"{self.checkpoint}/listed-files"
        StoragePath(spark, manifest_path).make_folder()

        def update_manifest() -> None:
            known_df = disable_broadcast(read_log(spark, manifest_path, LISTING_SCHEMA))
            with cached(
                list_source_files(spark, [landing]).join(
                    known_df, ["store", "location"], "left_anti"
                )
            ) as new_df:
                write_log(new_df.hint("rebalance"), manifest_path, LISTING_SCHEMA)

        def process_batch(listing_df: DataFrame, batch_token: str) -> None:
            with cached(read_listed_spectra(listing_df)) as files_df:
                append_idempotent(
                    validate_contents(files_df).rejected, rejects_path, batch_token
                )
                handler(files_df, batch_token)

        manifest_stream = self._reader(spark, LISTING_SCHEMA).parquet(manifest_path)
        self.process(manifest_stream, process_batch, default_interval, update_manifest)

    def process(
        self,
        stream: DataFrame,
        handler: Handler,
        default_interval: str,
        poll_source: Callable[[], None] | None = None,
    ) -> None:
        """Call ``handler`` on each micro-batch with an idempotency token that repeats only if the batch is replayed.

        ``poll_source`` is called at startup and after every interval, for sources that cannot discover new input
        on their own.
        """
        spark = stream.sparkSession
        interval = self.interval or default_interval
        stream_id = self._stream_id(spark)
        poll_if_due = (
            _throttle(poll_source, _interval_to_seconds(spark, interval))
            if poll_source
            else lambda: None
        )
        poll_if_due()
        query = (
            stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"{stream_id}-{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **(
                    {"availableNow": True}
                    if self.once
                    else {"processingTime": interval}
                )
            )
            .start()
        )
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not self.stop.is_set():
                if not self.once:
                    poll_if_due()
            last_batch_ts = _get_last_batch_timestamp(query)
            _wait_while(
                query,
                lambda: query.status["isTriggerActive"]
                and _get_last_batch_timestamp(query) == last_batch_ts,
            )
        finally:
            query.stop()

    def _stream_id(self, spark: SparkSession) -> str:
        """Return an ID that persists with the checkpoint. Batch IDs alone would collide across checkpoints."""
        marker = StoragePath(spark, self.checkpoint) / "stream-id"
        if not marker.exists():
            marker.write_text(uuid4().hex)
        return marker.read_text()

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        configure_for_large_rows(spark)
        # By default Spark skips files a week older than the newest one, which can drop copies with preserved mtimes.
        return spark.readStream.schema(schema).options(
            maxFileAge="36500d", maxFilesPerTrigger=self.max_files_per_batch
        )


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_millis(epoch_plus_interval)).first()[0] / 1000


def _throttle(action: Callable[[], None], seconds: float) -> Callable[[], None]:
    """Return a function that runs ``action`` unless it last ran less than ``seconds`` ago."""
    next_run_time = time.monotonic()

    def run_if_due() -> None:
        nonlocal next_run_time
        if time.monotonic() >= next_run_time:
            action()
            next_run_time = time.monotonic() + seconds

    return run_if_due


def _wait_while(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until the query terminates or the condition becomes false. Raises if the query failed."""
    while not query.awaitTermination(_POLL_SECONDS) and condition():
        pass


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, since file streams require a folder or glob."""
    location = StoragePath(spark, path)
    return f"{location.parent}/{{{location.name}}}" if location.is_file() else path
