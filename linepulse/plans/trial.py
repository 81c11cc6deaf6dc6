"""A sandbox for running a job or service on stored tables without touching production outputs."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from linepulse.session import create_streaming_session
from linepulse.sources import replay
from linepulse.sources.bus import FolderBus
from linepulse.sources.datasets import (
    dataset_path,
    read_archive,
    read_dataset,
    stream_table,
)
from linepulse.storage import scratch_folder
from linepulse.streaming.runtime import StreamConfig, StartedQueries, run_replay

ServiceStarter = Callable[[SparkSession], StartedQueries]
MonitorStarter = Callable[[DataFrame, str, StreamConfig], StreamingQuery]


class RunContext:
    """The input data directory and temporary output locations for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark, "trial")
        self.inbox = (self.folder / "inbox").path
        self.topics = (self.folder / "topics").path
        self.output = (self.folder / "output").path
        self.set_aside = (self.folder / "set_aside").path
        self.progress = StreamConfig(
            (self.folder / "checkpoint").path, every=timedelta(0)
        )

    def source(self, dataset: str) -> str:
        """Return the path of an input dataset."""
        return dataset_path(self.data_dir, dataset)

    def published(self, *topics: str) -> DataFrame:
        """Read the messages this run published to ``topics`` (all topics by default)."""
        return FolderBus((self.folder / "topics").create()).read(topics or None)

    def replay_logs(self, start: ServiceStarter) -> None:
        """Replay the edge logs, in id order per file, to a service that reads from ``inbox``."""
        session = create_streaming_session(self.spark)
        logs = read_dataset(session, self.data_dir, "raw_logs")
        batches = replay.replay_in_batches(
            logs, ["id", "source_file"], self.folder / "inbox"
        )
        run_replay(batches, lambda: start(session))

    def replay_messages(
        self, dataset: str, topics: Sequence[str], start: ServiceStarter
    ) -> None:
        """Replay ``topics``, in arrival order, to a service that uses ``inbox`` as its bus."""
        session = create_streaming_session(self.spark)
        messages = read_dataset(session, self.data_dir, dataset).where(
            col("topic").isin(*topics)
        )
        batches = replay.deliver_messages(messages, self.folder / "inbox")
        run_replay(batches, lambda: start(session))

    def replay_archive(
        self,
        prefilter: Callable[[DataFrame], DataFrame],
        order_by: Sequence[str],
        start: MonitorStarter,
    ) -> None:
        """Replay the archive, sorted by ``order_by``, to a monitor that writes to ``output``.

        ``prefilter`` is the monitor's first step. Applying it here too pushes it down to the scan.
        """
        session = create_streaming_session(self.spark)
        events = prefilter(read_archive(session, self.data_dir))

        def start_monitor() -> StreamingQuery:
            return start(
                stream_table(session, self.inbox, events.schema),
                self.output,
                self.progress,
            )

        run_replay(
            replay.replay_in_batches(events, order_by, self.folder / "inbox"),
            start_monitor,
        )
