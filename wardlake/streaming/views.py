"""Streaming materialized views over the request feed and the metric stream.

No watermark is set, so late data is never dropped. State size grows with the number of requests and five-minute
windows, not the number of metric points. Each micro-batch upserts only the keys that changed.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.functions.times import utc_month
from wardlake.operators import metrics
from wardlake.operators.requests import request_states
from wardlake.plans import edits
from wardlake.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, record
from wardlake.sources.scratch import cached
from wardlake.sources.store import MicroBatch, Store
from wardlake.streaming import runner
from wardlake.streaming.runner import DEFAULT_INTERVAL_SECONDS

REQUEST_STATE_SCHEMA = record(
    request_id=TEXT,
    status=TEXT,
    removed=BOOLEAN,
    last_sequence_number=LONG,
    last_changed_at=TIME,
    first_changed_at=TIME,
    n_changes=LONG,
)
_WINDOW_KEY_SCHEMA = record(environment=TEXT, window_start=TIME)
SERVICE_WINDOW_SCHEMA = record(
    _WINDOW_KEY_SCHEMA,
    invocations=DOUBLE,
    errors=DOUBLE,
    avg_duration_ms=DOUBLE,
    max_duration_ms=DOUBLE,
)
METRIC_WINDOW_SCHEMA = record(
    _WINDOW_KEY_SCHEMA,
    name=TEXT,
    n_points=LONG,
    sum_value=DOUBLE,
    avg_value=DOUBLE,
    max_value=DOUBLE,
)
ALARM_EPISODE_SCHEMA = record(
    environment=TEXT,
    alarm=TEXT,
    fired_at=TIME,
    cleared_at=TIME,
    n_windows=LONG,
    peak=DOUBLE,
)


@dataclass(frozen=True)
class MaterializedView:
    """The persisted result of a streaming aggregation, partitioned by the month of the ``dated_by`` column.

    That column is either part of the key or a ``min`` aggregate, so a row never moves to a later partition.
    """

    store: Store
    key: tuple[str, ...]
    dated_by: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: tuple[str, ...],
        time_column: str,
    ) -> Self:
        store = Store(
            spark,
            path,
            record(schema, period=TEXT),
            partition_by=("period",),
            sort_by=key_columns,
        )
        return cls(store, key_columns, time_column)

    def update(self, batch_df: DataFrame, _batch: MicroBatch) -> None:
        """Upsert the changed rows, pruning partitions before the earliest month in the batch.

        If the key determines the month, only the partitions present in the batch are read.
        """
        updates = batch_df.withColumn("period", utc_month(self.dated_by))
        if self.dated_by in self.key or not self.store.exists():
            edits.upsert(self.store, updates, self.key, in_place=True)
            return
        self.store.recover()
        with cached(updates):
            (min_month,) = updates.agg(F.min("period")).first()
            partitions = [
                (month,)
                for (month,) in self.store.partitions()
                if month is None or min_month and month >= min_month
            ]
            edits.upsert(self.store, updates, self.key, among=partitions)

    def read(self) -> DataFrame:
        return self.store.read().drop("period")


def open_request_view(spark: SparkSession, path: str) -> MaterializedView:
    return MaterializedView.at(
        spark, path, REQUEST_STATE_SCHEMA, ("request_id",), "first_changed_at"
    )


def start_request_view(
    changes: DataFrame,
    view: MaterializedView,
    checkpoint_path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains each request's state. Late or duplicate changes never overwrite newer ones."""
    with runner.state_on_disk(changes.sparkSession):
        return runner.start(
            request_states(changes),
            view.update,
            checkpoint_path,
            interval_seconds,
            "update",
        )


def open_service_windows_view(spark: SparkSession, path: str) -> MaterializedView:
    return MaterializedView.at(
        spark,
        path,
        SERVICE_WINDOW_SCHEMA,
        ("environment", "window_start"),
        "window_start",
    )


def start_service_windows(
    points: DataFrame,
    view: MaterializedView,
    checkpoint_path: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that aggregates erasure service invocations, errors and durations per five-minute window."""
    return runner.start(
        metrics.service_metrics(points),
        view.update,
        checkpoint_path,
        interval_seconds,
        "update",
    )


class AlarmHistory:
    """Alarm episodes (fire and clear times), stored alongside the metric windows they are derived from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alarms: tuple[metrics.Alarm, ...] = metrics.SERVICE_ALARMS,
    ):
        self.alarms = alarms
        key_columns = ("environment", "name", "window_start")
        self.windows = MaterializedView.at(
            spark, f"{path}/windows", METRIC_WINDOW_SCHEMA, key_columns, "window_start"
        )
        self.episodes = Store(
            spark, f"{path}/episodes", ALARM_EPISODE_SCHEMA, partition_by=("alarm",)
        )

    def start(
        self,
        points: DataFrame,
        checkpoint_path: str,
        interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        monitored_points = points.filter(
            col("name").isin([alarm.metric for alarm in self.alarms])
        )
        return runner.start(
            metrics.window_statistics(monitored_points),
            self._update,
            checkpoint_path,
            interval_seconds,
            "update",
        )

    def read(self) -> DataFrame:
        return self.episodes.read()

    def _update(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the changed windows and recompute episodes that had not cleared before the earliest of them.

        Window partitions that predate both the changed windows and the affected episodes are not read.
        """
        with cached(batch_df):
            self.windows.update(batch_df, batch)
            (min_window_start,) = batch_df.agg(
                F.min(unix_seconds("window_start"))
            ).first()
        if min_window_start is None:
            return
        self.episodes.recover()
        cutoff = timestamp_seconds(lit(min_window_start))
        existing_episodes = self.episodes.read()
        is_affected = col("cleared_at") >= cutoff
        (min_month,) = (
            existing_episodes.filter(is_affected)
            .agg(utc_month(least(F.min("fired_at"), cutoff)))
            .first()
        )
        window_partitions = [
            (month,)
            for (month,) in self.windows.store.partitions()
            if month >= min_month
        ]
        breaches = metrics.find_breaches(
            self.windows.store.read(window_partitions), self.alarms
        )
        recomputed_episodes = metrics.alarm_episodes(breaches).filter(is_affected)
        alarm_partitions = {
            *self.episodes.partitions(),
            *((alarm.name,) for alarm in self.alarms),
        }
        self.episodes.rewrite(
            alarm_partitions,
            existing_episodes.filter(~is_affected).unionByName(recomputed_episodes),
            self.episodes.clustered,
        )
