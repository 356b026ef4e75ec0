"""Ingestion of the delivery stream into the landing zone as JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, octet_length
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators import events
from wardlake.parallel import run_concurrently
from wardlake.schemas import DAY_COLUMNS
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import cached
from wardlake.sources.store import MicroBatch
from wardlake.streaming import runner

FLUSH_SECONDS = 300
FLUSH_BYTES = 128 * 1024 * 1024


def start_landing(
    lines: DataFrame,
    stores: Stores,
    checkpoint_path: str,
    interval_seconds: int | None = FLUSH_SECONDS,
    flush_bytes: int = FLUSH_BYTES,
) -> StreamingQuery:
    """Start a query that appends parseable lines to ``raw`` and malformed lines to ``errors``.

    Lines are written unchanged and partitioned by arrival date. Files roll over at about ``flush_bytes`` or at the
    end of the trigger interval, whichever comes first. The size limit applies per file because a per-batch limit
    would cap throughput at 128 MB per five minutes.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        parsed_lines = events.parse_lines(events.with_arrival_day(batch_df)).select(
            *DAY_COLUMNS, "error_type", "line"
        )
        with cached(parsed_lines):
            avg_line_bytes = parsed_lines.agg(avg(octet_length("line") + 1)).first()[0]
            if avg_line_bytes is None:
                return
            rows_per_file = max(1, int(flush_bytes / avg_line_bytes))
            with stores.writing():
                run_concurrently(
                    stores.spark,
                    lambda: stores.raw.append_once(
                        parsed_lines.filter("error_type IS NULL"), batch, rows_per_file
                    ),
                    lambda: stores.errors.append_once(
                        parsed_lines.filter("error_type IS NOT NULL"),
                        batch,
                        rows_per_file,
                    ),
                )

    return runner.start(lines, write_batch, checkpoint_path, interval_seconds)
