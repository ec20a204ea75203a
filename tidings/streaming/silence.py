"""Alerts for outlets that fall silent, raised from the landing stream while they are silent.

Each outlet has its own state: when it last landed and how many rows it has brought. A timer
waits for its next landing. Time is what the stream itself has reached, by the landing times of
all outlets, so a replayed or restarted stream raises the same alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = "outlet string, last_landed_at timestamp, landed_rows bigint"
_STATE_SCHEMA = "last_landed_at timestamp, landed_rows bigint, told boolean"
# Rows as old as the watermark count as late, so it stays a second behind and the timers with it.
_BEHIND = pd.Timedelta(seconds=1)


def _landings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count rows per outlet and landing time before they are shuffled: a busy outlet becomes a few rows."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["outlet", "landed_at"], use_threads=False).aggregate([([], "count_all")])
        yield from counted.select(["outlet", "landed_at", "count_all"]).rename_columns(["outlet", "landed_at", "landed_rows"]).to_batches()


def _watch(silence: pd.Timedelta):
    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        outlet, alerts = key[0], []
        if not outlet:
            return
        last, rows, told = state.get if state.exists else (None, 0, False)
        last = None if last is None else pd.Timestamp(last)
        if state.hasTimedOut:
            alerts.append((outlet, last, rows))
            state.update((last.to_pydatetime(), rows, True))
        else:
            landed = pd.concat(frames).groupby("landed_at")["landed_rows"].sum().sort_index()
            for at, count in landed.items():
                if last is not None and at - last > silence and not told:
                    alerts.append((outlet, last, rows))
                if last is None or at > last:
                    last, told = at, False
                rows += int(count)
            if last is None:
                return
            state.update((last.to_pydatetime(), rows, told))
            due = (last + silence - _BEHIND).value // 1_000_000
            if not told:
                state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        if alerts:
            yield pd.DataFrame(alerts, columns=["outlet", "last_landed_at", "landed_rows"])

    return watch


def silences(records: DataFrame, days: float = 30, outlet: str = "source_name", landed: str = "landed_at") -> DataFrame:
    """A stream of alerts: one for each time that an outlet lands nothing for more than ``days``.

    An alert holds the outlet's latest landing and all rows it had brought by then. It comes as
    soon as anything lands past the limit, or with the outlet's own return. Outlets are told
    apart by name, spaces around it and case aside; rows without one only move time on.
    Landing times must not fall from one micro-batch to the next. Silences are timed to the millisecond.
    """
    rows = records.select(F.lower(F.trim(outlet)).alias("outlet"), F.col(landed).alias("landed_at"))
    counted = rows.mapInArrow(_landings, "outlet string, landed_at timestamp, landed_rows bigint")
    return (counted.withWatermark("landed_at", f"{int(_BEHIND.total_seconds())} seconds").groupBy("outlet")
            .applyInPandasWithState(_watch(pd.Timedelta(days=days)), ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def start_silence_alerts(records: DataFrame, alerts_root: str, checkpoint: str, days: float = 30, available_now: bool = True) -> StreamingQuery:
    """Append every alert to ``alerts_root`` once, also across restarts from the checkpoint."""
    writer = (silences(records, days).writeStream.format("parquet").outputMode("append")
              .option("path", alerts_root).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
