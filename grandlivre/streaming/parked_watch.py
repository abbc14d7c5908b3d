"""Report documents that stay parked too long, as the document log arrives.

The state of a document is the time it was first parked and the time it was first posted
or deleted. A timer in event time wakes it when its time is up and no late event can clear
it any more. Progress and state lie in the stream's checkpoint folder and reports go to a
Parquet table whose writes Spark commits once, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from grandlivre.session import ship_package

LOG_SCHEMA = "event_id bigint, doc_number string, action string, event_time timestamp_ntz"
STATE_SCHEMA = "parked bigint, cleared bigint"
DAY = 86_400_000_000  # microseconds
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
#: Later than any event.
NEVER = 1 << 62


def late_documents(log: DataFrame, days: int = 30, lateness: str = "2 days") -> DataFrame:
    """Documents not posted or deleted within ``days`` of being parked: ``doc_number, parked_at, due_at``.

    ``log`` is a stream of ``doc_number``, ``action`` and ``event_time`` whose rows come at
    most ``lateness`` after later ones. The earliest parking counts. Repeated rows change
    nothing; rows without one of the three values are left out.
    """
    ship_package(log.sparkSession)
    wait = days * DAY

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parked, cleared = state.get if state.exists else (NEVER, NEVER)
        for batch in batches:
            parked = min([parked, *batch["at"][batch["action"] == "parked"]])
            cleared = min([cleared, *batch["at"][batch["action"].isin(["posted", "deleted"])]])
        due = parked + wait
        # The timer is set to the millisecond after the due time, the first at which it has passed.
        if state.hasTimedOut or (parked != NEVER and due // 1000 + 1 <= state.getCurrentWatermarkMs()):
            # Nothing that can still arrive changes the outcome, but a later parking must not start anew.
            state.update((-NEVER, cleared))
            if parked > 0 - NEVER and cleared > due:
                yield pd.DataFrame({"doc_number": [key[0]], "parked_at": [parked], "due_at": [due]})
            return
        state.update((int(parked), int(cleared)))
        if -NEVER < parked < NEVER:
            state.setTimeoutTimestamp(int(due // 1000 + 1))

    at = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, event_time)")
    events = log.select("doc_number", "action", at.alias("at")).where(F.col("at").isNotNull()).withColumn("event_time", F.timestamp_micros("at"))
    events = events.withWatermark("event_time", lateness).where(F.col("doc_number").isNotNull())
    found = events.groupBy("doc_number").applyInPandasWithState(
        watch, "doc_number string, parked_at bigint, due_at bigint", STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("doc_number", *[F.expr(f"timestampadd(MICROSECOND, {c}, {EPOCH})").alias(c) for c in ("parked_at", "due_at")])


def start_parked_watch(
    spark: SparkSession, log_dir: str, report_dir: str, checkpoint_dir: str, days: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Watch the Parquet files landing in ``log_dir`` and add late documents to the table ``report_dir``."""
    log = spark.readStream.schema(LOG_SCHEMA).parquet(log_dir)
    writer = late_documents(log, days).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start(report_dir)
