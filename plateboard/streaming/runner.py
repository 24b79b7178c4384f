"""Starting, bounding and stopping feed queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]
log = logging.getLogger(__name__)


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``stream``, with progress kept in ``checkpoint_dir``.

    With ``processing_time`` (for example ``"3 seconds"``) batches are cut by
    the wall clock, as a long-running service would run; without it the query
    processes what is available and stops by itself.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    timeout_s: float | None = None,
) -> None:
    """Process every file already in the folder, then return; the session stays usable.

    Restarting on the same checkpoint reads only the files that arrived
    since, so a sequence of bounded runs behaves like one long run.
    """
    q = start(stream, handler, checkpoint_dir)
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError(f"feed query did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise RuntimeError(f"feed query failed: {q.exception()}")


def keep_running(start_query: Callable[[], StreamingQuery], pause_s: float = 10.0, longest_pause_s: float = 300.0) -> None:
    """Run a query as a service: whenever it fails it is started again from its checkpoint; returns once it is stopped.

    A batch fails, for example, while a file of it is not yet in the manifest; the restarted
    query does that batch again.  The pause before a restart doubles as long as no batch succeeds.
    """
    pause = pause_s
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as failure:
            if any(p["batchId"] >= 0 and p["numInputRows"] > 0 for p in query.recentProgress):
                pause = pause_s
            log.warning("feed query failed, starting it again in %.0f s: %s", pause, failure)
            time.sleep(pause)
            pause = min(2 * pause, longest_pause_s)
