"""Running a stream over everything that is there, with an interruption on the way."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery


def run_with_restart(start: Callable[[int | None], StreamingQuery], files: int = 1) -> list[StreamingQuery]:
    """Stop a stream after its first micro-batch, then continue from its checkpoint to the end of the input.

    ``start`` gets the most files that a micro-batch may read. The first run
    takes ``files`` at a time, so that most of the input is left for the second
    one, which has no such limit. Only what both runs keep in the checkpoint
    connects them, as after a crash. Returns both queries.
    """
    first = start(files)
    while first.isActive and not first.recentProgress:
        time.sleep(0.05)
    first.stop()
    if first.exception():
        raise first.exception()
    second = start(None)
    second.awaitTermination()
    return [first, second]
