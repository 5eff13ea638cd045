"""Bounded retries of transient failures; permanent ones fail at once."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException

from fanline.plans.warehouse import SchemaConflict

T = TypeVar("T")
MAX_RETRIES = 10
# Errors no retry can fix: a query that does not analyse, a table whose schema conflicts.
PERMANENT = (AnalysisException, SchemaConflict, ValueError, TypeError)


def is_transient(error: BaseException) -> bool:
    return not isinstance(error, PERMANENT)


def with_retries(action: Callable[[], T], max_retries: int = MAX_RETRIES, backoff_s: float = 0.5,
                 transient: Callable[[BaseException], bool] = is_transient) -> T:
    """Run ``action``; on a transient failure run it again, at most ``max_retries`` more times.

    The action must be idempotent (a commit replaces its own earlier output),
    so a retry after a partial write leaves one copy.
    """
    for attempt in range(max_retries + 1):
        try:
            return action()
        except Exception as error:
            if attempt == max_retries or not transient(error):
                raise
            time.sleep(backoff_s * (2 ** min(attempt, 5)))
    raise AssertionError("unreachable")
