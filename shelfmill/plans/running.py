"""Shared job utilities: run metadata and concurrent execution of independent steps."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Run:
    """A single job execution. Its id and start time tag everything it stores and exports."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def stamped(self, name: str) -> str:
        """Return a file name that is unique to this run and sorts chronologically."""
        return f"{name}_{self.started_at:%Y-%m-%d_%H-%M-%S}_{self.run_id[:8]}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    A small write leaves most of a cluster idle, so Spark can use that capacity for other steps.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(with_session(step)) for step in steps]
        return [future.result() for future in futures]
