"""A two-stage load that can be interrupted at any point and resumed."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmill.plans.loading import process_raw, store_raw, with_load_time
from shelfmill.plans.running import Run
from shelfmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("raw", "clean")

_COMMIT_MARKER = "load"


@dataclass(frozen=True)
class Progress:
    """A progress event, emitted when a stage is written and again when it is ``committed``."""

    run_id: str
    stage: str
    committed: bool


def load_in_steps(warehouse: Warehouse, records: DataFrame) -> Iterator[Progress]:
    """Load records into the raw table and then the clean table, yielding progress events.

    Each stage's completion marker is committed atomically with its rows. If the warehouse's last
    load is incomplete, it resumes under the same run id and skips completed stages; the caller
    must pass the same records. Stopping iteration stops the load.
    """
    state = warehouse.change().marks.get(_COMMIT_MARKER)
    if state is None or state["stages_done"] == len(STAGES):
        with warehouse.change() as txn:
            state = txn.marks[_COMMIT_MARKER] = {
                "run_id": Run().run_id,
                "stages_done": 0,
            }
    run_id = state["run_id"]
    stages_done = state["stages_done"]

    for stage_number, stage in enumerate(STAGES[stages_done:], stages_done + 1):
        log.info("Load %s: %s stage", run_id, stage)
        txn = warehouse.change()
        if stage == "raw":
            store_raw(txn, with_load_time(records))
        else:
            process_raw(txn)
        yield Progress(run_id, stage, committed=False)
        txn.marks[_COMMIT_MARKER] = {"run_id": run_id, "stages_done": stage_number}
        txn.commit()
        yield Progress(run_id, stage, committed=True)


def load(warehouse: Warehouse, records: DataFrame) -> str:
    """Run or resume a load to completion and return its run id; see :func:`load_in_steps`."""
    *_, last_event = load_in_steps(warehouse, records)
    return last_event.run_id
