"""Run log that records stage outcomes so an interrupted refresh can resume."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from plumeledger.sources.filesystem import Location
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)

SCHEMA = "run int, stage string, outcome string, ended_at timestamp, row_counts map<string, bigint>, error string"


class RunLog:
    """Log of a single run, stored as a directory with one small JSON file per stage attempt.

    With ``resume``, the latest run is resumed unless its ``last_stage`` has already succeeded.
    """

    def __init__(self, store: Store, last_stage: str, resume: bool = True):
        runs_dir = Location(store.spark, f"{store.root}/runs")
        latest_run = max(map(int, runs_dir.names()), default=0)
        should_resume = (
            resume
            and latest_run > 0
            and not (runs_dir / f"{latest_run}/{last_stage}.json").exists()
        )
        self.run = latest_run if should_resume else latest_run + 1
        self._folder = runs_dir / str(self.run)

    def stage(self, name: str, stage_fn: Callable[[], Mapping[str, int]]) -> None:
        """Call ``stage_fn`` and record its row counts or error. Skip it if the stage already succeeded in this run."""
        if (self._folder / f"{name}.json").exists():
            log.info("Run %d has already finished %s.", self.run, name)
            return
        try:
            row_counts = stage_fn()
        except Exception as error:
            self._record(
                f"{name}-{uuid.uuid4().hex}.json",
                stage=name,
                outcome="failed",
                error=repr(error),
            )
            raise
        self._record(
            f"{name}.json", stage=name, outcome="succeeded", row_counts=row_counts
        )

    def _record(self, file_name: str, **entry: object) -> None:
        ended_at = datetime.now(UTC).isoformat()
        (self._folder / file_name).create_file(
            json.dumps({"run": self.run, "ended_at": ended_at, **entry})
        )


def read_run_log(store: Store) -> DataFrame:
    """Return one row per stage attempt across all runs."""
    return store.spark.read.schema(SCHEMA).json(
        f"{store.root}/runs", recursiveFileLookup=True
    )
