"""Persisted state of a target's latest run, used to resume unfinished work after a restart."""

from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from footfall.sources.files import Files


class RunStatus(StrEnum):
    """Run status. A run that crashes stays UNFINISHED; FAILED means a quality check failed."""

    UNFINISHED = "unfinished"
    SUCCEEDED = "succeeded"
    FAILED = "failed"


@dataclass(frozen=True)
class Run:
    """A single run of the daily job, which may span multiple attempts."""

    run_id: str
    arguments: dict[str, Any]
    attempts: int = 1
    status: str = RunStatus.UNFINISHED
    failed_checks: list[str] = field(default_factory=list)


class RunLog:
    """Stores the latest run in the target's `run.json`."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._files = Files(spark)
        self._location = f"{target}/run.json"

    def latest(self) -> Run | None:
        """Return the most recently started run, if any."""
        document = self._files.read_json(self._location)
        return None if document is None else Run(**document)

    def begin(self, arguments: dict[str, Any]) -> Run:
        """Resume the latest run if it is unfinished and its arguments match, or start a new one."""
        latest = self.latest()
        if (
            latest
            and latest.status == RunStatus.UNFINISHED
            and latest.arguments == arguments
        ):
            return self._save(replace(latest, attempts=latest.attempts + 1))
        return self._save(Run(uuid4().hex, arguments))

    def finish(self, run: Run, failed_checks: list[str]) -> Run:
        """Mark a run as succeeded or failed based on its check results."""
        status = RunStatus.FAILED if failed_checks else RunStatus.SUCCEEDED
        return self._save(replace(run, status=status, failed_checks=failed_checks))

    def _save(self, run: Run) -> Run:
        self._files.write_json(self._location, asdict(run))
        return run
