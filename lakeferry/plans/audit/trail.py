"""Audit trail logging for jobs.

The trail is append-only. A start event opens an audit row as PROCESS and its end event closes it, so a run
that crashes before logging an end event stays visible as PROCESS. `reports` builds those rows from the events.
"""

import json
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, Self
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.paths import MAINTENANCE_FOLDER
from lakeferry.plans.audit.events import COMPLETE, EVENT_SCHEMA, FAILURE, PROCESS
from lakeferry.plans.lake.retention import expire_children, list_unexpired_children
from lakeferry.sources.storage import Folder, escape_glob
from lakeferry.workspace import create_report_df

AUDIT_EVENT_SCHEMA = f"{EVENT_SCHEMA}, status string, target_path string"
_AUDIT_LOG_NAME = "MONITORING"


class AuditedRun:
    """Context manager that audits a single job run.

    On exit, it records any exception, closes the run's audit row and expires the maintenance
    files under `root` that are older than `keep_days`. Unless given, `run_id` is built from the system
    name and run time, prefixed with `parent_run_id` if there is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        system_name: str,
        run_time: datetime,
        keep_days: int,
        parent_run_id: str | None = None,
        run_id: str | None = None,
    ):
        self._own_name = f"{system_name}_{run_time:%Y%m%dT%H%M%S}"
        self.run_id = run_id or (
            f"{parent_run_id}/{self._own_name}" if parent_run_id else self._own_name
        )
        self.succeeded = True
        self._spark = spark
        self._run_time = run_time
        self._keep_days = keep_days
        self._identity = {
            "run_id": self.run_id,
            "parent_run_id": parent_run_id,
            "system_name": system_name,
        }
        self._maintenance = Folder(spark, f"{root}/{MAINTENANCE_FOLDER}")
        self._trail = Folder(spark, self.maintenance_path(_AUDIT_LOG_NAME))
        self._lock = threading.Lock()
        self._last_id = 0

    def __enter__(self) -> Self:
        self._record(
            {
                "event_type": "run_start",
                "logical_time": self._run_time,
                "status": PROCESS,
            }
        )
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            self.record_error(exc_value)
        self._record({"event_type": "run_end", **_build_status_fields(self.succeeded)})
        expire_children(self._maintenance, self._run_time.date(), self._keep_days)

    def maintenance_path(self, name: str) -> str:
        """Return the path of the named control dataset for this run."""
        return (
            self._maintenance
            / f"{self._run_time.date()}_{quote_plus(self._own_name)}_{name}"
        )

    def record_error(self, error: BaseException) -> None:
        """Log an error and mark the run as failed, even if the job continues."""
        self.succeeded = False
        self._record({"event_type": "error", "payload": format_error_message(error)})

    def open_entities(self, entities: Iterable[dict[str, str]]) -> None:
        """Open an audit row per table, given its `schema_name`, `entity_name`, `load_method` and `target_path`."""
        self._record(
            *(
                {"event_type": "entity_start", "status": PROCESS, **entity}
                for entity in entities
            )
        )

    def close_entity(
        self, schema_name: str, entity_name: str, success: bool, duration_seconds: float
    ) -> None:
        """Close a table's audit row with its copy result. The duration is recorded in milliseconds."""
        duration_ms = str(int(duration_seconds * 1000))
        result = {
            "Schema": schema_name,
            "EntityName": entity_name,
            "Result": success,
            "Duration": duration_ms,
        }
        self._record(
            {
                "event_type": "copy_result",
                "payload": _serialize_result(result),
                **_build_status_fields(success),
            }
        )

    @contextmanager
    def output(self, name: str, target_path: str) -> Iterator[None]:
        """Record start and end events for building an output dataset, whether it succeeds or fails."""
        dataset_fields = {"entity_name": name, "target_path": target_path}
        self._record(
            {"event_type": "output_start", "status": PROCESS, **dataset_fields}
        )
        success = False
        try:
            yield
            success = True
        finally:
            self._record(
                {
                    "event_type": "output_end",
                    **dataset_fields,
                    **_build_status_fields(success),
                }
            )

    def events(self) -> DataFrame:
        """Return the events recorded for this run so far, including earlier attempts."""
        return _read_events(self._spark, [self._trail.path]).filter(
            col("run_id") == self.run_id
        )

    def _record(self, *events: dict[str, Any]) -> None:
        with self._lock:
            first_id = max(time.time_ns(), self._last_id + 1)
            self._last_id = first_id + len(events)
        common_fields = {
            **self._identity,
            "event_time": datetime.now(UTC).replace(tzinfo=None),
        }
        lines = (
            json.dumps(
                {"event_id": event_id, **common_fields, **event},
                default=datetime.isoformat,
            )
            for event_id, event in enumerate(events, first_id)
        )
        self._trail.create_text(
            f"{first_id}.json", "".join(f"{line}\n" for line in lines)
        )


def read_audit_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the events of all unexpired runs under `root`."""
    maintenance_folder = Folder(spark, f"{root}/{MAINTENANCE_FOLDER}")
    audit_log_names = [
        name
        for name in list_unexpired_children(maintenance_folder)
        if name.endswith(_AUDIT_LOG_NAME)
    ]
    return _read_events(spark, [maintenance_folder / name for name in audit_log_names])


def format_error_message(error: BaseException) -> str:
    """Return the error message without the JVM stack trace that Spark appends to it."""
    return str(error).split("\n\tat ")[0].strip() or type(error).__name__


def _read_events(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return create_report_df(spark, [], AUDIT_EVENT_SCHEMA)
    return spark.read.schema(AUDIT_EVENT_SCHEMA).json(
        [escape_glob(folder) for folder in folders]
    )


def _build_status_fields(success: bool) -> dict[str, Any]:
    return {"success": success, "status": COMPLETE if success else FAILURE}


def _serialize_result(result: dict[str, Any]) -> str:
    """Serialize a result to JSON, escaping the `|` that delimits results in a payload."""
    return json.dumps(result).replace("|", "\\u007c")
