"""Expected SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` beside the job's module (``plans`` for batch jobs,
``streaming`` for stream jobs) computes the job's result in DuckDB over
views named after the event tables.  A stream job whose final result is by
definition its batch job's result uses that job's SQL.  The tests compare
every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).resolve().parent, Path(__file__).resolve().parent.parent / "streaming"]

# Stream jobs whose final result equals a batch job's result on the same input.
SAME_AS_BATCH = {
    "hot_pages_stream": "hot_pages",
    "late_page_events_stream": "late_page_events",
    "page_window_counts_upsert": "page_window_counts",
    "ingest_behavior_feed_stream": "ingest_behavior_feed",
    "ingest_access_log_stream": "ingest_access_log",
    "login_fail_consecutive_stream": "login_fail_consecutive",
}


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def expected_sql_names() -> list[str]:
    return sorted(set(_files()) | set(SAME_AS_BATCH))


def expected_sql(name: str) -> str:
    files = _files()
    return files[SAME_AS_BATCH.get(name, name)].read_text(encoding="utf-8")
