"""Default timestamps and run parameters for the predefined queries.

Job logic never depends on the wall clock. Each job takes its time as an argument, so reruns and replays are
deterministic. The ``queries`` modules default to the values below.
"""

from datetime import UTC, datetime

NOW = datetime(2026, 4, 7, 22, tzinfo=UTC)
RUN_ID = "run_20260407T2200"
PROCESS_DATE = "20260401"
BACKLOG_DATES = ("20260329", "20260330", "20260331", "20260401", "20260402")

# Timestamp of the initial star schema load from history.
FIRST_LOAD = datetime(2026, 3, 1, tzinfo=UTC)

# Parent of the per-site folders in an extract's file paths.
SITE_ROOT = "incoming"
