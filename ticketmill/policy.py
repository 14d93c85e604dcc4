"""Business constants: priorities and their SLAs, sheet names and chart labels."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Priority:
    """An incident priority: its name in the reports, rank, chart label and SLA in hours."""

    name: str
    rank: int
    label: str
    sla_hours: int

    @property
    def count_column(self) -> str:
        """The column that counts incidents of this priority in rollups and charts."""
        return f"p{self.rank}_raised"


# The agreed service levels, most severe first.
PRIORITIES = (
    Priority("Crítica", 1, "Critical", 4),
    Priority("Alta", 2, "High", 8),
    Priority("Media", 3, "Medium", 120),
    Priority("Baja", 4, "Low", 360),
)
CRITICAL = PRIORITIES[0]
PRIORITY_COUNTS = tuple(priority.count_column for priority in PRIORITIES)

CLOSED = "closed"
BACKLOG = "backlog"
RAISED = "raised"

# Worksheet name for each sheet kind in a monthly report.
SHEET_NAMES = {
    CLOSED: "MONTHLY INCIDENTS CLOSED",
    BACKLOG: "MONTHLY INCIDENTS BACKLOG",
    RAISED: "MONTHLY INCIDENTS RAISED",
}

# Dashboard labels.
SLA_MET = "SLA met"
SLA_NOT_MET = "SLA not met"
NO_DEPARTMENT = "No Department Specified"
NO_CAUSE = "No Cause Specified"

# Column names are lowercase internally, but the front end expects these in mixed case.
_DISPLAY_NAMES = (
    "P1_raised",
    "P2_raised",
    "P3_raised",
    "P4_raised",
    "SLA_met_vals",
    "SLA_not_met_vals",
    "raised_TS_prio",
    "department_raised_TS",
    "cause_raised_TS",
)


def display_name(column: str) -> str:
    """Return the column name with the casing that the front end expects."""
    return next((name for name in _DISPLAY_NAMES if name.lower() == column), column)
