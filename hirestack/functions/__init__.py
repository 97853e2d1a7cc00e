"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from hirestack.functions.calendar import in_year, utc_date, utc_quarter, utc_year, year_bounds
from hirestack.functions.labels import (percent_label, percent_tenths, snapshot_id_for,
                                        snapshot_instant)

__all__ = [
    "in_year", "utc_date", "utc_quarter", "utc_year", "year_bounds",
    "percent_label", "percent_tenths", "snapshot_id_for", "snapshot_instant",
    
]
