"""Column expressions for SCD Type 2 history tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.model import OPEN_END, FLAG_NOT_DELETED

_OPEN_END = f"TIMESTAMP_NTZ '{OPEN_END}'"
_COVERED_UNTIL = "effective_to_dt + INTERVAL 1 DAY"


def open_end() -> Column:
    """Return the sentinel end timestamp that marks an open version."""
    return F.expr(_OPEN_END)


def is_open() -> Column:
    """Check whether the version is open-ended. Open tombstones also match."""
    return F.expr(f"effective_to_dt <=> {_OPEN_END}")


def is_not_deleted() -> Column:
    """Check that the version is not a tombstone."""
    return F.expr(f"dlt_flg = '{FLAG_NOT_DELETED}'")


def is_live() -> Column:
    """Check whether the version is the current, non-deleted record for its key."""
    return is_open() & is_not_deleted()


def exclusive_end() -> Column:
    """Return the exclusive end of the validity interval, which is one day after ``effective_to_dt``."""
    return F.expr(_COVERED_UNTIL)


def has_nonempty_interval() -> Column:
    """Check whether the validity interval is non-empty. Returns null if either bound is null."""
    return F.expr(f"effective_from_dt < {_COVERED_UNTIL}")


def bounds(start: Column, end: Column, delete_flag: Column | str) -> Column:
    """Pack the effective dates and delete flag into a struct, for operators that explode one row into several."""
    return F.struct(
        start.alias("effective_from_dt"),
        end.alias("effective_to_dt"),
        F.lit(delete_flag).alias("dlt_flg"),
    )
