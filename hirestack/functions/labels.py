"""Text produced for people: percent labels and snapshot ids."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A snapshot id is a UTC instant written yyyyMMdd'T'HHmmss'Z', for example 20210203T040506Z.
SNAPSHOT_ID_PATTERN = r"[0-9]{8}T[0-9]{6}Z"
SNAPSHOT_ID_FORMAT = "%Y%m%dT%H%M%SZ"


def percent_tenths(value: Column, total: Column) -> Column:
    """Share in tenths of a percent, halves rounded up, in integer arithmetic.

    ``floor((2000 * value + total) / (2 * total))`` avoids the float rounding that makes 6.25
    print as 6.2 in one engine and 6.3 in another.
    """
    v = value.cast(T.LongType())
    t = total.cast(T.LongType())
    return F.floor((F.lit(2000) * v + t) / (F.lit(2) * t)).cast(T.LongType())


def percent_label(value: Column, total: Column) -> Column:
    """One-decimal percent text such as ``55.6%``."""
    tenths = percent_tenths(value, total)
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"), F.lit("%"))


def snapshot_id_for(clock: datetime) -> str:
    """The snapshot id of a clock time; naive times are taken as UTC."""
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=timezone.utc)
    return clock.astimezone(timezone.utc).strftime(SNAPSHOT_ID_FORMAT)


def is_snapshot_id(text: str) -> bool:
    """True if ``text`` has exactly the snapshot-id form and names a real time."""
    if not re.fullmatch(SNAPSHOT_ID_PATTERN, text or ""):
        return False
    try:
        datetime.strptime(text, SNAPSHOT_ID_FORMAT)
    except ValueError:
        return False
    return True


def snapshot_instant(snapshot_id: Column | str) -> Column:
    """The UTC instant a snapshot id names, or NULL if the id is malformed or no real time."""
    s = F.col(snapshot_id) if isinstance(snapshot_id, str) else snapshot_id
    iso = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"),
                   F.substring(s, 7, 2), F.lit("T"), F.substring(s, 10, 2), F.lit(":"),
                   F.substring(s, 12, 2), F.lit(":"), F.substring(s, 14, 2), F.lit("Z"))
    return F.when(s.rlike(rf"^{SNAPSHOT_ID_PATTERN}\z"), iso.try_cast(T.TimestampType()))
