"""Per-row time-zone handling: the ZONE rule.

A zone is valid only when its text is exactly an IANA region name such as
``Asia/Jakarta``: case and surrounding spaces matter, so ``asia/jakarta``,
``Asia/Jakarta ``, ``WIB`` and ``GMT+7x`` are invalid. A NULL instant, NULL
zone or invalid zone gives NULL and never an error, which matters because
Spark's ``convert_timezone`` raises on an unknown zone and would fail the
whole job for one bad row.

The set of valid names is the IANA database that ships with Python
(``zoneinfo``), kept to the names the JVM's time-zone rules also know, so a
name that passes the test can always be converted. The set is a few hundred
short strings, so it travels inside the expression as an ``InSet`` hash
lookup rather than as a join.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clubflow.functions.parsing import lit_sql, name_sql

_VALID_ZONES: tuple[str, ...] | None = None
_IN_LIST: str | None = None


def _candidate_zones() -> list[str]:
    names = zoneinfo.available_timezones()
    # Region names only: skip POSIX-style rule strings and legacy abbreviations
    # such as EST, which the JVM maps to fixed offsets rather than to regions.
    return sorted(n for n in names if "/" in n or n in ("UTC", "GMT"))


def valid_zone_names(spark: SparkSession) -> tuple[str, ...]:
    """IANA region names known to both Python and the JVM (computed once).

    The JVM check parses a fixed date-time with each name as a zone-id
    pattern; names the JVM does not know come back NULL and are dropped.
    """
    global _VALID_ZONES
    if _VALID_ZONES is None:
        cands = spark.createDataFrame([(z,) for z in _candidate_zones()], "zone string")
        known = cands.where(
            F.try_to_timestamp(
                F.concat(F.lit("2000-01-01 00:00:00 "), F.col("zone")),
                F.lit("yyyy-MM-dd HH:mm:ss VV"),
            ).isNotNull()
        )
        _VALID_ZONES = tuple(sorted(r.zone for r in known.collect()))
    return _VALID_ZONES


def _in_list_sql(spark: SparkSession) -> str:
    global _IN_LIST
    if _IN_LIST is None:
        _IN_LIST = "(" + ", ".join(lit_sql(z) for z in valid_zone_names(spark)) + ")"
    return _IN_LIST


def valid_zone_sql(e: str, spark: SparkSession) -> str:
    """SQL test of the ZONE rule: an ``IN`` list Spark turns into a hash-set lookup."""
    return f"{e} IN {_in_list_sql(spark)}"


def localize_sql(instant: str, zone: str, valid: str) -> str:
    """SQL for the wall clock of ``instant`` in ``zone`` when ``valid`` holds, else NULL."""
    return (
        f"CASE WHEN {valid} THEN convert_timezone('UTC', {zone}, "
        f"CAST({instant} AS TIMESTAMP_NTZ)) END"
    )


def is_valid_zone(zone: str, spark: SparkSession) -> Column:
    """ZONE rule validity of the named column; NULL zone gives NULL.

    Built as one SQL ``IN`` list parsed on the JVM; building it from Python
    values would cost one call per zone name every time a plan uses it.
    """
    return F.expr(valid_zone_sql(name_sql(zone), spark))


def localize(instant: str, zone: str, spark: SparkSession) -> Column:
    """Wall clock (``TimestampNTZType``) of a UTC instant column in the named zone column.

    Daylight saving is applied. The instant is taken at its UTC wall clock,
    which needs the session zone to be UTC (:func:`clubflow.session.prepare_session`).
    """
    z = name_sql(zone)
    return F.expr(localize_sql(name_sql(instant), z, valid_zone_sql(z, spark)))
