"""Derived tables that are persisted and reused until they are stale."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightline.sources.store import StoredTable


class ServedTable(NamedTuple):
    rows: DataFrame
    rebuilt: bool


def rebuild(
    table: StoredTable,
    df: DataFrame,
    trigger_value: list | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite the table with ``df``, recording the build time and trigger value as table properties."""
    return table.replace(
        df, {"built_at": _assume_utc(now).isoformat(), "trigger_value": trigger_value}
    )


def get_or_rebuild(
    table: StoredTable,
    build: Callable[[], DataFrame],
    max_age: timedelta | None = None,
    trigger: DataFrame | None = None,
    now: datetime | None = None,
) -> ServedTable:
    """Return the table, rebuilding it first if it is missing, older than ``max_age``, or the trigger has changed.

    ``trigger`` is a cheap single-row aggregate of the source, such as its row count and latest timestamp. Tables
    that share a trigger refresh together. Staleness depends only on persisted state, so restarts don't affect it.
    """
    now = _assume_utc(now)
    trigger_value = None
    if trigger is not None:
        trigger_value = list(
            trigger.select(
                [col(name).cast("string") for name in trigger.columns]
            ).first()
        )
    properties = table.properties
    if "built_at" in properties and properties["trigger_value"] == trigger_value:
        age = now - datetime.fromisoformat(properties["built_at"])
        if max_age is None or age <= max_age:
            return ServedTable(table.read(), rebuilt=False)
    return ServedTable(rebuild(table, build(), trigger_value, now), rebuilt=True)


def _assume_utc(timestamp: datetime | None) -> datetime:
    if timestamp is None:
        return datetime.now(UTC)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
