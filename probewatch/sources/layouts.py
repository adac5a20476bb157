"""Column mapping and schema alignment for tables defined by other systems."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

# Canonical column names mapped to aliases commonly used in other deployments.
COLUMN_ALIASES = {"event_time": "time", "alert_id": "id"}

# ID, lineage and partition columns, which a target table may omit.
_OPTIONAL_COLUMNS = (
    "alert_id",
    "source",
    "message_id",
    "arrived_at",
    "window_start",
    "reading_date",
)


def resolve_column_mapping(
    stored_columns: Sequence[str], canonical_columns: Sequence[str]
) -> dict[str, str]:
    """Map canonical to stored column names, raising ``ValueError`` if a required one is missing."""
    mapping = {
        name: COLUMN_ALIASES[name]
        for name in canonical_columns
        if COLUMN_ALIASES.get(name) in stored_columns
    }
    mapping |= {name: name for name in canonical_columns if name in stored_columns}
    if missing_columns := [
        name
        for name in canonical_columns
        if name not in mapping and name not in _OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"The table has no column for {missing_columns}; it has {list(stored_columns)}"
        )
    return mapping


def to_stored_names(stored_columns: Sequence[str], df: DataFrame) -> DataFrame:
    """Rename columns to their stored names, dropping optional columns the table lacks."""
    mapping = resolve_column_mapping(stored_columns, df.columns)
    return df.select(*mapping).toDF(*mapping.values())


def to_canonical_names(
    stored_df: DataFrame, canonical_columns: Collection[str] = tuple(COLUMN_ALIASES)
) -> DataFrame:
    """Reverse ``COLUMN_ALIASES`` for any of ``canonical_columns`` not already present."""
    missing_columns = (COLUMN_ALIASES.keys() & canonical_columns) - set(
        stored_df.columns
    )
    return stored_df.withColumnsRenamed(
        {COLUMN_ALIASES[name]: name for name in missing_columns}
    )


def align_to_stored_schema(stored_df: DataFrame, df: DataFrame) -> DataFrame:
    """Project ``df`` onto an existing table's columns, filling missing columns with null."""
    return (
        stored_df.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .select(*stored_df.columns)
    )
