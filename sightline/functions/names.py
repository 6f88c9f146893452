"""Helpers for generating, quoting and validating column names."""

from pyspark.sql import DataFrame


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def check_column_conflicts(df: DataFrame, *output_columns: str) -> None:
    """Raise ``ValueError`` if any of ``output_columns`` would overwrite a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    if conflicts := [name for name in output_columns if name.lower() in existing_names]:
        raise ValueError(
            f"the rows already have {conflicts}, which the result would overwrite"
        )
