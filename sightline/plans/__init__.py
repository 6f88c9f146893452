"""Reports and whole jobs over the input tables, one package per subject.

Each is a function of a session and a data folder that returns a DataFrame. Jobs also take the folder for
their stored tables, models and reports; without one they use a new folder in the cluster's shared space.
Where SQL can state a result, a DuckDB version lies beside the code under the function's name, and the
tests compare the two.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(query: Callable) -> str | None:
    """The DuckDB SQL that states what ``query`` returns, if there is any."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
