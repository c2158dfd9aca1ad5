"""Names for columns that an operator adds for a while beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(table: DataFrame, *wanted: str) -> list[str]:
    """Each wanted name, with underscores added until no column of ``table`` has it; letter case makes no difference."""
    taken = {c.lower() for c in table.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
