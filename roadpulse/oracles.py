"""SQL statements (DuckDB dialect) for queries whose result plain SQL can state exactly.

Each statement lives in ``operators/sql/<query>.sql`` beside the operators and
reads the stored tables as views named after them. Tests compare each query
with its statement.
"""

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("roadpulse.operators") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
