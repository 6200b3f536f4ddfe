"""DuckDB statements that state what a job returns, for testing the Spark jobs.

Each ``sql/<job>.sql`` file is written against the source tables registered
as views under their own names, and may use the CTEs of ``sql/_prelude.sql``
(entities parsed from the saved pages, exact integer money, the view
stack). They are independent restatements of each job's rules in another
engine, not the code path the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def with_prelude(body: str, prelude: str) -> str:
    """Put the shared CTEs in front of one statement."""
    text = body.strip().rstrip(";")
    if text[:4].upper() == "WITH":
        return f"WITH {prelude.strip()},\n{text[4:].lstrip()}"
    return f"WITH {prelude.strip()}\n{text}"


def reference_sql(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job with a reference statement."""
    prelude_path = sql_dir / "_prelude.sql"
    prelude = prelude_path.read_text() if prelude_path.exists() else None
    out = {}
    for path in sorted(sql_dir.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text()
        out[path.stem] = with_prelude(body, prelude) if prelude else body.strip().rstrip(";")
    return out
