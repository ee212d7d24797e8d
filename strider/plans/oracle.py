"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over the study's
tables registered as views under their own names (DuckDB dialect). A line
``-- include: <name>`` stands for the text of ``sql/<name>.sql``. The tests run these
statements with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            lines.append(reference_sql(stripped.split(":", 1)[1].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Jobs with reference SQL (shared building blocks excluded)."""
    blocks = {"cleaned_samples", "window_members", "window_signal_values",
              "prediction_class_counts", "fold_accuracy", "benchmark_long"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in blocks)
