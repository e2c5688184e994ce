"""DuckDB SQL that states what some queries return, used to test them.

Each ``sql/<query>.sql`` file reads the captured tables registered as views
under their own names and computes the query's full result independently
of Spark. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
