"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each file is named after the job it checks and reads the input tables as
views named after them (``areas``, ``responses``, ``bronze_*``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
