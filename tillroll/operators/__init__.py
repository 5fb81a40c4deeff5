"""Report and feature operators.

Each ``<report>.sql`` file beside these modules is reference SQL (DuckDB
dialect, over views named after the warehouse tables) stating what the report
of that name returns; tests compare it with the Spark operator.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
