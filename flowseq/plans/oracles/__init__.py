"""Reference SQL for reports whose result plain SQL can state.

Each ``<report>.sql`` file beside this module computes, over views named as
the input tables, what the report of the same name returns.  The tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
