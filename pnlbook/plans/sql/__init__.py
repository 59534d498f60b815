"""DuckDB SQL stating what several reports return, used to cross-check them.

Each ``.sql`` file here computes the report of the same name over the book's tables
registered as views under their own names, for the business date 2024-03-01 of the
sample data. Amounts converted with a double rate may differ from the Spark result
in the last bits, so comparisons use a relative tolerance.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
