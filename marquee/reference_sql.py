"""Reference SQL stating what a query returns, for checking the Spark plans.

Each ``<name>.sql`` file beside the module that computes query ``name`` is
plain DuckDB SQL over the catalogue tables registered as views under their
own names.  The SQL is written straight from the query's definition, with
no regard for scale: pairs are built by a plain self-join, top-k by a full
sort.  It serves as an independent statement of the result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every ``.sql`` file in the package."""
    return {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return all_reference_sql()[name]
