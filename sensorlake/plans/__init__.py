"""Batch jobs. Each job function takes a session and the folder holding its input tables,
performs the job's writes under a fresh run folder of the shared root, and returns the
resulting table as a DataFrame.

Beside a job's module, ``<job>.sql`` states in DuckDB SQL what the job returns, over views
named after the input tables; the tests compare each job with its statement.
"""

from __future__ import annotations

import re
from pathlib import Path


def duckdb_statements() -> dict[str, str]:
    """Job name to the DuckDB statement describing its result. ``{{job}}`` in a statement stands for
    the statement of that job."""
    here = Path(__file__).parent
    found = {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
    return {name: re.sub(r"\{\{(\w+)\}\}", lambda m: found[m[1]], text) for name, text in found.items()}
