"""SQL statements of what some jobs return, over the raw tables registered as views under their names.

Each ``<job>.sql`` file beside this module states, in plain SQL, the result of the job of that name.
They are independent restatements used to test the DataFrame jobs, not part of any job's plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement file shipped with the package."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
