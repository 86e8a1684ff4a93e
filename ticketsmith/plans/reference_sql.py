"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module computes the same rows as the job
of that name, over views named after the tables.  Tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
