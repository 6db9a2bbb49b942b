"""Collects the reference SQL constants defined beside each query.

A plan module may define ``<NAME>_SQL``: DuckDB SQL over the stored tables
(registered as views under their names) that states what its query ``name``
returns.  The test suite runs both and compares.
"""

from __future__ import annotations

import importlib

PLAN_MODULES = ["scores", "backtest", "market", "features", "model_path"]


def oracle_pairs() -> dict:
    """Query name -> (sql, query function)."""
    out = {}
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"ticklake.plans.{mod}")
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                name = attr[:-4].lower()
                fn = getattr(m, name, None)
                if callable(fn):
                    out[name] = (value, fn)
    return out


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {k: v[0] for k, v in oracle_pairs().items()}
