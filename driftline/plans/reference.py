"""DuckDB reference SQL for the jobs, used by the test suite to check results independently.

Each ``<name>.sql`` file beside this module states one job's result over the landed tables
registered as views. ``{{name}}`` inside a file is replaced by another file's query as a
subquery, so shared stages such as the refined positions are written once.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_DIR, name + ".sql"), encoding="utf-8") as f:
        text = f.read()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
