"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file beside this module is run by DuckDB over the input
tables registered as views under their table names. ``@<query>`` in it stands
for the result of another one.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    texts = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            texts[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")

    def whole(name: str) -> str:
        return re.sub(r"@(\w+)", lambda part: f"({whole(part[1])})", texts[name])

    return {name: whole(name) for name in sorted(texts)}
