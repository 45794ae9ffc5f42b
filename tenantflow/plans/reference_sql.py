"""Independent SQL statements of what the reports compute, for cross-checking.

Each ``sql/<report>.sql`` file is DuckDB SQL over the raw tables registered as
views under their own names. Shared definitions live in ``sql/_*.sql`` fragments
and are pulled in with ``${fragment}`` placeholders, so every statement returned
here is complete on its own. The statements are written from the report
definitions, not derived from the DataFrame code, so a shared misreading is the
only way both can agree on a wrong answer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(name: str) -> str:
    """The complete statement for report ``name`` with fragments expanded."""
    def expand(text: str, depth: int = 0) -> str:
        if depth > 8:
            raise ValueError("fragment nesting too deep")
        return _PLACEHOLDER.sub(lambda m: expand(_read(f"_{m.group(1)}"), depth + 1), text)
    return expand(_read(name)).strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
