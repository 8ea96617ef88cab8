"""Reference SQL for the queries, kept beside the operators they describe.

Each ``<name>.sql`` file states in plain SQL what the operator of that name
returns, over views named after the input tables. A ``{other}`` placeholder
inlines another file as a subquery. The tests run these statements with DuckDB
and compare them with the Spark operators.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from rfmlens.functions.columns import unicode_digit_map

_HERE = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _generated() -> dict[str, str]:
    """Values spelled out by rule rather than by hand: every non-ASCII decimal digit and its ASCII digit."""
    src, dst = unicode_digit_map()
    return {"unicode_digits_src": src, "unicode_digits_dst": dst}


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    generated = _generated()

    def expand(m: re.Match) -> str:
        key = m.group(1)
        return generated[key] if key in generated else f"({reference_sql(key)})"

    return _PLACEHOLDER.sub(expand, text)
