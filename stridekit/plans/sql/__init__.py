"""Reference SQL for the queries, written for DuckDB over the raw tables.

Each ``<query>.sql`` states independently (with list functions instead of Spark's
higher-order folds and window lookups) what the query of the same name returns; the tests
compare the two. A file may start with ``-- uses: a, b`` to reuse other files as common
table expressions; ``reference_sql(name)`` expands them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _body(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def reference_sql(name: str) -> str:
    """The full SQL of ``name`` with the files it uses inlined as CTEs (dependencies first)."""
    order: list[str] = []

    def visit(n: str) -> None:
        for u in _body(n)[0]:
            if u not in order:
                visit(u)
                order.append(u)

    visit(name)
    body = _body(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{u} AS (\n{_body(u)[1]}\n)" for u in order)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
