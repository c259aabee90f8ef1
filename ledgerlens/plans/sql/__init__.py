"""SQL statements (DuckDB dialect) of what the analyses return.

Each ``<name>.sql`` file states one analysis over the raw tables ``txn_log``,
``complaint_feed`` and ``macro_obs``. A first line ``-- with: a, b`` names the
shared definitions (``_<a>.sql``) it builds on; :func:`sql_statement` places
them in front as common table expressions. The tests compare each analysis
with its SQL run in DuckDB.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared definitions and what they depend on, in dependency order.
_SHARED = ["staged", "ledger", "transformed", "judged", "staged_complaints", "complaints", "monthly_complaints"]


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def _deps(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- with:"):
        return []
    return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]


def sql_statement(name: str) -> str:
    """The complete SQL of analysis ``name``."""
    body = _text(name)
    needed: list[str] = []

    def visit(dep: str) -> None:
        for inner in _deps(_text(f"_{dep}")):
            visit(inner)
        if dep not in needed:
            needed.append(dep)

    for dep in _deps(body):
        visit(dep)
    if not needed:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip_header(_text('_' + dep))}\n)" for dep in sorted(needed, key=_SHARED.index))
    rest = _strip_header(body)
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def _strip_header(text: str) -> str:
    lines = text.splitlines()
    if lines and lines[0].startswith("-- with:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
