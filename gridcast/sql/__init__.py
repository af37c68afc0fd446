"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each ``<name>.sql`` file is the body of one query over views named like the
raw tables.  A first line ``-- with: a, b`` names shared parts (files
``_a.sql``, ``_b.sql``) that are prepended as common table expressions, after
their own dependencies.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def _strip_header(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- with:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _ordered_parts(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        _ordered_parts(_deps(_read(f"_{n}")), seen)
        seen.append(n)
    return seen


def reference_sql(name: str) -> str:
    """Full, self-contained SQL text of query ``name``."""
    body = _read(name)
    parts = _ordered_parts(_deps(body), [])
    main = _strip_header(body)
    ctes = [f"{p} AS (\n{_strip_header(_read('_' + p))}\n)" for p in parts]
    if main.upper().startswith("WITH "):
        ctes.append(main[5:])
        main = ""
        text = "WITH " + ",\n".join(ctes)
        return text
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
