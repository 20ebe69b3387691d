"""Access to the reference SQL files that sit beside each job's code."""

from __future__ import annotations

from pathlib import Path


def sql_text(module_file: str, name: str) -> str:
    return (Path(module_file).parent / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every reference statement of the package, keyed by job name."""
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.glob("*/*.sql"))}
