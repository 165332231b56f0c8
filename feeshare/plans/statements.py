"""DuckDB statements of what jobs return, as an independent second version."""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent / "sql"
_CONTINUES = "-- Continues "


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """The whole statement of a job; one that continues a shared part follows it."""
    text = (FOLDER / f"{name}.sql").read_text()
    for line in text.splitlines():
        if line.startswith(_CONTINUES):
            return (FOLDER / line.removeprefix(_CONTINUES)).read_text() + text
    return text
