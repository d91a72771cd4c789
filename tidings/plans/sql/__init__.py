"""DuckDB SQL that states what each query returns, as an independent check.

``articles_base.sql`` defines the landed, scanned, merged and cleaned rows as
common table expressions over tables registered under their stored names;
each ``NAME.sql`` continues it. ``statement(name)`` returns the full text.
"""

from __future__ import annotations

from importlib import resources

_BASE_MARK = "-- uses: articles_base"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """Full SQL of a query; files that start with the base mark extend the base CTEs."""
    text = _read(name)
    if text.startswith(_BASE_MARK):
        return _read("articles_base").rstrip().rstrip(";") + "\n" + text[len(_BASE_MARK):].lstrip("\n")
    return text


def available() -> list[str]:
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "articles_base.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
