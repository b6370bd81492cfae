"""Plain SQL statements of what the poll queries return, for cross-checking.

Each ``sql/<name>.sql`` is the final SELECT of one query; ``sql/common.sql``
defines the shared intermediate tables as CTEs over the raw tables
``ballots``, ``album_catalogue`` and ``genre_families``; what members list is in
``member_lists``.  They run on any
engine with DuckDB's SQL dialect and serve as an independent statement of
the results, not as an execution path.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "common.sql")


def statement(name: str) -> str:
    """The complete statement for query ``name``: shared CTEs, then its SELECT."""
    return "WITH " + _read("common") + "\n" + _read(name)
