"""What the exact queries return, stated independently in DuckDB SQL. The tests compare the two.

``NAME.sql`` states the query ``NAME`` over views named like the input tables. A first line ``-- uses: a, b`` makes
other statements, or the building blocks in ``parts``, available under their names.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def _collect_dependencies(name: str, texts: dict[str, str]) -> None:
    path = files(__name__) / f"{name}.sql"
    text = (
        path if path.is_file() else files(__name__) / "parts" / path.name
    ).read_text(encoding="utf-8")
    if text.startswith(_DEPENDENCY_PREFIX):
        uses, text = text.removeprefix(_DEPENDENCY_PREFIX).split("\n", 1)
        for used in uses.split(","):
            _collect_dependencies(used.strip(), texts)
    texts.setdefault(name, text)


def build_statement(name: str) -> str:
    """The self-contained statement of a query."""
    texts: dict[str, str] = {}
    _collect_dependencies(name, texts)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in texts.items())
        + f"\nSELECT * FROM {name}"
    )
