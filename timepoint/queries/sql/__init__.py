"""Each exactly defined query once more, as plain DuckDB SQL over views named like the tables.

The SQL says what a query returns with no regard for scale, and the tests compare the two. A file
names the files that it builds on in a line ``-- uses: ...``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """The queries that have SQL."""
    found = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """A query's SQL as one statement, with everything it builds on as table expressions."""
    parts: dict[str, str] = {}
    _collect_ctes(name, parts)
    tables = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH RECURSIVE\n{tables}\nSELECT * FROM {name}"


def _collect_ctes(name: str, parts: dict[str, str]) -> None:
    own = files(__name__) / f"{name}.sql"
    text = (own if own.is_file() else files(__name__) / "common" / own.name).read_text(
        "utf-8"
    )
    for line in text.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for used in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _collect_ctes(used.strip(), parts)
    parts.setdefault(name, text)
