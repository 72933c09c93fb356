"""Reports composed from the operators, one module per report family.

Beside each module lie DuckDB SQL files named after the result they
compute; they state the same result in plain join-then-count form and are
used to test the Spark plans. The ingestion jobs keep theirs beside them
in ``paylens.sources``.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("paylens.plans", "paylens.sources", "paylens.streaming")


def load_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the code that computes it."""
    for pkg in _SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise FileNotFoundError(f"{name}.sql")


def sql_names() -> list[str]:
    names = []
    for pkg in _SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
