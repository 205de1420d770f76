"""Reference implementations of the jobs in plain DuckDB SQL, for testing on small datasets.

Each file is named for what it computes and reads the market tables as views. A ``$name`` placeholder
expands to the statement in ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
