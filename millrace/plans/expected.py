"""Loader for the DuckDB reference queries that the plans are tested against."""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses: "


def load_expected_sql(name: str) -> str:
    """Return the query ``<area>/<file>`` as self-contained SQL.

    Each ``-- uses: <area>/<file>`` directive inlines that query as a CTE named ``<file>``.
    """
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{path.partition('/')[2]} AS (\n{load_expected_sql(path)})"
        for path in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
