"""DuckDB SQL equivalents of the plans, written for clarity rather than scale.

Each file is one SELECT over the input tables. A `-- needs:` line declares the files it depends on,
which are included as CTEs, and `{name: argument}` expands one of the macros below. `{query: name}`
inlines a whole file, so its table references resolve to any CTEs that shadow those tables in the
enclosing statement.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_MACROS = {
    "number": (
        r"CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        r" AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END"
    ),
    "iso_date": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ >= '0001'"
        r" THEN TRY_CAST(@ AS DATE) END"
    ),
    "day_first_date": (
        r"CASE WHEN regexp_full_match(@, '\d\d?/\d\d?/\d{4}') AND @ NOT LIKE '%0000'"
        r" THEN try_strptime(@, '%d/%m/%Y')::DATE END"
    ),
    "time": (
        r"CASE WHEN strftime(TRY_CAST(@ AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = @ AND @ >= '0001'"
        r" THEN TRY_CAST(@ AS TIMESTAMP) END"
    ),
    "next_average": (
        "CASE WHEN quantity <= 0 THEN average WHEN held + quantity <= 0 THEN 0"
        " ELSE (average * held + @) / (held + quantity) END"
    ),
}


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Return a self-contained SQL statement equivalent to the named plan."""
    return build_standalone_sql(f"-- needs: {name}\nSELECT * FROM {name}")


def build_standalone_sql(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs and expand all macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(re.findall(r"-- needs:(.*)", sql))):
            dependency_sql = (
                files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
            )
            collect_dependencies(dependency_sql)
            dependencies[name] = dependency_sql

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in {**dependencies, "result": statement}.items()
    )
    query = f"WITH {ctes}\nSELECT * FROM result"
    return re.sub(
        r"\{(\w+): ([^{}]+)\}", lambda match: _expand_macro(*match.groups()), query
    )


def _expand_macro(name: str, argument: str) -> str:
    if name == "query":
        return load_equivalent_sql(argument)
    return _SQL_MACROS[name].replace("@", argument)
