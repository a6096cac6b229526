"""Job registry. Each job takes a SparkSession, a source table directory and options, and returns a DataFrame."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillhouse import history, matching, models, plans, quality, reports, streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, quality, history, reports, matching, models, streaming)
    for name in package.__all__
}


def load_reference_sql(job: Job, name: str | None = None) -> str | None:
    """Load the DuckDB reference query for a job with default options, or return None if there is none.

    Reference queries are in the ``sql`` directory next to the job and are not designed to scale. Pass ``name`` to load
    another query from there, such as the ground truth for an estimate or prediction. ``-- include NAME`` lines are
    expanded to shared subqueries from ``plans/sql/shared``.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_path = files(package) / "sql" / f"{name or job.__name__}.sql"
    return (
        _expand_includes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        subqueries = _expand_includes(
            (files(plans) / "sql" / "shared" / f"{match[1]}.sql").read_text(
                encoding="utf-8"
            )
        )
        precedes_select = sql.startswith("SELECT", match.end())
        return subqueries.removesuffix(",\n") + "\n" if precedes_select else subqueries

    return re.sub(r"^-- include (\w+)\n", resolve_include, sql, flags=re.MULTILINE)
