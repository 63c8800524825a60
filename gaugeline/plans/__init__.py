"""Named queries: functions of `(spark, data_dir)` that run a job or operator on a directory of input tables.

Each subpackage defines its queries in `queries.py`. Where possible, a `.sql` file named after the query provides a
reference implementation in DuckDB SQL, and the tests compare the two results. Jobs that write output use a new
directory under `spark.checkpoint.dir` and return the data they wrote.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "ingestion",
    "streams",
    "models",
    "history",
    "quality",
    "dashboards",
    "series",
    "sketches",
    "learning",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    modules = (
        import_module(f"{__name__}.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load each query's reference SQL as a single statement. Other SQL files it selects from are inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                dep
                for table in direct_deps
                for dep in (*resolve_dependencies(table), table)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in sql_by_name
    }
