"""Jobs over the stored event tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and composes operators.  Where a job's
result can be stated in SQL, an equivalent query over the same tables sits
beside it as ``<job name>.sql`` (DuckDB dialect, tables registered as views
under their names); ``sql_text(name)`` returns it.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
