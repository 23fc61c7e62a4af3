"""Named analyses, grouped by domain.

Some jobs carry a reference SQL text beside their code (``<job>.sql`` in the
domain's folder).  It states the job's result for an independent SQL engine
over the same input tables, registered as views under their table names, and
the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


SQL_PACKAGES = ["tessera.plans", "tessera.plans.inventory", "tessera.plans.trips", "tessera.streaming",
                "tessera.plans.launches", "tessera.plans.wiki", "tessera.plans.geo"]


def reference_sql(package: str, job: str) -> str | None:
    """The reference SQL of ``job`` kept in ``package``, or None."""
    path = resources.files(package).joinpath(f"{job}.sql")
    return path.read_text() if path.is_file() else None


def reference_sqls() -> dict[str, str]:
    """All reference SQL texts of the library, by job name."""
    out = {}
    for package in SQL_PACKAGES:
        try:
            folder = resources.files(package)
        except ModuleNotFoundError:
            continue
        out.update({p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")})
    return out
