"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the same result as the job of that name by brute
force over the tables registered as views (``purchase_events``, ``event_lines``,
``ip_networks``, ``geo_countries``, ``ip_network_releases``); range matches are plain
``BETWEEN`` joins and best matches a ``QUALIFY`` per purchase.  The test suite runs
both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
