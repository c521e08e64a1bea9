"""DuckDB statements that state, independently of the Spark plans, what some queries return.

Each statement lives in a ``.sql`` file beside the code of its query and reads the raw tables as views
named after them.  They exist to test the Spark queries; nothing in the library runs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from importlib import resources

PACKAGES = ("opticart.plans", "opticart.operators", "opticart.sources", "opticart.streaming")


def reference_sql(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def report_counts_sql(reports: Iterable[str]) -> str:
    """The row count of each report, from the reports' own statements."""
    counts = (f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({reference_sql(name)})) AS row_count" for name in reports)
    return "\nUNION ALL\n".join(counts)


def model_counts_sql(names: Iterable[str], junctions: Mapping) -> str:
    """The rows of each of the model's tables, from the statement of the typed load."""
    rules = reference_sql("load_raw_tables").partition("\nSELECT 'person'")[0]
    counts = [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}_ok" for name in names]
    counts += [f"SELECT '{name}', count(*) FROM (SELECT DISTINCT {party}, {product} FROM {detail}_ok)" for name, (detail, party, product) in junctions.items()]
    return rules + "\n" + "\nUNION ALL\n".join(counts)
