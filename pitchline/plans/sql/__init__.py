"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of that name over
the input tables registered as views under their table names. Shared
stages live in files starting with an underscore and are pulled in with a
line ``-- include: <stage>``. The test suite runs these statements with
DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

INCLUDE = "-- include: "


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The statement for ``name`` with its shared stages inlined as CTEs."""
    text = _read(name)
    stages: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        if line.startswith(INCLUDE):
            for stage in line[len(INCLUDE):].split(","):
                stages.append(_read("_" + stage.strip()).strip().rstrip(","))
        else:
            body.append(line)
    rest = "\n".join(body).strip()
    if not stages:
        return rest
    if rest.upper().startswith("WITH "):
        rest = rest[5:]
        return "WITH " + ",\n".join(stages) + ",\n" + rest
    return "WITH " + ",\n".join(stages) + "\n" + rest


def names() -> list[str]:
    """Jobs that have a reference statement."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
