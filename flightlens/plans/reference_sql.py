"""Reference SQL for the flight questions, for checking them with another engine.

Each ``sql/<name>.sql`` file states in plain SQL what the question of the same
name returns, over tables registered under their input names.  Files may use
the shared views below by name; :func:`reference_sql` adds their definitions
as common table expressions, in dependency order.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared views, each defined by the file of the same name, in dependency order.
SHARED_VIEWS = [
    "cleaned_flights",
    "timed_flights",
    "import_result_text",
    "best_flights",
    "two_leg_trips",
    "parse_trip_requests",
    "plan_trips",
    "airport_popularity",
    "popularity_sample",
    "busiest_airport",
    "current_flight_versions",
    "csv_classified",
    "csv_parsed",
]


def _read(name: str) -> str:
    text = resources.files("flightlens.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("flightlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _uses(text: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", text) is not None


def reference_sql(name: str) -> str:
    """The complete SQL text of one question, shared views included."""
    body = _read(name)
    needed: list[str] = []

    def need(text: str, own: str | None) -> None:
        for view in SHARED_VIEWS:
            if view != own and view not in needed and _uses(text, view):
                need(_read(view), view)
                if view not in needed:
                    needed.append(view)

    need(body, name)
    if not needed:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_read(v)}\n)" for v in needed)
    if re.match(r"(?is)^\s*with\s", body):
        return f"WITH {ctes},\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return f"WITH {ctes}\n{body}"
