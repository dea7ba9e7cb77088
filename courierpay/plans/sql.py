"""Plain-SQL statements of what some jobs compute, kept beside the jobs.

Each ``<name>.sql`` file in this folder states a job's result over the
warehouse tables registered as views under their own names. The test suite
runs them on DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The statement in ``<name>.sql``; ``{{other}}`` includes another statement as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = statement(text[start + 2:end].strip())
        text = text[:start] + "(" + _strip_comments(inner) + ")" + text[end + 2:]
    return text


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
