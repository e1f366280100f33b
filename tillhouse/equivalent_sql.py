"""Reference implementations of the jobs as plain DuckDB queries over the input tables.

The queries are stored next to the jobs as ``sql/<job name>.sql``, and the tests compare their results. They
favour clarity over speed: requests are processed sequentially, and pairs are found by brute force.
A ``${name}`` placeholder expands to the query of that name, as a subquery.
"""

from collections.abc import Callable
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_equivalent_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Approximate and model-based jobs have none."""
    return job.__name__ in _SQL_FILES


def equivalent_sql(job: Callable) -> str:
    """Return the query that produces the same rows as ``job`` with its default parameters."""
    return _render_sql(job.__name__)


def _render_sql(name: str) -> str:
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {key: f"(\n{_render_sql(key)})" for key in template.get_identifiers()}
    )
