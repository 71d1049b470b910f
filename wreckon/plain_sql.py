"""Reference SQL for DuckDB, used to validate the results of the Spark plans independently.

Each statement is a `.sql` file named after its query and stored next to the query's code. It
references tables by name, and a `${name}` placeholder expands to another statement as a subquery.
For estimates and models, separately named statements provide the ground truth for evaluation.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `name` has reference SQL. Estimates, samples and models do not."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the statement `name`, recursively expanding its subquery placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
