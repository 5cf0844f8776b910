"""Reference SQL queries for validating job output against DuckDB.

Each query is a `.sql` file next to its job's code. A `{{name}}` placeholder expands to the query
with that name, so shared inputs such as the current documents are defined only once.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def read_definition(name: str, folder: Path = PACKAGE_DIR) -> str:
    """Read `<name>.sql` from a package directly under `folder` and expand its placeholders."""
    path = next(folder.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition of {name}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: read_definition(match[1]),
        path.read_text("utf-8"),
    )


def list_definition_names(folder: Path = PACKAGE_DIR) -> list[str]:
    """Return the sorted names of the SQL definitions in the packages directly under `folder`."""
    return sorted(path.stem for path in folder.glob("*/*.sql"))
