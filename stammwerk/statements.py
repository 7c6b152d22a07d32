"""Load the `.sql` files stored alongside the jobs, each defining a job's result as a single DuckDB query.

The jobs never run these queries. They are independent reference implementations used to validate the jobs in tests.
In a file, `${other}` expands to `other.sql` as a subquery, and `${white_space}` to the whitespace characters.
"""

from pathlib import Path
from string import Template

from stammwerk.functions.text import WHITE_SPACE_CODE_POINTS


def load_statement(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    def resolve_placeholder(name: str) -> str:
        if name == "white_space":
            return " || ".join(
                f"chr({code_point})" for code_point in WHITE_SPACE_CODE_POINTS
            )
        return load_statement(name)

    template = Template(sql)
    return template.substitute(
        {name: f"({resolve_placeholder(name)})" for name in template.get_identifiers()}
    )
