"""Reference SQL queries for validating job results against another engine.

Each job package keeps them in its ``sql`` directory, one DuckDB query per file, named after what it computes.
They favor obvious correctness over performance. A ``{{name}}`` placeholder expands to the query of that name.
"""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)}}")


def render_cross_check_queries() -> dict[str, str]:
    """Return all queries keyed by name, with placeholders expanded recursively."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def render(name: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
