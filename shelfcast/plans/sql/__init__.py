"""What each job returns, stated in plain DuckDB SQL over the raw tables.

These statements are written for clarity: they build the full zero-filled panel and recurse week by
week. The jobs take shortcuts for scale, and the tests compare the two.

A file names the statements that it builds on in a line such as ``-- uses: gap_fill``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def build_standalone_sql(name: str, *further_folders: Path) -> str:
    """The named statement, made self-contained by putting all that it uses before it."""
    folders = (SQL_FOLDER, *further_folders)
    files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    statements: dict[str, str] = {}

    def include(wanted: str) -> None:
        text = files[wanted].read_text(encoding="utf-8")
        for used in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", text, re.MULTILINE))
        ):
            if used not in statements:
                include(used)
        statements[wanted] = text

    include(name)
    parts = ",\n".join(f"{part} AS (\n{text})" for part, text in statements.items())
    return f"WITH {parts}\nSELECT * FROM {name}"
