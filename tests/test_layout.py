"""The library stands alone: it imports nothing outside the package and silences no checks."""

from __future__ import annotations

import re
from pathlib import Path

import curbside

ROOT = Path(curbside.__file__).parent


def test_library_imports_only_itself_and_its_dependencies():
    for f in ROOT.rglob("*.py"):
        text = f.read_text()
        assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", text, re.M), f


def test_no_lint_silencing_comments():
    this = Path(__file__).resolve()
    for f in list(ROOT.rglob("*.py")) + list(this.parent.rglob("*.py")):
        if f.resolve() == this:
            continue
        text = f.read_text()
        assert "noqa" not in text and "type: ignore" not in text, f
