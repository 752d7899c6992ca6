"""Tests that every named query in the catalog is documented."""

import inspect
import re
from pathlib import Path

from tripmill.catalog import get_named_queries

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_every_query_has_docstring_and_guide_entry():
    documented_names = re.findall(
        r"^\| `(\w+)` \|", (REPO_ROOT / "QUERIES.md").read_text(), re.MULTILINE
    )
    assert get_named_queries().keys() <= set(documented_names)
    assert all(query.__doc__ for query in get_named_queries().values())
