import re
from pathlib import Path

import pytest

from gaugeline.plans import discover_queries


@pytest.mark.parametrize("page", ["README.md", "docs/queries.md"])
def test_all_queries_are_documented(page):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert discover_queries().keys() <= set(re.findall(r"`(\w+)`", text))
