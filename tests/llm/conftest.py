"""Document fixtures shared by the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def corpus(medium_shop: str) -> str:
    """Dataset with 1,000 realistic documents, plus their pages and benchmark."""
    return medium_shop
