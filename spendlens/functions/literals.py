"""Collection literals that are too large to build element by element."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(
    value: Sequence | Mapping, data_type: str = "array<string>"
) -> Column:
    """Build an array or map literal from one JSON string, which Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
