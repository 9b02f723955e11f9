"""Complex-type literals for query plans."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to one literal of ``data_type``, which ``lit`` cannot do."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
