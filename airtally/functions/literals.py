"""Array and struct literals built as single constant expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType

# JSON options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a typed literal. `lit` would create one expression per element and cannot type an empty list."""
    return from_json(lit(json.dumps(value)), data_type, MICROSECOND_TIMESTAMP_OPTIONS)
