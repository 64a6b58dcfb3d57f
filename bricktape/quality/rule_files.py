"""Quality rules defined in a TOML file, for teams that write SQL rather than Python.

Each TOML table is named after its check id and contains the fields of a ``SqlRule``::

    ["sales.weekday"]
    table = "property_sales"
    dimension = "validity"
    severity = "warning"
    threshold = 0.95
    description = "deeds are recorded on weekdays"
    failing_sql = '''
        SELECT sale_id AS record_key, sale_date AS flagged_value
        FROM {property_sales} WHERE weekday(sale_date) >= 5'''
"""

import tomllib

from pyspark.sql import SparkSession

from bricktape.quality.framework import SqlRule
from bricktape.storage import files


def read_sql_rules(spark: SparkSession, path: str) -> list[SqlRule]:
    """Read rules from a TOML file, in file order. They run as SQL, so only load trusted files."""
    rule_configs = tomllib.loads(files.read_text(spark, path))
    return [
        SqlRule(check_id=check_id, **fields)
        for check_id, fields in rule_configs.items()
    ]
