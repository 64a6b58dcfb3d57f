import logging

import pytest

from bricktape.quality import guardrails
from bricktape.quality.guardrails import GuardrailError
from bricktape.schemas import TableSpec


@pytest.fixture
def orders(spark):
    rows = [
        (1, "a", "1.5"),
        (2, "a", None),
        (3, None, "2"),
        (4, None, "3"),
        (5, "a", "4"),
    ]
    return spark.createDataFrame(rows, "n int, key string, amount string")


def test_valid_table_returns_row_count_and_logs_success(orders, caplog):
    with caplog.at_level(logging.INFO, "bricktape"):
        row_count = guardrails.enforce(
            orders, "orders", min_rows=5, filled=["n"], unique=["n"], numeric=["n"]
        )
    assert row_count == 5
    assert "orders passed its guardrails" in caplog.text


def test_single_error_reports_table_name_and_all_violations(orders):
    with pytest.raises(GuardrailError) as exc_info:
        guardrails.enforce(
            orders, "orders", min_rows=7, filled=["key", "amount"], unique=["key"]
        )
    message = str(exc_info.value)
    assert message.startswith("orders: 5 rows, 2 short of the 7 expected")
    assert "3 rows lack a required field: {'key': 2, 'amount': 1}" in message
    assert "3 rows repeat a key (key)" in message
    assert message.count("'n':") == 3


def test_schema_validation_detects_missing_columns_and_type_mismatches(orders):
    with pytest.raises(GuardrailError, match="1 columns are missing: price"):
        guardrails.enforce(orders, "orders", filled=["price"])
    with pytest.raises(GuardrailError, match="1 columns are not numeric: amount"):
        guardrails.enforce(orders, "orders", numeric=["n", "amount"])
    with pytest.raises(GuardrailError, match="amount is string, not double"):
        guardrails.enforce_spec(orders, TableSpec("orders", {"amount": "double"}))


def test_orphan_key_error_reports_count_and_first_ten_keys(spark):
    parent = spark.range(5)
    child = spark.range(30).union(spark.range(30))
    guardrails.enforce_known(parent, child, "id", "parent")
    with pytest.raises(
        GuardrailError, match=r"child: 25 values of id .*: \[5, 6, .*, 14\]$"
    ):
        guardrails.enforce_known(child, parent, "id", "child")


def test_row_count_reconciliation_rejects_added_rows_and_disallowed_drops():
    assert guardrails.reconcile_row_counts("filter", 10, 7) == 3
    assert guardrails.reconcile_row_counts("copy", 0, 0, allow_drop=False) == 0
    with pytest.raises(GuardrailError, match="3 of 10 rows were lost"):
        guardrails.reconcile_row_counts("copy", 10, 7, allow_drop=False)
    with pytest.raises(GuardrailError, match="grew by 1"):
        guardrails.reconcile_row_counts("join", 10, 11)
