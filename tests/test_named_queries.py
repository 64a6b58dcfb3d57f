"""Check that each named query with a plain SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from bricktape.named_queries import NAMED_QUERIES, sort_for_display
from bricktape.plain_sql import get_query_sql
from bricktape.quality.guardrails import GuardrailError
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name, query in NAMED_QUERIES.items() if get_query_sql(query)
]
QUERIES_REQUIRING_BARS = ("derive_daily_returns", "full_refresh")

# Physical operators for cross joins, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@contextmanager
def checking_every_job(spark):
    """Patch DataFrame actions so intermediate plans are also checked for unscalable operators."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            assert_scalable(df)
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare(name):
        query = NAMED_QUERIES[name]
        if request.param == "empty" and name in QUERIES_REQUIRING_BARS:
            with pytest.raises(GuardrailError, match="daily_returns: 0 rows"):
                query(spark, data_dir)
            return
        result = query(spark, data_dir)
        assert sort_for_display(name, result).columns == result.columns
        assert_matches_sql(result, get_query_sql(query), data_dir)

    selected_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with checking_every_job(spark), ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "feed_timeliness",
        "feed_incremental_load",
        "flagged_move_causes",
        "reit_vs_property_index",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, set_conf, name):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    set_conf("spark.sql.ansi.enabled", "false")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = NAMED_QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in NAMED_QUERIES if f"| `{name}` |" not in query_docs] == []
