from bricktape.llm.corpus import Corpus

SCHEMA = "doc_id long, text string, tags map<string, int>"
ROWS = [(1, "same", {"crawl": n}) for n in range(20)] + [
    (1, "lesser", {}),
    (None, "no id", {}),
]


def test_tie_breaking_is_independent_of_input_order(spark):
    first, second = (
        Corpus.of(spark.createDataFrame(rows, SCHEMA)).rows.collect()
        for rows in (ROWS, ROWS[::-1])
    )
    assert first == second and [row.text for row in first] == ["same"]


def test_partial_deduplication_runs_before_shuffle(spark):
    df = Corpus.of(spark.createDataFrame(ROWS, SCHEMA)).rows
    _, before_shuffle = (
        df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "WindowGroupLimit" in before_shuffle
