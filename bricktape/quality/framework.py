"""Data quality check definitions and their evaluation against named tables.

Unlike a guardrail, a check does not abort the load. It returns its failing records, each with a
``record_key`` and ``flagged_value``, and is scored by its pass rate over the records checked.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.functions.columns import any_of
from bricktape.functions.text import format_value
from bricktape.schemas import DQ_RESULTS, TableSpec
from bricktape.session import run_concurrently
from bricktape.storage.scratch import store

CRITICAL, WARNING = "critical", "warning"
PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

Tables = Mapping[str, DataFrame]

_CHECK_METADATA_SPEC = TableSpec(
    "declarations",
    {
        name: DQ_RESULTS.columns[name]
        for name in (
            "check_id",
            "table_name",
            "dimension",
            "severity",
            "description",
            "threshold",
        )
    },
)


@dataclass(frozen=True, kw_only=True, eq=False)
class Check:
    """Base class for quality checks. A check passes if its pass rate is at least ``threshold``.

    The usual dimensions are completeness, validity, uniqueness, consistency and accuracy.
    """

    check_id: str
    table: str
    dimension: str
    severity: str
    description: str
    threshold: float = 1.0

    def __post_init__(self) -> None:
        if self.severity not in (CRITICAL, WARNING):
            raise ValueError(
                f"{self.check_id}: severity must be {CRITICAL} or {WARNING}"
            )
        if not 0 <= self.threshold <= 1:
            raise ValueError(f"{self.check_id}: threshold must lie between 0 and 1")


@dataclass(frozen=True, kw_only=True, eq=False)
class RowRule(Check):
    """A row-level check. All row rules for a table are evaluated in a single scan.

    A row fails when ``fails`` is true; null counts as a pass. ``population`` is an optional filter
    on the rows to check.
    """

    fails: Column
    key: Column
    value: Column
    population: Column | None = None

    @property
    def applies(self) -> Column:
        return F.lit(True) if self.population is None else self.population


@dataclass(frozen=True, eq=False)
class Findings:
    """A check's ``failing`` records, with expressions for the record key and flagged value.

    ``population`` is a single-row, single-column count of the records checked. If omitted, the
    row count of the check's table is used.
    """

    failing: DataFrame
    key: Column
    value: Column
    population: DataFrame | None = None


@dataclass(frozen=True, kw_only=True, eq=False)
class TableCheck(Check):
    """A check defined as a function of all tables, for aggregations, joins or statistics."""

    inspect: Callable[[Tables], Findings]


@dataclass(frozen=True, kw_only=True, eq=False)
class SqlRule(Check):
    """A Spark SQL check. Use ``{name}`` to reference a table and ``{{`` for a literal brace.

    ``failing_sql`` must select ``record_key`` and ``flagged_value``. ``population_sql`` must
    return a single count.
    """

    failing_sql: str
    population_sql: str | None = None

    def inspect(self, tables: Tables) -> Findings:
        run_sql = partial(_get_session(tables).sql, **tables)
        failing_df = run_sql(self.failing_sql)
        population_df = run_sql(self.population_sql) if self.population_sql else None
        return Findings(
            failing_df, F.col("record_key"), F.col("flagged_value"), population_df
        )


@dataclass(frozen=True, eq=False)
class Evaluation:
    """Failing records (``exceptions``) and checked row counts (``populations``) by check id."""

    checks: Sequence[Check]
    exceptions: DataFrame
    populations: DataFrame

    def scorecard(self) -> DataFrame:
        """Return one result row per check. The pass rate is 0 if no records were checked."""
        failures = self.exceptions.select("check_id", F.lit(1).alias("rows_failed"))
        counts = (
            self.populations.unionByName(failures, allowMissingColumns=True)
            .groupBy("check_id")
            .agg(*(F.sum(name).alias(name) for name in ("rows_checked", "rows_failed")))
        )
        pass_rate = F.coalesce(
            1 - F.try_divide("rows_failed", "rows_checked"), F.lit(0.0)
        )
        status = (
            F.when(pass_rate >= F.col("threshold"), PASS)
            .when(F.col("severity") == CRITICAL, FAIL)
            .otherwise(WARN)
        )
        return (
            self._declarations()
            .join(F.broadcast(counts), "check_id", "left")
            .fillna(0, ["rows_checked", "rows_failed"])
            .withColumns({"pass_rate": pass_rate, "status": status})
            .select(*(name for name in DQ_RESULTS.columns if name != "run_id"))
        )

    def _declarations(self) -> DataFrame:
        rows = [{**vars(check), "table_name": check.table} for check in self.checks]
        return _CHECK_METADATA_SPEC.of_rows(self.exceptions.sparkSession, rows)


def evaluate_checks(tables: Tables, checks: Sequence[Check]) -> Evaluation:
    """Evaluate checks concurrently. Row rules stay lazy; other checks materialize their exceptions.

    Each materialized check runs as a separate query. Spark divides the cluster's cores among the
    branches of a union, so in a single query every check would process its whole table in a few
    very large tasks.
    """
    if not checks:
        raise ValueError("there are no checks to evaluate")
    if duplicates := [
        name for name, n in Counter(c.check_id for c in checks).items() if n > 1
    ]:
        raise ValueError(f"check ids must be unique: {', '.join(duplicates)}")

    row_rules, tasks = defaultdict(list), []
    for check in checks:
        if isinstance(check, RowRule):
            row_rules[check.table].append(check)
        else:
            tasks.append(partial(_run_table_check, tables, check))
    tasks += [
        partial(_plan_row_rules, tables[name], rules)
        for name, rules in row_rules.items()
    ]
    results = run_concurrently(_get_session(tables), *tasks)
    exceptions, populations = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)
    )
    return Evaluation(checks, exceptions, populations)


def _plan_row_rules(
    table: DataFrame, rules: Sequence[RowRule]
) -> tuple[DataFrame, DataFrame]:
    fail_exprs = [rule.applies & rule.fails for rule in rules]
    flags = [
        F.when(fail_expr, F.struct(*_exception_fields(rule, rule.key, rule.value)))
        for rule, fail_expr in zip(rules, fail_exprs)
    ]
    exceptions = table.filter(any_of(fail_exprs)).select(
        F.inline(F.array_compact(F.array(*flags)))
    )
    counts = [
        F.struct(*_population_fields(rule, F.count_if(rule.applies))) for rule in rules
    ]
    return exceptions, table.agg(F.array(*counts).alias("sizes")).select(
        F.inline("sizes")
    )


def _run_table_check(
    tables: Tables, check: TableCheck | SqlRule
) -> tuple[DataFrame, DataFrame]:
    findings = check.inspect(tables)
    count_df = (
        tables[check.table].agg(F.count("*"))
        if findings.population is None
        else findings.population
    )
    return (
        store(
            findings.failing.select(
                *_exception_fields(check, findings.key, findings.value)
            )
        ),
        count_df.toDF("size").select(*_population_fields(check, F.col("size"))),
    )


def _exception_fields(check: Check, key: Column, value: Column) -> list[Column]:
    return [
        F.lit(check.check_id).alias("check_id"),
        format_value(key).alias("record_key"),
        value.cast("string").alias("flagged_value"),
    ]


def _population_fields(check: Check, row_count: Column) -> list[Column]:
    return [
        F.lit(check.check_id).alias("check_id"),
        row_count.cast("bigint").alias("rows_checked"),
    ]


def _get_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession
