"""Resolve the input tables for named queries from a single folder.

If the folder contains a published warehouse, queries read its tables and the flags from their
latest quality run. Otherwise the same tables and flags are derived from the sources.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from bricktape import schemas
from bricktape.cleaning.companies import build_company_dimension
from bricktape.cleaning.lineage import profile_export, build_lineage_record
from bricktape.cleaning.prices import (
    build_daily_bars,
    compute_daily_moves,
    daily_returns,
    parse_price_lines,
)
from bricktape.cleaning.sales import (
    is_valid_sale,
    parse_export,
    parse_feed,
    property_sales,
)
from bricktape.jobs.options import DEFAULT_OPTIONS, LoadOptions
from bricktape.layout import OutputFolder
from bricktape.quality import flags
from bricktape.quality.catalog import price_outlier_check
from bricktape.quality.history import QualityHistory
from bricktape.quality.prices import with_return_flags
from bricktape.quality.sales import FENCE_INPUT_COLUMNS, with_price_flags
from bricktape.session import run_concurrently
from bricktape.sources.tables import find_source, read_source, stream_source
from bricktape.storage.scratch import checkpoint, create_temp_dir
from bricktape.storage.snapshots import Snapshot

_options: ContextVar[LoadOptions] = ContextVar("options", default=DEFAULT_OPTIONS)


@contextmanager
def reading_with(options: LoadOptions) -> Iterator[None]:
    """Temporarily set the options that named queries use to read and clean their sources."""
    token = _options.set(options)
    try:
        yield
    finally:
        _options.reset(token)


def open_dataset(spark: SparkSession, folder: str) -> "Dataset":
    """Open the folder's published warehouse, falling back to its sources if there is none."""
    warehouse = Snapshot.current(spark, OutputFolder(folder).warehouse)
    if warehouse.tables:
        return PublishedDataset(spark, folder, warehouse)
    return Dataset(spark, folder)


class Dataset:
    """The sources in a folder and the cleaned tables lazily derived from them."""

    def __init__(
        self, spark: SparkSession, folder: str, options: LoadOptions | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.options = options or _options.get()
        self.window = self.options.window
        self.min_price = self.options.min_price
        self.history = QualityHistory(spark, OutputFolder(folder).history)
        self._sources: dict[str, DataFrame] = {}

    def source(self, spec: schemas.TableSpec) -> DataFrame:
        """Return a source's raw rows."""
        if spec.name not in self._sources:
            path = find_source(self.spark, self.folder, spec)
            multiline = self.options.multiline
            self._sources[spec.name] = read_source(
                self.spark, path, spec, multiline=multiline
            )
        return self._sources[spec.name]

    def stream(
        self, spec: schemas.TableSpec, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a source as a file stream, starting with the existing files."""
        path = find_source(self.spark, self.folder, spec)
        return stream_source(
            self.spark,
            path,
            spec,
            files_per_batch=files_per_batch,
            multiline=self.options.multiline,
        )

    @cached_property
    def price_lines(self) -> DataFrame:
        """All price lines, parsed but not filtered."""
        return parse_price_lines(self.source(schemas.PRICE_FILES))

    @cached_property
    def window_lines(self) -> DataFrame:
        """Price lines in the analysis window, before watchlist filtering and deduplication."""
        return self.price_lines.filter(self.window.contains("trade_date"))

    @cached_property
    def export_rows(self) -> DataFrame:
        """All sales export rows, parsed but not filtered."""
        return parse_export(self.source(schemas.ROLLING_SALES))

    @cached_property
    def feed_sales(self) -> DataFrame:
        """Valid feed records, including duplicates."""
        return parse_feed(self.source(schemas.SALES_FEED)).filter(
            is_valid_sale(self.min_price)
        )

    @cached_property
    def bars(self) -> DataFrame:
        return build_daily_bars(
            self.price_lines, self.source(schemas.WATCHLIST), self.window
        )

    @cached_property
    def returns(self) -> DataFrame:
        return daily_returns(self.bars)

    @cached_property
    def companies(self) -> DataFrame:
        export = self.source(schemas.COMPANY_EXPORT)
        watchlist = self.source(schemas.WATCHLIST)
        return build_company_dimension(export, watchlist)

    @cached_property
    def sales(self) -> DataFrame:
        return property_sales(self.export_rows, self.min_price)

    @cached_property
    def lineage(self) -> DataFrame:
        """Lineage metadata for this dataset's sales."""
        return build_lineage_record(self._export_profile, self.sales)

    @cached_property
    def recorded_lineage(self) -> DataFrame:
        """Lineage metadata written by the last load, which may not match the current sales."""
        return self.source(schemas.LOAD_META)

    @cached_property
    def moves(self) -> DataFrame:
        """Each bar's return and volume ratio, with ``flagged`` marking return outliers."""
        return with_return_flags(compute_daily_moves(self.bars)).drop("robust_z")

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the five published tables by name, backed by checkpoints for cheap reuse."""
        dfs = (self.companies, self.bars, self.sales, self._export_profile)
        companies, bars, sales, profile = run_concurrently(
            self.spark, *(partial(checkpoint, df) for df in dfs)
        )
        return _index_tables_by_name(
            companies,
            bars,
            daily_returns(bars),
            sales,
            build_lineage_record(profile, sales),
        )

    def stored_sales(self, *columns: str) -> DataFrame:
        """Return the given sales columns, materialized for cheap reuse."""
        return checkpoint(self.sales.select(*dict.fromkeys(columns)))

    def checked_sales(self, *columns: str) -> DataFrame:
        """Return each sale's fence inputs and ``columns``; ``flagged`` marks price outliers."""
        return with_price_flags(self.stored_sales(*FENCE_INPUT_COLUMNS, *columns))

    def create_views(self, *, analysis_ready: bool = True) -> None:
        """Register temp views for the cleaned tables, quality history and analysis-ready sales."""
        tables = _index_tables_by_name(
            self.companies, self.bars, self.returns, self.sales, self.lineage
        )
        for name, table in (tables | self.history.tables()).items():
            table.createOrReplaceTempView(name)
        if analysis_ready:
            self.create_analysis_ready_view()

    def create_analysis_ready_view(self) -> DataFrame:
        """Create the view, running the price outlier check as no stored run covers these sales."""
        sales = self.stored_sales(*schemas.PROPERTY_SALES.columns)
        history = QualityHistory(self.spark, create_temp_dir(self.spark, "history"))
        history.record_run(
            {schemas.PROPERTY_SALES.name: sales}, [price_outlier_check()]
        )
        return flags.create_analysis_ready_view(sales, history)

    @cached_property
    def _export_profile(self) -> DataFrame:
        return profile_export(self.export_rows, self.min_price)


class PublishedDataset(Dataset):
    """A warehouse snapshot, with the flags from its latest completed quality run."""

    def __init__(self, spark: SparkSession, folder: str, warehouse: Snapshot):
        super().__init__(spark, folder)
        self._returns_version = warehouse.tables[schemas.DAILY_RETURNS.name].version
        self._sales_version = warehouse.tables[schemas.PROPERTY_SALES.name].version
        self.bars = warehouse.read(schemas.DAILY_PRICES.name)
        self.returns = warehouse.read(schemas.DAILY_RETURNS.name)
        self.companies = warehouse.read(schemas.COMPANIES.name)
        self.sales = warehouse.read(schemas.PROPERTY_SALES.name)
        self.lineage = self.recorded_lineage = warehouse.read(schemas.LOAD_META.name)

    @cached_property
    def moves(self) -> DataFrame:
        moves = compute_daily_moves(self.bars)
        return flags.with_stored_return_flags(
            moves, self.history, self._returns_version
        )

    def stored_tables(self) -> dict[str, DataFrame]:
        return _index_tables_by_name(
            self.companies, self.bars, self.returns, self.sales, self.lineage
        )

    def stored_sales(self, *columns: str) -> DataFrame:
        return self.sales.select(*dict.fromkeys(columns))

    def checked_sales(self, *columns: str) -> DataFrame:
        sales_with_flags = flags.with_stored_price_flags(
            self.sales, self.history, self._sales_version
        )
        return sales_with_flags.select(
            *dict.fromkeys([*FENCE_INPUT_COLUMNS, *columns]), "flagged"
        )

    def create_views(self, *, analysis_ready: bool = True) -> None:
        """Register views that refresh to the current snapshot after each run in this session."""
        super().create_views(analysis_ready=analysis_ready)
        self.history.keep_views_current(lambda: self._reopened().create_views())

    def create_analysis_ready_view(self) -> DataFrame:
        view = flags.create_analysis_ready_view(
            self.sales, self.history, self._sales_version
        )
        self.history.keep_views_current(
            lambda: self._reopened().create_analysis_ready_view()
        )
        return view

    def _reopened(self) -> Dataset:
        return open_dataset(self.spark, self.folder)


def _index_tables_by_name(*tables: DataFrame) -> dict[str, DataFrame]:
    return {
        spec.name: table
        for spec, table in zip(schemas.PUBLISHED_TABLES, tables, strict=True)
    }
