"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from bricktape.storage import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            _register_cleanup(spark, tempfile.mkdtemp(prefix="bricktape-"))
        )
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared scratch directory. It is deleted on exit."""
    return files.join(_new_temp_path(spark, prefix), "files")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage so it can be reused without recomputation.

    The result inherits the original plan's size estimate, and joins multiply estimates. Use
    ``store`` in loops instead, or planning time doubles with every iteration.
    """
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet for truncated lineage, accurate size stats and column pruning."""
    return _write_and_read_back(df, create_temp_dir(df.sparkSession, "table"), {})


def store_measured(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
    """Like ``store``, but also collect a ``rows`` count and the named metrics during the write."""
    observed_df, observation = _observe(df, metrics)
    return store(observed_df), Row(**observation.get)


class Workspace:
    """Context manager for a job's large intermediate tables, which are deleted when it exits.

    A table's upstream shuffle files are no longer needed once it is written, so they are cleaned
    up immediately. Peak disk usage is then that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _new_temp_path(spark, "workspace")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = files.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` until the context exits, passing ``options`` to the Parquet writer."""
        with self._releasing_shuffles():
            return _write_and_read_back(
                df, files.join(self._folder, uuid.uuid4().hex), options or {}
            )

    def store_measured(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
        observed_df, observation = _observe(df, metrics)
        return self.store(observed_df), Row(**observation.get)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` outside the workspace so it stays readable after the context exits."""
        with self._releasing_shuffles():
            return store(df)

    @contextmanager
    def _releasing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _new_temp_path(spark: SparkSession, prefix: str) -> str:
    return _register_cleanup(
        spark, files.join(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def _register_cleanup(spark: SparkSession, temp_dir: str) -> str:
    fs, hadoop_path = files.get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _write_and_read_back(
    df: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame:
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _observe(
    df: DataFrame, metrics: tuple[Column, ...]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows"), *metrics), observation
