"""Checksums of token ids, computed over little-endian unsigned 32-bit integers."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName
from bricktape.llm.arrays import lengths_to_offsets
from bricktape.llm.batches import flatten_values, value_lengths


def ids_crc32(ids: ColumnOrName) -> Column:
    return F.arrow_udf(crc32_of_lists, "long")(ids)


def crc32_of_lists(lists: pa.Array) -> pa.Array:
    ids = flatten_values(lists).astype("<i4", copy=False)
    spans = pairwise(lengths_to_offsets(value_lengths(lists)).tolist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in spans], pa.int64())
