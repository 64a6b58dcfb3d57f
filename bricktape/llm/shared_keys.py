"""Aggregate hashed keys across many blocks and join the results back to each block.

Billions of small records, such as n-grams, are too expensive to shuffle as rows. Instead, each
block sends its distinct keys as packed *requests*: one row of arrays per hash range. The requests
for a range are aggregated into one partition of a lookup table and then joined to it, and the
responses are shuffled back to the senders.

A hot key would reach its partition once from every block, and with very many blocks and partitions
a request would shrink to a single key. To avoid this, blocks are aggregated as a tree, in groups
(*lanes*) of at most ``fan_in``. Each lane computes a partial aggregate and then queries the next
level as if it were a block. No task ever sees a key more than ``fan_in`` times.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bricktape.llm.arrays import (
    find_sorted,
    hash_to_bucket,
    lengths_to_offsets,
    run_offsets,
)
from bricktape.llm.batches import (
    flatten_values,
    value_lengths,
    list_array,
    pack_by_destination,
)
from bricktape.llm.corpus import partition_count

FAN_IN = 4096

Values = dict[str, np.ndarray]


@dataclass(frozen=True)
class SharedKeyAggregator:
    """Aggregates values by key across senders and returns the results to each sender.

    ``values`` maps the names of a key's value columns to their SQL types. ``aggregate`` takes those
    columns sorted by key, with the offsets of each key's run, and returns one set of values per
    key. ``matters`` is a predicate selecting the fully aggregated entries to keep in the table.
    """

    senders: int
    partitions: int
    values: dict[str, str]
    aggregate: Callable[[Values, np.ndarray], Values]
    matters: Callable[[Values], np.ndarray]
    fan_in: int = FAN_IN

    @property
    def parcel_schema(self) -> str:
        return self._schema("lane", "partition", "sender", "origin")

    def send(
        self, sender: int, keys: np.ndarray, values: Values, origin: int = 0
    ) -> pa.Table:
        """Pack a sender's sorted, distinct unsigned 64-bit keys and their values into requests."""
        partition_ids = hash_to_bucket(
            keys, partition_count(self.partitions, self._lanes)
        )
        routing_columns = {
            "lane": sender // self.fan_in,
            "sender": sender,
            "origin": origin,
        }
        packed = pack_by_destination(
            "partition",
            partition_ids,
            **routing_columns,
            key=keys.view(np.int64),
            **values,
        )
        return packed.select(
            ["lane", "partition", "sender", "origin", "key", *self.values]
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return the response rows for each ``sender`` to pass to ``receive``."""
        schema = self._schema("sender", "rank", keys=False)
        return self._join_to_table(requests, self._every_value, schema)

    def receive(self, responses: pa.Table) -> Values:
        """Return the aggregated values for a sender's keys, in order; 0 for unmatched keys."""
        responses = responses.sort_by("rank")
        return {name: flatten_values(responses[name]) for name in self.values}

    @property
    def _lanes(self) -> int:
        return partition_count(self.senders, self.fan_in)

    def _schema(self, *routing_columns: str, keys: bool = True) -> str:
        array_columns = {"key": "long"} | self.values if keys else self.values
        fields = [f"{name} long" for name in routing_columns]
        return ", ".join(
            fields
            + [f"{name} array<{sql_type}>" for name, sql_type in array_columns.items()]
        )

    def _join_to_table(
        self,
        requests: DataFrame,
        join_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        groups = requests.groupBy("lane", "partition")
        table_schema = self._schema("lane", "partition", "rank")
        if self._lanes == 1:
            table = groups.applyInArrow(
                lambda rows: self._table_partition(rows), table_schema
            )
        else:
            parent = replace(self, senders=self._lanes)
            parent_requests = groups.applyInArrow(
                lambda rows: parent._forward(rows), self.parcel_schema
            )
            table = parent._join_to_table(
                parent_requests, parent._known_entries, table_schema
            )
        cogrouped = groups.cogroup(table.groupBy("lane", "partition"))
        return cogrouped.applyInArrow(
            lambda rows, entries: join_fn(rows, entries), schema
        )

    def _aggregated(self, rows: pa.Table) -> tuple[np.ndarray, Values]:
        keys = _flatten_keys(rows)
        order = np.argsort(keys)
        group_offsets = run_offsets(keys[order])
        values = {name: flatten_values(rows[name])[order] for name in self.values}
        return keys[order[group_offsets[:-1]]], self.aggregate(values, group_offsets)

    def _forward(self, rows: pa.Table) -> pa.Table:
        lane = rows["lane"][0].as_py()
        partition = rows["partition"][0].as_py()
        return self.send(lane, *self._aggregated(rows), origin=partition)

    def _table_partition(self, rows: pa.Table) -> pa.Table:
        keys, values = self._aggregated(rows)
        selected = np.flatnonzero(self.matters(values))
        array_columns = {"key": keys[selected].view(np.int64)} | {
            name: values[name][selected] for name in values
        }
        partition_ids = np.full(len(selected), rows["partition"][0].as_py())
        return pack_by_destination(
            "partition", partition_ids, lane=0, rank=0, **array_columns
        )

    def _every_value(self, rows: pa.Table, table: pa.Table) -> pa.Table:
        """Left join requests to the table. Responses align with the keys, so keys are omitted."""
        matched, values = self._look_up(rows, table)
        offsets = lengths_to_offsets(value_lengths(rows["key"]))
        responses = {"sender": rows["sender"], "rank": rows["partition"]}
        for name, column in values.items():
            dense_values = np.zeros(offsets[-1], column.dtype)
            dense_values[matched] = column
            responses[name] = list_array(dense_values, offsets)
        return pa.table(responses)

    def _known_entries(self, rows: pa.Table, table: pa.Table) -> pa.Table:
        """Inner join requests to the table, producing the lookup table for the child level."""
        matched, values = self._look_up(rows, table)
        offsets = np.searchsorted(
            matched, lengths_to_offsets(value_lengths(rows["key"]))
        )
        array_columns = {"key": flatten_values(rows["key"])[matched]} | values
        routing_columns = {
            "lane": rows["sender"],
            "partition": rows["origin"],
            "rank": rows["partition"],
        }
        return pa.table(
            routing_columns
            | {name: list_array(array_columns[name], offsets) for name in array_columns}
        )

    def _look_up(self, rows: pa.Table, table: pa.Table) -> tuple[np.ndarray, Values]:
        table = table.sort_by("rank")
        matched, table_indices = find_sorted(_flatten_keys(table), _flatten_keys(rows))
        return matched, {
            name: flatten_values(table[name])[table_indices] for name in self.values
        }


def _flatten_keys(rows: pa.Table) -> np.ndarray:
    return flatten_values(rows["key"]).view(np.uint64)
