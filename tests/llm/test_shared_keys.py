from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from bricktape.llm.arrays import mix64
from bricktape.llm.batches import ship_package
from bricktape.llm.shared_keys import SharedKeyAggregator


@pytest.mark.parametrize("fan_in", [100, 3])
def test_senders_receive_shared_key_totals_within_fan_in_limit(spark, fan_in):
    def sum_counts(entries, group_offsets):
        assert np.diff(group_offsets).max() <= fan_in
        return {"n": np.add.reduceat(entries["n"], group_offsets[:-1])}

    ship_package(spark)
    aggregator = SharedKeyAggregator(
        20, 11, {"n": "long"}, sum_counts, lambda entries: entries["n"] > 1, fan_in
    )
    rng = np.random.default_rng(0)
    keys_by_sender = [
        np.unique(mix64(rng.zipf(1.3, 5 * sender).astype(np.uint64)))
        for sender in range(20)
    ]
    requests = [
        aggregator.send(i, keys, {"n": np.ones(len(keys), np.int64)})
        for i, keys in enumerate(keys_by_sender)
    ]

    responses = aggregator.answers(
        spark.createDataFrame(pa.concat_tables(requests[1:]))
    ).toArrow()

    totals = Counter(np.concatenate(keys_by_sender).tolist())
    for sender, keys in enumerate(keys_by_sender):
        received = aggregator.receive(responses.filter(pc.field("sender") == sender))[
            "n"
        ]
        assert received.tolist() == [
            totals[key] * (totals[key] > 1) for key in keys.tolist()
        ]
