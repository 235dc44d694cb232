"""Per-key state for streams: consecutive-failure pairs in arrival order.

This runs as ``applyInPandasWithState`` on the user (Spark's state store
keeps one small record per key and checkpoints it with the query).  A
key's rows of one micro-batch are sorted by seq and follow the last row of
the batch before, so the state is one record per key.  The source drops
redelivered copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PAIR_SCHEMA = "user_id long, first_seq long, first_ts long, last_seq long, last_ts long"


def consecutive_failure_pairs(events: DataFrame, within: int = 2) -> DataFrame:
    """Failures whose previous event of the user (in seq order) is a failure less than ``within`` earlier.

    The per-key function is a closure, so it is shipped to the Python
    workers by value and needs nothing but pandas and numpy there.
    """

    def pairs(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_seq, last_ts, last_fail = state.get if state.exists else (-1, 0, False)
        pdf = pd.concat(list(pdfs), ignore_index=True)
        rows = pdf.sort_values("seq", kind="stable")
        seqs = rows["seq"].to_numpy()
        ts = rows["ts_sec"].to_numpy()
        fail = rows["is_fail"].to_numpy(dtype=bool)
        prev_seq = np.concatenate([[last_seq], seqs[:-1]])
        prev_ts = np.concatenate([[last_ts], ts[:-1]])
        prev_fail = np.concatenate([[last_fail and last_seq >= 0], fail[:-1]])
        hit = fail & prev_fail & (ts - prev_ts < within)
        state.update((int(seqs[-1]), int(ts[-1]), bool(fail[-1])))
        yield pd.DataFrame({"user_id": key[0], "first_seq": prev_seq[hit], "first_ts": prev_ts[hit],
                            "last_seq": seqs[hit], "last_ts": ts[hit]})

    return events.groupBy("user_id").applyInPandasWithState(
        pairs, PAIR_SCHEMA, "last_seq long, last_ts long, last_fail boolean",
        "append", GroupStateTimeout.NoTimeout)
