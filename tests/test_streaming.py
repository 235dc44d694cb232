"""Stream jobs over several micro-batches and across a stop and restart.

Each table is cut into files in arrival order; the stream reads one file
per micro-batch.  The restart case consumes the first files, stops, gets
the remaining files and resumes from the same checkpoint.  Either way the
final result must equal the expected SQL over the whole table.
"""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from eventlens.sources.tables import SCHEMAS

PARTS = 4
ARRIVAL = {"behavior_feed": ["arrived_at", "topic_part", "msg_offset"]}


def land(src_dir: str, dest_dir: str, parts: range, total: int = PARTS) -> None:
    """Write files ``parts`` of each table's arrival-ordered split into ``dest_dir``."""
    os.makedirs(dest_dir, exist_ok=True)
    for name in SCHEMAS:
        path = os.path.join(src_dir, f"{name}.parquet")
        table = pq.read_table(path)
        order = [(c, "ascending") for c in ARRIVAL.get(name, ["seq"])]
        table = table.take(pc.sort_indices(table, sort_keys=order))
        size = -(-table.num_rows // total)
        for i in parts:
            out = os.path.join(dest_dir, f"{name}-{i:04d}.parquet")
            pq.write_table(table.slice(i * size, size), out)
            stamp = 1_700_000_000 + i
            os.utime(out, (stamp, stamp))


def test_order_outcomes_are_emitted_when_decided(spark, tmp_path):
    """Paid in the batch its payment arrives; timeout in the batch whose watermark passes expiry."""
    import pyarrow as pa

    from eventlens.streaming import emitted, jobs
    from eventlens.streaming.io import read_batches

    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    # Orders made up for the test: (seq, order_id, event_type, tx_id, ts_sec) per micro-batch.
    batches = [[(0, 1, "create", "", 0), (1, 2, "create", "", 10)],
               [(2, 2, "pay", "tx2", 100)],
               [(3, 3, "create", "", 2000)]]
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.table({"order_id": pa.array(cols[1], pa.int64()), "event_type": list(cols[2]),
                          "tx_id": list(cols[3]), "ts_sec": pa.array(cols[4], pa.int64()),
                          "seq": pa.array(cols[0], pa.int64())})
        out = landing / f"order_log-{i:04d}.parquet"
        pq.write_table(table, out)
        os.utime(out, (1_700_000_000 + i, 1_700_000_000 + i))
    final = emitted.order_status_stream(spark, str(landing), work_dir=work, max_files=1)
    schema = "order_id bigint, status string, create_time timestamp, pay_time timestamp, msg string"
    paid = read_batches(spark, f"{work}/paid", schema, with_batch=True)
    exceptions = read_batches(spark, f"{work}/exceptions", schema, with_batch=True)
    assert [(r.order_id, r.status, r.batch_id) for r in paid.collect()] == [(2, "paid", 1)]
    assert [(r.order_id, r.status, r.batch_id) for r in exceptions.collect()] == [(1, "timeout", 2)]
    assert sorted((r.order_id, r.status) for r in final.collect()) == [
        (1, "timeout"), (2, "paid"), (3, "timeout")]


def test_second_payment_gives_no_second_row_and_late_ones_are_exceptions(spark, tmp_path):
    """Orders made up for the test: one is paid twice in the same second, one is paid late."""
    import pyarrow as pa

    from eventlens.streaming import emitted, jobs
    from eventlens.streaming.io import read_batches

    landing = tmp_path / "landing"
    landing.mkdir()
    batches = [[(0, 1, "create", "", 0), (1, 1, "pay", "a", 100)], [(2, 1, "pay", "b", 100), (3, 2, "create", "", 100)],
               [(4, 2, "pay", "c", 1100)]]
    for i, rows in enumerate(batches):
        seq, order, event, tx, ts = zip(*rows)
        table = pa.table({"order_id": pa.array(order, pa.int64()), "event_type": list(event), "tx_id": list(tx),
                          "ts_sec": pa.array(ts, pa.int64()), "seq": pa.array(seq, pa.int64())})
        pq.write_table(table, landing / f"order_log-{i}.parquet")
        os.utime(landing / f"order_log-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    final = jobs.order_timeouts_stream(spark, str(landing), work_dir=str(tmp_path / "a"), max_files=1)
    assert sorted((r.order_id, r.status) for r in final.collect()) == [(1, "paid"), (2, "timeout")]
    emitted.order_status_stream(spark, str(landing), work_dir=str(tmp_path / "b"), max_files=1)
    schema = "order_id bigint, status string, create_time timestamp, pay_time timestamp, msg string"
    assert [(r.order_id, r.status) for r in read_batches(spark, str(tmp_path / "b/exceptions"), schema).collect()] == [(2, "paid_late")]


def test_timeout_of_a_create_before_1970(spark, tmp_path):
    """Orders made up for the test: the first one's deadline passes within the first micro-batch."""
    import pyarrow as pa

    from eventlens.streaming import jobs

    table = pa.table({"order_id": [1, 2], "event_type": ["create", "create"], "tx_id": ["", ""], "ts_sec": [-2000, 5000], "seq": [0, 1]})
    (tmp_path / "landing").mkdir()
    pq.write_table(table, tmp_path / "landing" / "order_log.parquet")
    final = jobs.order_timeouts_stream(spark, str(tmp_path / "landing"), work_dir=str(tmp_path / "work"))
    assert sorted((r.order_id, r.status) for r in final.collect()) == [(1, "timeout"), (2, "timeout")]
