"""Token sequences as length-delimited binary records with a separate offset index.

Each record is framed as: length (uint64), masked CRC-32C of the length
(uint32), payload, masked CRC-32C of the payload (uint32), all little-endian,
the framing that common training-data readers understand.  A payload holds one
document's ids as unsigned 16-bit integers, or 32-bit ones if the vocabulary
needs them.

``write_token_records`` writes one file per partition in ascending document
order and an index table with a row per record, from which ``read_records``
reads any subset in any order.  Only files that the index names count: a task
that is run again writes a new file, and what its lost attempt left is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.bpe import segment_encoder
from eventlens.llm.words import text_slices

INDEX_SCHEMA = "doc_id long, file string, file_no int, offset long, n_tokens long, tokens_before long, width int"
HEADER, FOOTER = 12, 4
_BLOCK = 1024
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = np.uint32(0xA282EAD8)


class CorruptRecord(ValueError):
    """A record whose length or checksum does not match its bytes."""


@lru_cache(maxsize=1)
def _crc_tables() -> np.ndarray:
    """Row k: the checksum state that each byte value leaves after k more zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    rows = np.empty((_BLOCK, 256), dtype=np.uint32)
    rows[0] = table
    for k in range(1, _BLOCK):
        rows[k] = (rows[k - 1] >> np.uint32(8)) ^ table[rows[k - 1] & np.uint32(0xFF)]
    return rows


def masked_crc32c(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of byte spans, for all spans at once.

    The checksum is linear, so each byte's share depends only on its value and
    its distance to the end of its block; blocks are then chained per span.
    """
    tables = _crc_tables()
    size = end - start
    state = np.full(len(size), 0xFFFFFFFF, dtype=np.uint32)
    short = size < 4
    state[short] >>= (8 * size[short]).astype(np.uint32)
    state[~short] = 0
    blocks = -(-size // _BLOCK)
    for step in range(int(blocks.max(initial=0))):
        spans = np.flatnonzero(blocks > step)
        stop = end[spans] - (blocks[spans] - step - 1) * _BLOCK
        begin = np.maximum(stop - _BLOCK, start[spans])
        length = stop - begin
        after = np.cumsum(length)
        left = np.repeat(after, length) - np.arange(after[-1]) - 1
        value = data[np.repeat(stop, length) - 1 - left]
        if step == 0:
            head = np.minimum(length, 4)
            first = np.repeat(after - length, head) + np.arange(head.sum()) - np.repeat(np.cumsum(head) - head, head)
            value[first] ^= np.uint8(0xFF)
        else:
            carried = state[spans]
            for k in range(4):
                value[after - length + k] ^= ((carried >> np.uint32(8 * k)) & np.uint32(0xFF)).astype(np.uint8)
        found = np.bitwise_xor.reduceat(tables[left, value], after - length)
        state[spans] = found ^ (state[spans] if step == 0 else np.uint32(0))
    crc = state ^ np.uint32(0xFFFFFFFF)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + _MASK_DELTA


def frame(ids: np.ndarray, sizes: np.ndarray, width: int) -> tuple[bytes, np.ndarray]:
    """Records for consecutive id sequences of the given sizes, and where each record starts."""
    payload = ids.astype(f"<u{width}").view(np.uint8)
    length = sizes * width
    after = np.cumsum(length)
    start = np.cumsum(length + HEADER + FOOTER) - (length + HEADER + FOOTER)
    out = np.empty(int((length + HEADER + FOOTER).sum()), dtype=np.uint8)
    lengths = length.astype("<u8").view(np.uint8)
    eight = np.arange(len(sizes)) * 8
    out[(start[:, None] + np.arange(8)).ravel()] = lengths
    out[(start[:, None] + np.arange(8, 12)).ravel()] = masked_crc32c(lengths, eight, eight + 8).astype("<u4").view(np.uint8)
    out[np.repeat(start + HEADER - (after - length), length) + np.arange(len(payload))] = payload
    out[((start + HEADER + length)[:, None] + np.arange(4)).ravel()] = (
        masked_crc32c(payload, after - length, after).astype("<u4").view(np.uint8))
    return out.tobytes(), start


def unframe(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Payloads of the records that start at ``start``; checks every length and checksum."""
    def words(at: np.ndarray, size: int) -> np.ndarray:
        return data[(at[:, None] + np.arange(size)).ravel()].view(f"<u{size}")

    body = start + HEADER
    if (not np.array_equal(words(start, 8), length.astype(np.uint64))
            or not np.array_equal(words(start + 8, 4), masked_crc32c(data, start, start + 8))
            or not np.array_equal(words(body + length, 4), masked_crc32c(data, body, body + length))):
        raise CorruptRecord("a record does not match its length or checksum")
    return [data[a:a + n] for a, n in zip(body.tolist(), length.tolist())]


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, given as a URI or a plain path."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


def write_token_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write records below ``folder`` and return the index.

    Null texts count as empty.  ``end_id`` is appended to every document.
    Other columns are not read.  ``folder`` must be shared storage.
    """
    spark = docs.sparkSession
    largest = max(Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True) - 1, end_id or 0)
    width = 2 if largest < 1 << 16 else 4
    tail = np.array([] if end_id is None else [end_id], dtype=np.int32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = segment_encoder(tokenizer), TaskContext.get().partitionId()
        store, path = open_store(folder)
        store.create_dir(f"{path}/records", recursive=True)
        name = f"records/part-{number:05d}-{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{path}/{name}") as out:
            offset = tokens = 0
            for batch in batches:
                for part in text_slices(batch["text"]):
                    sizes, ids = encoder.encode(part)
                    if len(tail):
                        ids = np.insert(ids, np.cumsum(sizes), tail[0])
                        sizes = sizes + 1
                    data, start = frame(ids, sizes, width)
                    out.write(data)
                    count = len(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][part.first:part.last], pa.array([name] * count),
                         pa.array(np.full(count, number, np.int32)), pa.array(start + offset), pa.array(sizes),
                         pa.array(np.cumsum(sizes) - sizes + tokens), pa.array(np.full(count, width, np.int32))],
                        names=["doc_id", "file", "file_no", "offset", "n_tokens", "tokens_before", "width"])
                    offset, tokens = offset + len(data), tokens + int(sizes.sum())

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index, with ``start``: the number of ids in all earlier documents."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file_no", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("files_before"))
    return (index.join(before, "file_no")
            .withColumn("start", F.col("files_before") + F.col("tokens_before")).drop("files_before", "tokens_before"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, as its rows with ``ids`` (``array<int>``)."""
    columns = ["doc_id", "file", "offset", "n_tokens", "width", "start"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            order = pa.compute.sort_indices(batch, sort_keys=[("file", "ascending"), ("offset", "ascending")])
            batch = batch.take(order)
            file, offset = np.asarray(batch["file"].to_pylist(), dtype=object), batch["offset"].to_numpy()
            width = batch["width"].to_numpy().astype(np.int64)
            length = batch["n_tokens"].to_numpy() * width
            first = 0
            while first < len(offset):
                last = first + 1
                while (last < len(offset) and file[last] == file[first]
                       and offset[last] == offset[last - 1] + length[last - 1] + HEADER + FOOTER
                       and offset[last] - offset[first] < 1 << 20):
                    last += 1
                with store.open_input_file(f"{path}/{file[first]}") as source:
                    source.seek(int(offset[first]))
                    raw = source.read(int(offset[last - 1] - offset[first] + length[last - 1]) + HEADER + FOOTER)
                rows = unframe(np.frombuffer(raw, np.uint8), offset[first:last] - offset[first], length[first:last])
                ids = np.concatenate([row.view(f"<u{w}").astype(np.int32) for row, w in zip(rows, width[first:last])])
                ends = np.concatenate([[0], np.cumsum(length[first:last] // width[first:last])]).astype(np.int32)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["start"], part["n_tokens"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    return index.select(columns).mapInArrow(read, "doc_id long, start long, n_tokens long, ids array<int>")
