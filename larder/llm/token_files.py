"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Layout of one file, little-endian:

* ``LTID``, then four 64-bit integers: documents, ids, distinct ids, data bytes;
* the distinct ids (32-bit), most frequent first: an id's place is its rank;
* per document: doc_id (64-bit), whether it has a doc_id (8-bit), number of ids (64-bit);
* control bytes: two bits per id say how many bytes its rank takes (1 to 4);
* data bytes: the ranks' bytes without leading zeros.

The control bytes stand apart from the data, so a reader turns them into lengths
with one table lookup and gathers all ranks without a loop.  Every file carries
its own ranks, so files are written and read independently, in one pass.

Documents are dealt out by ranges of doc_id and sorted, so the files in order of
their first doc_id hold all documents in ascending order (null ids first, equal
ids in any order).  A null or empty text has only the end id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import (materialize, new_file, one_task_each, open_input, open_output,
                                shared_folder)
from larder.llm.tokens import encode_documents

MAGIC = b"LTID"
#: A file is closed once it holds so many ids; bounds a task's memory.
IDS_PER_FILE = 2_000_000

#: Lengths of the four ranks that one control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

FILES_SCHEMA = "path string, first_doc_id long, n_docs long, n_ids long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit ranks."""
    extra = ((ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24))
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    four = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    four[: len(ranks)] = extra
    return (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8), data


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` wrote."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    bytes_of = np.zeros((n, 4), np.uint8)
    bytes_of[np.arange(4) < lengths[:, None]] = data
    return bytes_of.view("<u4").reshape(-1)


def write_file(out, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
    everything = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.uint32)
    count = np.bincount(everything, minlength=1)
    order = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
    rank_of = np.zeros(len(count), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    control, data = pack_ranks(rank_of[everything])
    out.write(MAGIC)
    out.write(np.array([len(ids), len(everything), len(order), len(data)], "<i8").tobytes())
    out.write(order.astype("<u4").tobytes())
    out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
    out.write(np.array([d is not None for d in doc_ids], np.uint8).tobytes())
    out.write(np.array([len(x) for x in ids], "<i8").tobytes())
    out.write(control.tobytes())
    out.write(data.tobytes())


def read_file(source) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """doc_ids, number of ids of each document, all ids."""
    if source.read(4) != MAGIC:
        raise ValueError("not a token-id file")

    def take(kind: str, n: int) -> np.ndarray:
        raw = source.read(n * np.dtype(kind).itemsize)
        return np.frombuffer(raw, kind, n)

    docs, total, distinct, size = take("<i8", 4).tolist()
    id_of = take("<u4", distinct)
    doc_ids, known = take("<i8", docs), take("u1", docs)
    counts = take("<i8", docs)
    ranks = unpack_ranks(take("u1", -(-total // 4)), take("u1", size), total)
    return [int(d) if k else None for d, k in zip(doc_ids, known)], counts, id_of[ranks]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents(doc_id, text)`` into files; returns the list of files."""
    spark = documents.sparkSession
    folder = shared_folder(spark, "token-ids")

    def write(batches):
        doc_ids, ids, held = [], [], 0

        def close():
            path = new_file(folder, ".ids")
            with open_output(path) as out:
                write_file(out, doc_ids, ids)
            row = {"path": [path], "first_doc_id": [doc_ids[0]], "n_docs": [len(ids)], "n_ids": [held]}
            return pa.RecordBatch.from_pydict(row, schema=pa.schema(
                [("path", pa.string()), *((c, pa.int64()) for c in ("first_doc_id", "n_docs", "n_ids"))]))

        for part, encoded in encode_documents(batches, tokenizer, end_id):
            for doc_id, one in zip(part["doc_id"].to_pylist(), encoded):
                doc_ids.append(doc_id)
                ids.append(one)
                held += len(one)
                if held >= IDS_PER_FILE:
                    yield close()
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield close()

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(write, FILES_SCHEMA), "token-id-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the listed files.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    32-bit unsigned integers.
    """
    # One row per file, so the running total over all of them is a short list.
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "path").rowsBetween(
        Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with open_input(path) as source:
                    doc_ids, counts, ids = read_file(source)
                ends = np.cumsum(counts)
                for a in range(0, len(counts), 2000):
                    b = min(a + 2000, len(counts))
                    first = int(ends[a] - counts[a])
                    offsets = np.append(first, ends[a:b]) - first
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[a:b], pa.int64()),
                        pa.array(start + ends[a:b] - counts[a:b]),
                        pa.array(counts[a:b]),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), b - a,
                            [None, pa.py_buffer((offsets * 4).astype(np.int64)),
                             pa.py_buffer(np.ascontiguousarray(ids[first:int(ends[b - 1])]))],
                        ).cast(pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])

    return one_task_each(listed.select("path", "start")).mapInArrow(read, DOCUMENTS_SCHEMA)


