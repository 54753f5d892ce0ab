"""Token ids in Arrow files of equal-length sequences.

The token ids of all documents, in ascending order of document id and each followed by an end id,
form one stream. It lies in shards: Arrow IPC files whose record batches hold fixed-size lists,
``ids`` and ``mask`` (false for padding at the end of a shard). As all rows have the same
length, a reader maps a file into memory and finds any sequence by its number, without copying.
A small table says where each document lies.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.shared import map_batches, new_folder, stored
from souk.llm.word_encoding import WordEncoder, slices

END_ID = 0
SEQUENCE, PER_BATCH = 2048, 64
#: A unit whose only blank stands in front of other text.
PLAIN_UNIT = re.compile(r" \S[^ ]*")


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """An encoder for a byte-level tokenizer file; a worker keeps it from task to task."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores with tasks; more threads would only wait for each other
    tokenizer, marking = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special]
    tokenizer.encode_special_tokens = True  # spares looking for them; the few units that hold one go to the other
    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that begin with a blank
    for token, i in tokenizer.get_vocab().items():
        opens[i] = token[0] == "Ġ"

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # units with their only blank in front are encoded many at a time, as one text
        marked = {u for m in marks if m in "\n".join(units) for u in units if m in u}  # mostly none
        plain = np.fromiter((m is not None for m in map(PLAIN_UNIT.fullmatch, units)), bool, len(units))
        if marked:
            plain &= [u not in marked for u in units]
        together = list(compress(units, plain))
        lots = ["".join(together[i:i + 500]) for i in range(0, len(together), 500)]
        ids = [e.ids for e in tokenizer.encode_batch_fast(lots, add_special_tokens=False)]
        ids = np.concatenate([np.array(x, np.uint32) for x in ids]) if ids else np.zeros(0, np.uint32)
        begin = np.flatnonzero(opens[ids])
        assert len(begin) == len(together)
        if plain.all():
            return ids, np.diff(np.append(begin, len(ids)))
        shared = iter(np.split(ids, begin[1:]))
        single = iter(marking.encode_batch_fast([u for u, p in zip(units, plain) if not p], add_special_tokens=False))
        each = [next(shared) if p else np.array(next(single).ids, np.uint32) for p in plain]
        return np.concatenate(each), np.array([len(x) for x in each])

    return WordEncoder(encode, " ", len(opens))


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class ShardWriter:
    """Cuts a stream of ids into sequences and writes full batches of them."""

    def __init__(self, path: str, id_type: pa.DataType, sequence: int):
        self.type, self.sequence = id_type, sequence
        self.schema = pa.schema([("ids", pa.list_(id_type, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        where, name = opened(path)
        self.sink = where.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.n_waiting, self.written = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.written += len(ids)
        if self.n_waiting >= self.sequence * PER_BATCH:
            self.flush(self.n_waiting // (self.sequence * PER_BATCH) * self.sequence * PER_BATCH)

    def flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        now, later = ids[:n], ids[n:]
        self.waiting, self.n_waiting = [later], len(later)
        padded = np.zeros(-(-len(now) // self.sequence) * self.sequence, self.type.to_pandas_dtype())
        padded[:len(now)] = now
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (padded, np.arange(len(padded)) < len(now))]
        for batch in pa.Table.from_arrays(lists, schema=self.schema).to_batches(max_chunksize=PER_BATCH):
            self.file.write_batch(batch)

    def close(self) -> None:
        self.flush(self.n_waiting)
        self.file.close()
        self.sink.close()


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Writes the shards and returns their index: ``doc_id, shard, path, at, n_tokens``.

    ``at`` counts ids from the shard's start, and shards follow each other by number. Each attempt
    of a task writes a file of its own, and the index names only those of attempts that
    succeeded. Null texts are empty; repeated rows are written as often as they occur.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    where, name = opened(folder)
    where.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, shard, writer = encoder(tokenizer), TaskContext.get().partitionId(), None
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            at, n_tokens = [], []
            for texts in slices(batch.column("text")):
                ids, starts = encode(texts)
                ids = np.insert(ids, starts[1:], END_ID)
                starts = starts + np.arange(len(starts))
                writer = writer or ShardWriter(path, pa.uint16() if encode.n_ids <= 2**16 else pa.uint32(), sequence)
                at.append(starts[:-1] + writer.written)
                n_tokens.append(np.diff(starts))
                writer.add(ids)
            if at:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([shard] * n, pa.int64()), pa.array([path] * n),
                     pa.array(np.concatenate(at), pa.int64()), pa.array(np.concatenate(n_tokens), pa.int64())],
                    ["doc_id", "shard", "path", "at", "n_tokens"])
        if writer:
            writer.close()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(map_batches(in_order, write, f"doc_id {id_type}, shard bigint, path string, at bigint, n_tokens bigint"), "token-index")


def read_ids(file: pa.ipc.RecordBatchFileReader, at: int, n: int, cache: dict) -> np.ndarray:
    """The ids ``at`` to ``at + n`` of a shard; ``cache`` keeps the batch read last."""
    sequence = file.schema.field("ids").type.list_size
    size, parts = sequence * PER_BATCH, []
    for k in range(at // size, (at + n - 1) // size + 1):
        if k not in cache:
            cache.clear()
            batch = file.get_batch(k)
            ids, mask = (batch.column(c).flatten() for c in ("ids", "mask"))
            cache[k] = ids.to_numpy()[:mask.true_count]  # padding stands at the end
        parts.append(cache[k][max(at - k * size, 0):at + n - k * size])
    return np.concatenate(parts)


def token_report(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, as read back from the shards."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, cache = None, None, {}
        for batch in batches:
            sums = []
            for p, at, n in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "n_tokens"))):
                if p != path:
                    where, name = opened(p)
                    path, file, cache = p, pa.ipc.open_file(where.open_input_file(name)), {}
                sums.append(zlib.crc32(read_ids(file, at, n, cache).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "shard", "at", "n_tokens")), pa.array(sums, pa.int64())],
                                             ["doc_id", "shard", "at", "n_tokens", "ids_crc32"])

    id_type = index.schema["doc_id"].dataType.simpleString()
    read_back = map_batches(index, read, f"doc_id {id_type}, shard bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    # one row per shard
    before = (index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    return read_back.join(before, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files_report(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Writes the documents' token files under the shared folder and reports what they hold."""
    return token_report(write_token_files(documents, tokenizer_file, new_folder(documents.sparkSession, "tokens")))
