"""SentencePiece encoding and decoding of texts of any length.

Long texts are cut into parts that are encoded on their own. A part starts where a blank follows
other text: no piece of the vocabulary goes on past such a place, so the parts' ids in a row are
the ids of the whole text. The encoder checks this property of the model when it loads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from souk.llm.shared import map_batches
from souk.llm.word_encoding import WordEncoder, slices

BLANK = "▁"


@lru_cache(maxsize=1)
def encoder(model: bytes) -> tuple[WordEncoder, np.ndarray, np.ndarray]:
    """An encoder, and the bytes of all pieces in a row with the start of each and the end."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(BLANK in name.lstrip(BLANK) for name in names):
        raise ValueError("this model has pieces that go on past a blank")
    plain = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else name.replace(BLANK, " ").encode()
             for i, name in enumerate(names)]

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x or [pieces.piece_to_id(BLANK)] for x in pieces.encode(units, num_threads=1)]
        counts = np.array([len(x) for x in ids])
        return np.fromiter((i for x in ids for i in x), np.uint32, counts.sum()), counts

    # the model itself puts a blank before a unit
    return WordEncoder(encode, "", len(names)), np.frombuffer(b"".join(plain), np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in plain])))


def decode(ids: np.ndarray, piece_bytes: np.ndarray, piece_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for in a row, and the place of each id's bytes, and the end."""
    sizes = piece_starts[ids + 1] - piece_starts[ids]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return piece_bytes[np.repeat(piece_starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_pieces, restored``: the piece ids of every text, and whether they decode to it.

    Null texts are empty and have no ids. The only texts that decode to something else are those
    that hold the model's own sign for a blank.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, piece_bytes, piece_starts = encoder(model)
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text")):
                ids, starts = encode(texts)
                data, places = decode(ids.astype(np.int64), piece_bytes, piece_starts)
                data, places = data.tobytes(), places[starts]
                # the first blank is the model's own
                restored = [data[a + 1:b] == (t or "").encode() for a, b, t in zip(places, places[1:], texts.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))),
                     pa.array(np.diff(starts), pa.int64()), pa.array(restored, pa.bool_())], ["doc_id", "ids", "n_pieces", "restored"])
                first += len(texts)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {id_type}, ids array<int>, n_pieces bigint, restored boolean")
