"""Cut documents into token pieces and pack the pieces into fixed-length training sequences.

Packing follows the sum-of-squares rule. With N(g) the number of open sequences that have g tokens
left, a piece goes where the sum of all N(g) squared becomes smallest, which keeps gaps of every size
at hand. Pieces are taken longest first, and a new sequence is opened only when no open one has room.
Each hashed group of pieces is packed in its own task, so no task or machine sees the whole corpus;
with tens of thousands of pieces a group wastes a fraction of a percent.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from .words import slices

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # one token wherever it stands in a text; its id follows those of the merged tokens
PIECES = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=2)
def load_encoder(ranks_file: str):
    """A byte-level BPE encoder from a file of base64 tokens and ranks, loaded once per process."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary_file: str):
    """The same vocabulary for texts that the faster encoder can't split: runs of about a million spaces."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_file)


def token_ids(text: str, ranks_file: str) -> list[int]:
    """Token ids of a text of any length and kind."""
    try:
        return load_encoder(ranks_file).encode(text, allowed_special={END_OF_TEXT})
    except ValueError:  # the pattern ran out of stack
        return load_tokenizer(os.path.splitext(ranks_file)[0] + ".json").encode(text, add_special_tokens=False).ids


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, size: int = 1024, end_id: int = 2, ranks_file: str | None = None) -> DataFrame:
    """Token ids of every document (doc_id, text), ended by ``end_id``, in pieces of at most ``size``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit). Only documents above
    ``size`` tokens are cut; their first piece takes the remainder, so the others are full. A null or
    empty text is the end id alone. Repeated rows give repeated pieces. ``ranks_file`` holds the vocabulary's
    tokens and ranks; the file of the same name ending in .json must lie beside it.
    """
    path = ranks_file or default_ranks_file()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*token_ids(text or "", path), end_id], dtype="<u4")
                starts = [0, *range(len(ids) % size or size, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    for column, value in zip(out, (doc_id, piece, a, b - a, ids[a:b].tobytes()), strict=True):
                        column.append(value)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed in the order given."""
    open_with = np.zeros(size + 1, dtype=np.int64)  # open sequences by tokens left
    waiting: list[list[int]] = [[] for _ in range(size + 1)]  # their numbers
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, n in enumerate(lengths):
        room = open_with[n:]
        # change of the sum of squares when a sequence with gap g becomes one with gap g - n
        change = 2 * (open_with[:size + 1 - n] - room) + 2
        change[0] = 1 - 2 * room[0]  # a full sequence is closed and no longer counts
        change[room == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if room[left]:
            at = waiting[n + left].pop()
            open_with[n + left] -= 1
        else:
            at, left, opened = opened, size - n, opened + 1
        sequence[i], offset[i] = at, size - left - n
        if left:
            open_with[left] += 1
            waiting[left].append(at)
    return sequence, offset


def pack(pieces: DataFrame, key: Sequence[str], size: int = 1024, group_rows: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``size``.

    ``key`` names columns that tell the rows apart; equal rows may take each other's place. About
    ``group_rows`` rows are packed together. The rows are checkpointed first, as their number decides
    how many groups there are. An empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = -(-pieces.count() // group_rows) or 1
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    return keyed.groupBy("_group").applyInArrow(_pack_group(list(key), size), schema)


def _pack_group(key: list[str], size: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(group: tuple, rows: pa.Table) -> pa.Table:
        by = [("length", "descending"), *[(k, "ascending") for k in key]]
        order = pc.sort_indices(rows, sort_keys=by).to_numpy()  # the rows, token ids included, stay where they are
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        sequence[order], offset[order] = sum_of_squares(rows.column("length").to_numpy()[order], size)
        first = group[0].as_py() << 32  # numbers of different groups never meet
        return rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
    return run
