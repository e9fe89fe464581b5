"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows.  What is left
of each is placed by best-fit decreasing: from the longest piece to the
shortest, each goes to the open sequence with the least room that still holds
it.  A segment tree over the remaining capacities finds that sequence.  Every
task packs the pieces of one stored slice of the table, so pieces are packed
many thousands at a time and no step sees them all.

Edge cases: a NULL or empty text is its end token alone.  Exact repeats of a
row are packed each on their own.  An empty table gives no sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage

END_OF_TEXT = "<|endoftext|>"
# The byte-level vocabulary's pattern for words, numbers, symbols and spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task packs pieces of about so many tokens at a time.
PACK_TOKENS = 16_000_000
# Pieces that a task that cuts documents holds at a time.
CUT_ROWS = 2000
_encodings = {}


def _encoding(folder: str):
    """The 50k byte-level BPE vocabulary; loaded once per Python worker."""
    if folder not in _encodings:
        import tiktoken
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[folder] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                               special_tokens={END_OF_TEXT: len(ranks)})
    return _encodings[folder]


def cut_documents(docs: DataFrame, tokenizer_dir: str, length: int, end_id: int = 0, keep_ids: bool = False,
                  id_col: str = "doc_id") -> DataFrame:
    """Pieces of at most ``length`` tokens: id, start, length, ids_crc32, doc_tokens.

    A document's tokens end with ``end_id``.  ``ids_crc32`` is the checksum of a
    piece's ids as little-endian 32-bit integers; ``keep_ids`` adds the ids.
    """
    def cut(frames):
        encode = _encoding(tokenizer_dir).encode_to_numpy
        columns = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
        for frame in frames:
            rows = []
            for doc, text in zip(frame["id"], frame["text"]):
                ids = np.append(encode(text or "", allowed_special="all").astype("<u4"), np.uint32(end_id))
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), *[piece.view("<i4")] * keep_ids))
                if len(rows) >= CUT_ROWS:
                    yield pd.DataFrame(rows, columns=columns).astype({"id": frame["id"].dtype})
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"id": frame["id"].dtype})

    source = docs.select(F.col(id_col).alias("id"), "text")
    schema = f"id {source.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return source.mapInPandas(cut, schema + ", ids array<int>" * keep_ids).withColumnRenamed("id", id_col)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; every length lies in 1..capacity."""
    leaves = 1 << capacity.bit_length()
    tree = np.zeros(2 * leaves, dtype=np.int64).tolist()  # open sequences with a remaining capacity in a node's range
    open_ = [[] for _ in range(leaves)]
    room, sequence, offset = [], np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)

    def change(left: int, by: int) -> None:
        node = leaves + left
        while node:
            tree[node] += by
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        node = leaves + need
        if not tree[node]:
            # Up to the first subtree to the right that has an open sequence, then down to its leftmost.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while node and node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            left = node - leaves
            chosen = open_[left].pop()
            change(left, -1)
        else:
            left, chosen = capacity, len(room)
            room.append(0)
        sequence[piece], offset[piece] = chosen, capacity - left
        if left > need:
            open_[left - need].append(chosen)
            change(left - need, 1)
    return sequence, offset


def pack(docs: DataFrame, tokenizer_dir: str, length: int = 1024, end_id: int = 0, keep_ids: bool = False,
         id_col: str = "doc_id") -> DataFrame:
    """The pieces of all documents with their sequence_id and offset in it."""
    pieces = stage(cut_documents(docs, tokenizer_dir, length, end_id, keep_ids, id_col), "pieces")

    # Only lengths go to Python; tokens wait in Spark, which can spill them.
    @F.pandas_udf("sequence long, offset long")
    def place(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, tokens, used = [], 0, 0

        def packed() -> pd.DataFrame:
            sizes = np.concatenate(held)
            full = sizes == length
            sequence, offset = np.cumsum(full) - 1, np.zeros(len(sizes), dtype=np.int64)
            tail, offset[~full] = best_fit_decreasing(sizes[~full], length)
            sequence[~full] = tail + full.sum()
            return pd.DataFrame({"sequence": sequence + used, "offset": offset})

        for part in lengths:
            held.append(part.to_numpy())
            tokens += int(part.sum())
            if tokens >= PACK_TOKENS:
                out = packed()
                used += int(out["sequence"].max()) + 1
                yield out
                held, tokens = [], 0
        if held:
            yield packed()

    # Partition and sequence number make an id that no other task uses.
    number = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("placed.sequence")
    return (pieces.withColumn("placed", place("length"))
            .select(*pieces.columns, F.col("placed.offset").alias("offset"), number.alias("sequence_id")))
