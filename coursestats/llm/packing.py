"""Tokenising documents and packing them into training sequences of a fixed length.

A document that fits becomes one piece.  A longer one is cut into full pieces with
the remainder first, and each full piece is a sequence of its own.  All other pieces
are packed best-fit decreasing: longest first, each into the open sequence with the
least room that still holds it.  Pieces are dealt to groups of about ``group_rows``
and each group is packed in one task, so the last, half-full sequences of a group
are the only difference from packing everything at once.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.workspace import stored

SEQUENCE_TOKENS = 2048
GROUP_ROWS = 40_000

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def text_encoder(rank_file: str):
    """A function from text to its token ids, for a byte-level BPE vocabulary given as a rank file.

    The fast encoder gives up on very long runs of white space.  Such a text is encoded by
    the ``tokenizers`` library from the same vocabulary's JSON file beside the rank file.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(rank_file.removesuffix(".tiktoken") + ".json")
            tokenizer.encode_special_tokens = True
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "uint32")

    return encode


def tokenize_documents(
    documents: DataFrame,
    rank_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if kept, the token ids.

    Each text is followed by ``end_id``; NULL counts as an empty text, so every
    document has a piece.  The checksum covers the ids as little-endian unsigned
    32-bit numbers and lets a stored sequence be verified without the text.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.iloc[at:at + 500]
                for doc_id, text in zip(part["doc_id"].tolist(), part["text"].tolist()):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    ends = range(len(ids) % sequence_tokens or sequence_tokens,
                                 len(ids) + 1, sequence_tokens)
                    start = 0
                    for piece, end in enumerate(ends):
                        own = ids[start:end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()),
                                     own.astype("int32"))[:len(columns)])
                        start = end
                out = pd.DataFrame(rows, columns=columns)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * keep_ids)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


class OpenSequences:
    """Open sequences by the room they have left, with a segment tree over all amounts of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        node = self.leaves + length
        while not self.used[node]:
            while node & 1:  # a right child: the next larger rooms lie beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.used[node] = 0
            while node > 1 and not (self.used[node] or self.used[node ^ 1]):
                node >>= 1
                self.used[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``lengths`` must be in falling order."""
    open_sequences, count, numbers, offsets = OpenSequences(capacity), 0, [], []
    for length in lengths:
        sequence, room = open_sequences.take_tightest(length) or (count, capacity)
        count += sequence == count
        numbers.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            open_sequences.add(sequence, room - length)
    return numbers, offsets


def pack_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``pieces`` (any columns, with ``length``) plus sequence_id and offset.

    The pieces are written once, so that the numbers given to them stay the same
    when a task is repeated.  Only those numbers and the lengths are shuffled for
    packing.  An empty table gives an empty result.
    """
    kept = stored(pieces.withColumn("_piece_no", F.monotonically_increasing_id()))
    partial = F.col("length") < sequence_tokens
    groups = max(1, round(kept.where(partial).count() / group_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_piece_no"], ascending=[False, True])
        numbers, offsets = best_fit_decreasing(group["length"].tolist(), sequence_tokens)
        return pd.DataFrame({
            "_piece_no": group["_piece_no"],
            "sequence_id": np.array(numbers, dtype="int64") * groups + group["_group"],
            "offset": np.array(offsets, dtype="int64"),
        })

    placed = (
        kept.where(partial)
        .select("_piece_no", "length",
                F.pmod(F.xxhash64("_piece_no"), F.lit(groups)).alias("_group"))
        .groupBy("_group").applyInPandas(pack, "_piece_no long, sequence_id long, offset long"))
    # A full piece takes a whole sequence, numbered below zero.
    return kept.join(placed, "_piece_no", "left").select(
        *pieces.columns,
        F.coalesce("sequence_id", -1 - F.col("_piece_no")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))
