"""Token ids of a corpus in compact files, by shuffling their bytes or bits into planes.

A corpus is a sequence of token ids, document after document in ascending id order.  It
is cut into chunks of whole documents.  Each chunk is cut into blocks of a fixed number
of ids; a block is transposed, so that the first byte (or bit) of all its ids comes
first, then the second, and so on.  A plane holds one byte or bit of every id; high planes are
nearly constant and low ones repeat, so each is compressed on its own with zstandard.

A token folder is a Parquet table with one row per chunk.  The row's index columns say
which documents the chunk holds, their lengths, and the chunk's place among the ids of
its file, so a reader can pick documents without decompressing anything else, and
Spark commits a file only when its task has finished.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursestats.operators.joins import bounded_broadcast

CHUNK_IDS = 262_144
BLOCK_IDS = 4096
# Words whose ids are remembered between texts, and the longest such word.
CACHED_WORDS = 300_000
CACHED_WORD_LENGTH = 64
# How the vocabulary cuts words before merging, and the first character after the Latin ones.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
LATIN_END = "\u0250"
END_MARK = "\0"

CHUNK_SCHEMA = ("file int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "plane_bits int, planes array<binary>")


def to_planes(ids: np.ndarray, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """``ids`` as 32 / ``plane_bits`` compressed planes, one per byte (8) or bit (1)."""
    padded = np.zeros(-(-len(ids) // block_ids) * block_ids, "<u4")
    padded[:len(ids)] = ids
    blocks = padded.view("u1").reshape(-1, block_ids, 4)
    if plane_bits == 1:
        blocks = np.unpackbits(blocks, axis=2, bitorder="little")
    planes = blocks.transpose(2, 0, 1)
    if plane_bits == 1:
        planes = np.packbits(planes, axis=2, bitorder="little")
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(
    planes: list[bytes], n_ids: int, plane_bits: int = 8, block_ids: int = BLOCK_IDS
) -> np.ndarray:
    """The ids that ``to_planes`` turned into ``planes``."""
    decompress = zstandard.ZstdDecompressor().decompress
    stacked = np.stack([np.frombuffer(decompress(plane), "u1") for plane in planes])
    if plane_bits == 1:
        stacked = np.packbits(np.unpackbits(stacked, axis=1, bitorder="little").T, axis=1, bitorder="little")
    else:
        stacked = stacked.T
    return np.ascontiguousarray(stacked).view("<u4").reshape(-1)[:n_ids]


def _latin_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A faster encoder for lower-case Latin words of a vocabulary whose tokens mark word ends.

    The vocabulary's merges are numbered in their order, so a rank-based encoder makes the
    same tokens once the end mark is a character of its own; no word may hold that one.
    """
    import regex
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {
        bytes(map(byte_of.get, token.removesuffix("</w>"))) + END_MARK.encode() * token.endswith("</w>"): number
        for token, number in vocabulary.items()}
    encoding = tiktoken.Encoding(
        "words", pat_str=rf"[^ {END_MARK}]+{END_MARK}| ", mergeable_ranks=ranks, special_tokens={})
    parts = regex.compile(WORD_PARTS)

    def encode(words: list[str]) -> list[bytes]:
        ids = encoding.encode_to_numpy(parts.sub(rf"\g<0>{END_MARK}", " ".join(words))).astype("<u4")
        spaces = np.flatnonzero(ids == ranks[b" "]) * 4
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *(spaces + 4).tolist()], [*spaces.tolist(), len(data)])]

    return encode


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to token ids, for a vocabulary of lower-case words.

    Its tokens never span white space, so the ids of a text are those of its words in a
    row, here as little-endian unsigned 32-bit numbers.  Each different word is encoded
    once and remembered, also for later tasks of the same Python process.  Latin words
    take a faster way to the same ids.  Names of control tokens inside a text are
    ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    encode_latin = _latin_encoder(tokenizer_file)
    known: dict[str, bytes] = {"": b""}

    def encode(texts: list[str | None]) -> list[bytes]:
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
            known[""] = b""
        new = [word for word in set(chain.from_iterable(words)) if word not in known]
        lower = {word: word.lower() for word in new}
        latin = [word for word, plain in lower.items()
                 if max(plain) < LATIN_END and END_MARK not in word and word.split() == [word]]
        known.update(zip(latin, encode_latin([lower[word] for word in latin])))
        rest = [word for word in new if word not in known]
        for word, encoded in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = np.array(encoded.ids, "<u4").tobytes()
        encoded = [b"".join(map(known.__getitem__, each)) for each in words]
        for word in new:
            if len(word) > CACHED_WORD_LENGTH:
                del known[word]
        return encoded

    return encode


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 1,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
) -> None:
    """Write the token ids of all ``documents`` (doc_id, text) to the new ``folder``.

    Documents go in ascending doc_id order, those without an id first; repeated rows are
    each written.  ``end_id`` follows every text, and a NULL text counts as empty, so
    each document has at least one id.  An empty table gives a folder without chunks.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer_file)
        file, first_id = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []  # left empty for a chunk of documents without an id
        texts: list[bytes] = []
        size, end = 0, np.array(end_id, "<u4").tobytes()

        def chunk() -> pd.DataFrame:
            lengths = [len(ids) // 4 for ids in texts]
            planes = to_planes(np.frombuffer(b"".join(texts), "<u4"), plane_bits)
            return pd.DataFrame({
                "file": [file], "first_id": [first_id], "n_ids": [size], "doc_ids": [doc_ids],
                "lengths": [lengths], "plane_bits": [plane_bits], "planes": [planes]})

        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                for doc_id, has_id, ids in zip(part["doc_id"], part["has_id"], encode(part["text"].tolist())):
                    if size >= chunk_ids or (texts and has_id and not doc_ids):
                        yield chunk()
                        first_id, doc_ids, texts, size = first_id + size, [], [], 0
                    if has_id:
                        doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
        if texts:
            yield chunk()

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("has_id"), "text")
     .mapInPandas(chunks, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """One row per document of a token folder: doc_id, start, n_tokens, ids_crc32 and, if kept, ids.

    ``start`` counts the ids of all documents before it.  The checksum is the unsigned
    CRC-32 of the document's ids as little-endian unsigned 32-bit numbers.
    """
    chunks = spark.read.parquet(folder)
    # One row per file; the running sum needs them in order.
    files = chunks.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))
    before = files.select("file", (
        F.sum("file_ids").over(Window.orderBy("file")) - F.col("file_ids")).alias("ids_before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                ids = from_planes(list(chunk.planes), chunk.n_ids, chunk.plane_bits)
                ends = np.cumsum(chunk.lengths)
                parts = np.split(ids, ends[:-1])
                out = pd.DataFrame({
                    "doc_id": pd.array(chunk.doc_ids if len(chunk.doc_ids) else [None] * len(ends), "Int64"),
                    "start": chunk.ids_before + chunk.first_id + ends - chunk.lengths,
                    "n_tokens": chunk.lengths,
                    "ids_crc32": [zlib.crc32(part.tobytes()) for part in parts]})
                if keep_ids:
                    out["ids"] = [part.astype("int64") for part in parts]
                yield out

    return chunks.join(bounded_broadcast(before), "file").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
