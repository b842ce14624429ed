"""Token files: exact round trips, and the ids of whole texts."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pytest

from conftest import sf_dir
from coursestats.llm import token_files
from coursestats.llm.queries import word_vocabulary
from coursestats.sources.tables import read_table
from coursestats.workspace import checkpoint_root

TEXTS = [
    None, "", " ", "Hello, it's 42 words\nor so", "İstanbul ΣΑΣ ΟΔΟΣ", "é ́x", "a b c\td\r\n e",
    "<|endoftext|> is text here<|startoftext|>", "word " * 5000, "x" * 20_000, "don't'll 's 'S DON'T", "a\0b \0", "ÀÉ½²³ ŒUVRE ªº ﬁ İ Ŀ ŉ ǅ", "tab\tin\x0bside\x85 \xa0 \x1c", "日本語 テキスト 🙂🙂",
]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_ids", [1, 4095, 4096, 4097, 10_000])
def test_planes_give_back_the_ids(plane_bits, n_ids):
    ids = np.random.default_rng(n_ids).integers(0, 2**32, n_ids, dtype="uint32")
    planes = token_files.to_planes(ids, plane_bits)
    assert len(planes) == 32 // plane_bits
    assert (token_files.from_planes(planes, n_ids, plane_bits) == ids).all()


@pytest.mark.parametrize("chunk_ids", [1, 50, 262_144])
def test_files_hold_the_ids_of_whole_texts(spark, chunk_ids):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_vocabulary())
    tokenizer.encode_special_tokens = True
    rows = [(3 * i + 2**60, text, "x") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows[::-1], (None, "no id", "x")], "doc_id long, text string, ids string")
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(documents, folder, word_vocabulary(), chunk_ids=chunk_ids)
    start, want = 0, []
    for doc_id, text in [(None, "no id"), *((i, text) for i, text, _ in rows)]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert list(map(tuple, got)) == want


def test_empty_table(spark):
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    documents = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(documents, folder, word_vocabulary())
    assert token_files.read_token_files(spark, folder).count() == 0


def test_words_of_the_corpus_get_the_ids_of_the_whole_text(spark):
    from tokenizers import Tokenizer

    texts = [r.text or "" for r in read_table(spark, sf_dir("sf0.01"), "documents").select("text").collect()]
    tokenizer = Tokenizer.from_file(word_vocabulary())
    tokenizer.encode_special_tokens = True
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert token_files.word_encoder(word_vocabulary())(texts) == want


def test_words_stay_known_between_tasks():
    """Later tasks of a process neither read the vocabulary nor encode the same words again."""
    assert token_files.word_encoder(word_vocabulary()) is token_files.word_encoder(word_vocabulary())
