import hashlib

import numpy as np
import pytest

from foliodex.llm import byte_bpe
from foliodex.llm.common import tokenizer_file
from tests.llm.odd_texts import TEXTS, no_documents, odd_documents


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


@pytest.mark.parametrize(("chunk", "overlap"), [(4_096, 256), (37, 11), (10, 3)])
def test_chunks_give_the_ids_of_whole_texts(spark, codec, chunk, overlap):
    rows = byte_bpe.encode_documents(odd_documents(spark), tokenizer_file("byte_bpe_50k.tiktoken"), chunk, overlap).collect()
    assert len(rows) == len(TEXTS) + 5
    for r in rows:
        if r.doc_id is not None:
            text = TEXTS[r.doc_id] or ""
            ids = codec.encoding.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()
            digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), text.encode())]
            assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


@pytest.mark.parametrize("text", [" \n" * 30 + "x", "it's  we'll\n\n you're 123 " * 9, "a" * 99, "", " a", "\t\t \u3000b  c" * 20])
def test_stitched_pieces_give_the_ids_of_the_text(codec, text):
    small = byte_bpe.Codec({t: i for i, t in codec.tokens.items()}, 7, 4)
    assert small.encode(text) == codec.encoding.encode_ordinary(text)


def test_no_documents(spark):
    assert byte_bpe.encode_documents(no_documents(spark), tokenizer_file("byte_bpe_50k.tiktoken")).collect() == []


def test_long_white_space(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000 + "end", "a" + "\t " * 300_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = byte_bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    piece = byte_bpe.Codec(byte_bpe.read_ranks(ranks)).encoding._encode_single_piece
    expected = {i: [t for p in byte_bpe.regex.findall(byte_bpe.PATTERN, text) for t in piece(p)] for i, text in enumerate(texts)}
    for row in byte_bpe.encode_documents(docs, ranks).collect():
        ids = b"".join(i.to_bytes(4, "little") for i in expected[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
