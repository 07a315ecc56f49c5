"""Ids by distinct words against the tiktoken library. All texts here are made up for the tests."""

import hashlib
import os

import tiktoken

from clickflow.llm.word_ids import WORD_PATTERN, decode_ids, document_word_ids, encode_texts, read_ranks

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " ", "\n\n  x", "<|endoftext|> a", "don't we'll 'S x12 ab３", "a  b  c\u0085", "日本語 😀😀", "\x00\x1c\x1fa", "é ́x", " " * 5000 + "a", "ab" * 20_000, "a b"]


def _library():
    return tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=read_ranks(RANK_FILE), special_tokens={})


def test_odd_texts_get_the_librarys_ids_and_come_back(spark):
    # Every text stands twice, and blocks of a few bytes hold one or two texts each.
    rows = [(None if i == 3 else i, t, "clash", [1]) for i, t in enumerate(ODD * 2)]
    docs = spark.createDataFrame(rows, "id long, text string, decoded string, token_ids array<int>").repartition(3)
    docs.write.mode("overwrite").parquet(f"{spark.conf.get('spark.checkpoint.dir')}/odd-texts")
    docs = spark.read.parquet(f"{spark.conf.get('spark.checkpoint.dir')}/odd-texts")
    ranks, library = read_ranks(RANK_FILE), _library()
    for block_bytes in (8, 1 << 20):
        encoded = encode_texts(docs, ranks, block_bytes=block_bytes)
        assert encoded.columns == ["id", "decoded", "token_ids"]
        found = sorted((tuple(r.token_ids), bytes(r.decoded)) for r in decode_ids(encoded, ranks).collect())
        assert found == sorted((tuple(library.encode_ordinary(t or "")), (t or "").encode()) for t in ODD * 2)


def test_empty_tables_and_null_lists(spark):
    ranks = read_ranks(RANK_FILE)
    assert encode_texts(spark.createDataFrame([], "id long, text string"), ranks).collect() == []
    lists = spark.createDataFrame([(None,), ([],), ([ranks[b"a"], ranks[b"b"]],)], "token_ids array<int>")
    assert sorted(bytes(r.decoded) for r in decode_ids(lists, ranks).collect()) == [b"", b"", b"ab"]


def test_digests_of_documents(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in document_word_ids(spark, str(tmp_path)).collect()}
    library = _library()
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        assert found[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
