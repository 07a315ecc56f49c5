"""Fill-in-the-middle texts against a plain version. All texts here are made up for the tests."""

import hashlib
import random
import re

from clickflow.llm.middles import document_middles, fill_in_middle, frame_texts, output_digests, output_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain_version(number, text):
    """(units, form, prefix length, middle length, output)"""
    text = text or ""
    units, digest = UNIT.findall(text), hashlib.sha256(f"42:{number}".encode()).hexdigest()
    a, b, kind, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or kind % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    draw = random.Random(7)
    texts = ["".join(draw.choices([" ", "a", "é", "\n", "日 ", "\t", "<P", ">"], k=draw.randrange(60))) for _ in range(300)]
    return [None, "", " ", "<M>", "word " * 30_000, "x" * 100_000, *texts]


def test_outputs_equal_the_plain_version(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    for units in (2, 4096):
        moved = fill_in_middle(frame_texts(docs, units_per_frame=units))
        found = {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in output_texts(moved).collect()}
        assert found == {i: _plain_version(i, t) for i, t, *_ in rows}


def test_another_seed_cuts_elsewhere(spark):
    framed = frame_texts(spark.createDataFrame([(i, "a b c d e f g h") for i in range(50)], "doc_id long, text string"))
    first, second = (sorted(map(str, output_texts(fill_in_middle(framed, seed=seed, plain_share=100)).collect())) for seed in (1, 2))
    assert first != second
    assert all("plain" not in row for row in first)


def test_empty_tables_and_null_ids(spark):
    assert output_digests(fill_in_middle(frame_texts(spark.createDataFrame([], "doc_id long, text string")))).collect() == []
    rows = output_digests(fill_in_middle(frame_texts(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")))).collect()
    assert len(rows) == 2
    assert {r.restored_sha256 for r in rows} == {hashlib.sha256(b"a b").hexdigest()}


def test_digests_of_documents(spark, tmp_path):
    rows = list(enumerate(_texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_middles(spark, str(tmp_path)).collect():
        *_, output = _plain_version(row.doc_id, rows[row.doc_id][1])
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((rows[row.doc_id][1] or "").encode()).hexdigest()
