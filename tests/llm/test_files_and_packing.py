"""Archives, token files and packed sequences, read back and compared with what went in."""

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from safra.llm import cutting_stock, encoding, packing, token_files, warc


@pytest.fixture(scope="module")
def ids(made_texts):
    tokenizer = Tokenizer.from_file(encoding.default_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in made_texts}


def _crc(numbers):
    return zlib.crc32(np.array(numbers, "<u4").tobytes())


def test_archive_gives_pages_back(spark, scratch):
    pages = [(1, "http://a/", "x"), (2, "http://b/\r\nEvil: 1", "x"), (5, None, "x"), (3, "u", None), (4, "u", ""), (6, "u", "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n")]
    df = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string").selectExpr("*", "1 AS sha256")
    folder = f"{scratch}/archive"
    warc.write_archive(df, folder)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_pages(spark, folder).collect()}
    last = {1: 5, 2: 5, 3: 4}
    for page, _, html in pages:
        content = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert got.pop(page) == (len(content), digest, "revisit" if page in last else "response", last.get(page))
    assert not got
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = {r.record.split(b"\r\n", 3)[2]: r for r in warc.read_records(spark, folder).collect()}
    assert bytes(records[b"WARC-Record-ID: <urn:page:6>"].payload) == pages[-1][2].encode()
    warc.export_files(spark, folder, f"{folder}-plain")
    files = [f"{folder}-plain/{f}" for f in os.listdir(f"{folder}-plain") if f.endswith(".txt")]
    assert sorted(b"".join(open(f, "rb").read() for f in files)) == sorted(b"".join(bytes(r.record) for r in records.values()))


def test_encoder_equals_the_tokenizer():
    texts = ["", " ", "a  b", "a \n b", "x  y ", "\n\na", "a\n\n b", "<|endoftext|> b", "é ñ", "a\t b", "a  　b", None, "\x1c a \x1cb", "😀 😀x", "don't we'll 's", "word### ##", "a b c", "ab² ½x", "ſtop K"]
    encoder = encoding.Encoder(encoding.default_tokenizer())
    for _ in range(2):
        got = [x.tolist() for x in encoder.encode(texts)]
        assert got == [x.ids for x in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_new_words_are_encoded_together(monkeypatch):
    encoder = encoding.Encoder(encoding.default_tokenizer())
    # Made-up words, some of which can't share a text with others.
    words = [f"{a}{b}{mark}" for a in ("ka", "Über", "7x", "ñ", "don't") for b in range(500) for mark in ("", ",", "é", "\nb", "\u3000b", "😀")]
    texts = [" ".join(words), " ".join(words[::-1])]
    alone = []
    one = encoder._encode_word
    monkeypatch.setattr(encoder, "_encode_word", lambda word, *space: alone.append(word) or one(word, *space))
    got = [x.tolist() for x in encoder.encode(texts)]
    assert got == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert len(alone) <= len(texts) + sum(not w.isprintable() for w in words)


def test_token_files_hold_all_documents_in_order(spark, scratch, made_documents, ids):
    folder = f"{scratch}/tokens"
    token_files.write_tokens(made_documents.repartition(5), folder, encoding.default_tokenizer(), 2)
    start = 0
    rows = token_files.read_tokens(spark, folder).orderBy("doc_id").collect()
    for (doc_id, own), row in zip(sorted(ids.items()), rows, strict=True):
        assert tuple(row) == (doc_id, start, len(own) + 1, _crc([*own, 2]))
        start += len(own) + 1


def test_packed_pieces_cover_every_document(made_documents, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.read_pieces(packing.pack(made_documents, encoding.default_tokenizer())).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, own in ids.items():
        whole, at = [*own, 0], 0
        for r in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(whole), _crc(whole[at : at + r.length]))
            at += r.length
        assert at == len(whole)
    assert not pieces
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    tokens = sum(len(x) + 1 for x in ids.values())
    assert len(sequences) <= 1.08 * tokens / 1024 + 1
    assert packing.pack(made_documents.limit(0), encoding.default_tokenizer()).count() == 0


def test_packed_sequences_hold_the_tokens(made_documents, ids):
    rows = packing.pack(made_documents.repartition(5), encoding.default_tokenizer()).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    found = defaultdict(dict)
    for row in rows:
        tokens, at = np.frombuffer(row["ids"], "<u2").tolist(), 0
        assert len(tokens) == row.n_tokens <= 1024
        for p in row.pieces:
            assert p.offset == at
            found[p.doc_id][p.start] = tokens[at : at + p.length]
            at += p.length
        assert at == len(tokens)
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in found.items()} == {i: [*own, 0] for i, own in ids.items()}


@pytest.mark.parametrize("counts", [{}, {64: 3}, {1: 1000}, {33: 10, 31: 9, 20: 50, 7: 400}])
def test_plan_covers_all_pieces(counts):
    plan, got = cutting_stock.plan_bins(counts, 64), defaultdict(int)
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for size, n in pattern.items():
            got[size] += n * times
    assert got == counts
    assert sum(t for _, t in plan) <= 1.05 * sum(s * n for s, n in counts.items()) / 64 + 1


def test_sequences_may_span_batches():
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id"]
    rows = [(i, 0, 1 + i % 2, 5, bytes([i] * 2 * (1 + i % 2)), (0, 0, 3, 3, 3, 3, 3, 7)[i]) for i in range(8)]
    table = pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])
    for size in (1, 2, 3, 8):
        out = [r for b in packing._join(table.slice(at, size) for at in range(0, 8, size)) for r in b.to_pylist()]
        assert [(r["sequence_id"], r["n_tokens"], r["ids"]) for r in out] == [
            (s, sum(r[2] for r in rows if r[5] == s), b"".join(r[4] for r in rows if r[5] == s)) for s in (0, 3, 7)
        ]
        assert [p["offset"] for r in out for p in r["pieces"]] == [0, 1, 0, 1, 3, 4, 6, 0]
    assert not list(packing._join([]))
