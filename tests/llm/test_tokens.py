"""Token counts and packed sequences against the tokenizers library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starload.llm import packing, token_counts, tokens

from tests.llm.conftest import ROWS

VOCABULARY = tokens.default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_and_counts_equal_the_library(library):
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "'s", "1", "²", "<|endoftext|>", "\u3000", ".", "\x1c", "中", "🙂", "\r\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(5_000)]
    encoding = tokens.encoding_of(tokens.read_vocabulary(VOCABULARY))
    lengths = tokens.TokenLengths(encoding, {"the": 1})
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(tokens.encode_ids(encoding, text), "<u4").tolist() == found.ids
        assert lengths.count(text) == len(found.ids)


def test_a_full_cache_starts_afresh(monkeypatch, library):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 3)
    lengths = tokens.TokenLengths(tokens.encoding_of(tokens.read_vocabulary(VOCABULARY)), {"the": 1})
    for text in ("one two three four five", "the sixth the seventh", "one two"):
        assert lengths.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert lengths["the"] == 1 and len(lengths) < 10


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        tokens.read_vocabulary(VOCABULARY.replace("byte_bpe_50k", "word_bpe_49k"))


def test_document_counts(odd_documents, no_documents, library):
    got = token_counts.count_tokens(odd_documents, VOCABULARY, limit=20).collect()
    expected = sorted(
        (str(doc_id), len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text, *_ in ROWS
    )
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 20) for r in got)
    assert token_counts.count_tokens(no_documents, VOCABULARY).count() == 0


def test_binary_pieces():
    assert packing.binary_pieces(1_300) == [(0, 1_024), (1_024, 256), (1_280, 16), (1_296, 4)]
    assert packing.binary_pieces(17, longest=8) == [(0, 8), (8, 8), (16, 1)]


def test_pieces_give_back_every_document(odd_documents, no_documents, library, scratch_dir):
    pieces = packing.pack_documents(odd_documents, VOCABULARY).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 2_048 and p.offset == 0 for p in pieces)
    documents = defaultdict(lambda: b"")
    for p in sorted(pieces, key=lambda p: (p.sequence_id >> 33, p.sequence_id)):
        assert len(p.ids) == 4 * p.length
        documents[str(p.doc_id), p.doc_tokens] += bytes(p.ids)
    expected = defaultdict(lambda: b"")
    for doc_id, text, *_ in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected[str(doc_id), len(ids)] += np.array(ids, "<u4").tobytes()
    assert documents == expected
    assert packing.pack_documents(no_documents, VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(odd_documents, VOCABULARY, longest=1_000)


def test_buckets_hold_one_length(spark, odd_documents, scratch_dir):
    pieces = packing.pack_documents(odd_documents, VOCABULARY)
    packing.write_buckets(pieces, f"{scratch_dir}/packed")
    bucket = spark.read.parquet(f"{scratch_dir}/packed/length=2048")
    assert {len(r.ids) for r in bucket.select("ids").collect()} == {4 * 2_048}
    assert spark.read.parquet(f"{scratch_dir}/packed").count() == pieces.count()


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_very_long_gaps(library, gap):
    text = "before" + gap * 2_000_000 + "after"
    encoding = tokens.encoding_of(tokens.read_vocabulary(VOCABULARY))
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokens.encode_ids(encoding, text), "<u4").tolist() == ids
    assert tokens.TokenLengths(encoding, {}).count(text) == len(ids)
