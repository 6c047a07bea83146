"""Packing: an exact round trip of token ids, capacities and fill."""

import random
import zlib
from collections import defaultdict

import numpy as np

from blotter.llm.packing import WordTokenizer, default_tokenizer, pack_documents


def made_up_texts():
    """Invented texts mixing scripts, marks, contractions and odd white space."""
    rng = random.Random(3)
    words = ["the", "The,", "it's", "don'T", "ÉTÉ.", "naïve", "éte", "Σας", "İx", "日本語", "a1b2", "--", "x y", "u v", "a\x1fb", "😀!", "<|endoftext|>", "straße;", "q" * 70, "'s", "Ÿes", "ª", "µm"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\x0b"]) for _ in range(rng.randint(1, n))) for n in (3, 30, 300, 900) * 40]
    return [None, "", " ", *texts, "long text " * 9000]


def test_round_trip_and_capacities(spark):
    from tokenizers import Tokenizer

    texts = made_up_texts()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    rows = pack_documents(docs, default_tokenizer()).collect()
    bins = defaultdict(list)
    for r in rows:
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert r.start == r.piece * 4096 and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        bins[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    for placed in bins.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(bins) <= -(-sum(map(len, want.values())) // 4096) + 1


def test_other_capacities_hold(spark):
    docs = spark.createDataFrame([(i, "a b c " * (i % 9)) for i in range(200)], "doc_id long, text string")
    rows = pack_documents(docs, default_tokenizer(), sequence_tokens=64, max_documents=3, max_attention=1500).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append(r.length)
    assert all(len(b) <= 3 and sum(b) <= 64 and sum(n * n for n in b) <= 1500 for b in bins.values() if len(b) > 1)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), default_tokenizer()).count() == 0
    rows = pack_documents(spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], schema), default_tokenizer()).collect()
    assert sorted(r.offset for r in rows) == [0, 2, 4]


def test_memory_of_words_may_be_emptied(monkeypatch):
    tokenizer = WordTokenizer(default_tokenizer())
    monkeypatch.setitem(WordTokenizer._learn.__globals__, "CACHED_WORDS", 2)
    texts = ["a b c d", "b c e", "a f."] * 2
    assert [tokenizer.encode(t) for t in texts] == [b"".join(tokenizer._encode([t])) for t in texts]
