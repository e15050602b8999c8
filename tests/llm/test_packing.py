import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridsurge.llm.packing import PackParams, pack_pieces, plan_sequences, token_pieces
from gridsurge.llm.queries import default_tokenizer, packed_sequences
from gridsurge.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_tokenizer(tokenizer):
    rng = random.Random(1)
    parts = ["'s", "'ll", "'", "''re", " ", "  ", "\n", "\t ", " ", "　", "word", "Été", "日本", "12", "½", "!?", "…",
             "I'm", "don't", "\x1c", "\x85", "é", "🔥", "_", "'d", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    texts += ["", None, "a" * 5000, "x <|endoftext|> y"]
    encoder = TextEncoder(default_tokenizer())
    for part in (texts[:-1], texts, texts[-1:]):
        got = []
        for _, ids, bounds in encoder.encode(pa.array(part, pa.string())):
            got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        want = tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert got == [w.ids for w in want]


def check_places(rows, capacity):
    """Sequences are gapless from 0 and within capacity; returns how many there are."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_stored_documents(spark, data_root, tokenizer):
    folder = f"{data_root}/odd"
    rows = packed_sequences(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
    assert len(rows) == sum(map(len, pieces.values())) and pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in range(len(pieces[doc])):
            r = pieces[doc][piece]
            assert r["start"] == at and (piece == 0 or r["length"] == 2048)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    least = -(-sum(r["length"] for r in rows) // 2048)
    assert check_places(rows, 2048) <= 1.01 * least + 1


@pytest.mark.parametrize("low, high", [(1, 2048), (300, 900), (1, 60), (1100, 2048), (690, 1000)])
def test_plans_are_near_the_bound(low, high):
    rng = np.random.default_rng(low)
    lengths = rng.integers(low, high + 1, 20_000)
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_sequences(counts)
    placed = np.zeros(2049, np.int64)
    filled: dict[int, int] = defaultdict(int)
    for p in plan:
        assert p.rank == placed[p.length]
        placed[p.length] += p.sequences * p.each
        for s in range(p.first, p.first + p.sequences):
            assert filled[s] == p.offset
            filled[s] += p.each * p.length
    assert (placed == counts).all() and max(filled.values()) <= 2048
    pairs = np.sort(lengths[lengths > 1024])  # no two of these share a sequence
    least = max(-(-lengths.sum() // 2048), len(pairs), -(-len(lengths) // 2) if low > 682 else 0)
    assert len(filled) <= 1.03 * least + 1


def test_few_pieces_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y"), (1, "a b", "z")], "doc_id long, text string, piece string")
    pieces = token_pieces(docs, default_tokenizer(), with_ids=True)
    rows = pack_pieces(pieces, PackParams()).collect()
    assert sorted(len(r["ids"]) for r in rows) == [1, 3, 3] and check_places(rows, 2048) == 1
    assert pack_pieces(pieces.limit(0)).count() == 0
    assert os.path.isfile(default_tokenizer())
