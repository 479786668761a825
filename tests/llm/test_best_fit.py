import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import best_fit, token_ids

from .helpers import ODD, documents


def one_by_one(lengths, capacity):
    """Best fit, longest first, piece by piece: the number of sequences."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_needs_as_many_sequences_as_piece_by_piece(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 64, 2048])
    counts = {n: draw.randint(1, 40) for n in draw.sample(range(1, capacity + 1), min(capacity, 50))}
    filled, numbers = {}, Counter()
    for length, first, n, each, sequence, offset in best_fit.best_fit(counts, capacity):
        assert first == numbers[length]
        numbers[length] += n
        for i in range(n):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert numbers == counts
    for places in filled.values():
        assert [at for at, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert len(filled) == one_by_one(Counter(counts).elements(), capacity)


def test_plan_does_not_grow_with_the_documents():
    few, many = ({n: (n * 7919 % 1000 + 1) * times for n in range(1, 2049)} for times in (1, 1_000_000))
    assert len(best_fit.best_fit(many, 2048)) < 2 * len(best_fit.best_fit(few, 2048)) < 20_000


def test_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(4)
    sizes = [draw.randint(1, 100) for _ in range(1500)] + [7] * 900 + [0, None, 101, 100]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)] + [(1, 5, "x")] * 2, "doc_id bigint, length bigint, offset string")
    rows = best_fit.pack(pieces, capacity=100).collect()
    assert len(rows) == len(sizes) + 2
    assert sorted(r.doc_id for r in rows if r.sequence_id is None) == [2400, 2401, 2402]
    filled = {}
    for r in rows:
        if r.sequence_id is not None:
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) == one_by_one([r.length for r in rows if r.sequence_id is not None], 100)
    assert best_fit.pack(pieces.limit(0)).collect() == []


def test_ids_equal_encoding_whole_texts():
    draw = random.Random(5)
    parts = ["word", "Word.", " ", "  ", "\n", "\t", "It's", "don't,", "é", "é", "12,5", "-", "Ünï", "ΣΑΣ ", "　", "\x1c", "...", "'s", "<|endoftext|>", "a" * 150 + "."]
    texts = [t for _, t, *_ in ODD] + ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(2000)]
    texts.append("several parts. " * 150_000)
    encoder = token_ids.Encoder(token_ids.word_vocabulary())
    found = encoder.encode(texts)
    plain = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(np.frombuffer(a, "<u4").tolist() == b.ids for a, b in zip(found, plain, strict=True))
    assert max(map(len, encoder.known)) <= token_ids.LONGEST


def test_pieces_rebuild_the_ids(spark):
    docs = documents(spark, ODD)
    rows = docs.select("doc_id", "text", F.posexplode(token_ids.token_pieces(longest=1000)).alias("piece", "ids")).collect()
    encoder = token_ids.Encoder(token_ids.word_vocabulary())
    whole = Counter(encoder.encode([t])[0] + bytes(4) for _, t, *_ in ODD)
    built = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert 4 <= len(r.ids) <= 4000
        built.setdefault((r.doc_id, r.text), {}).setdefault(r.piece, bytes(r.ids))
    assert {zlib.crc32(b"".join(p.values())) for p in built.values()} == {zlib.crc32(ids) for ids in whole}
    assert max(r.piece for r in rows) == 60
