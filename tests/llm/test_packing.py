import zlib

import numpy as np
from tokenizers import Tokenizer

from meterline.llm.jobs import tokenizer_file
from meterline.llm.packing import WordEncoder, best_fit, empty_bins, pack_documents, packed_sequences
from tests.llm.conftest import prose

FILE = tokenizer_file("word_bpe_49k.json")


def expected_ids(text):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_hold_every_token_once(odd_documents, odd_rows):
    pieces = sorted(pack_documents(odd_documents, FILE).collect(), key=lambda r: (r.doc_id or 0, r.piece))
    for doc_id, text, *_ in odd_rows:
        ids = np.array(expected_ids(text), "<u4")
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sum(p.length for p in own) == len(ids) * (2 if doc_id == 1 else 1)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
            assert p.start % 2048 == 0 and (p.length == 2048 or p.start + p.length == len(ids))
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= -(-sum(p.length for p in pieces) // 2048) + 1


def test_sequences_hold_the_texts(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i)) for i in range(30)], "doc_id long, text string")
    placements = pack_documents(docs, FILE, length=200)
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placements, FILE, length=200).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for p in placements.collect():
        assert sequences[p.sequence_id][p.offset : p.offset + p.length] == expected_ids(texts[p.doc_id])[p.start : p.start + p.length]


def test_empty_table(odd_documents):
    assert pack_documents(odd_documents.limit(0), FILE).count() == 0


def test_local_search_empties_bins():
    # Longest-first placement needs three bins for these sizes; swaps bring them into two.
    sizes = np.array([44, 43, 33, 33, 24, 23])
    start = best_fit(sizes, 100)
    bins = empty_bins(sizes, start, 100)
    assert len(set(start.tolist())) == 3 and len(set(bins.tolist())) == 2
    assert np.bincount(bins, sizes).max() <= 100


def test_local_search_never_overfills():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes = rng.integers(1, 101, 60)
        start = best_fit(sizes, 100)
        bins = empty_bins(sizes, start, 100)
        assert np.bincount(bins, sizes).max() <= 100
        assert len(set(bins.tolist())) <= len(set(start.tolist()))


def fewest_bins(sizes, length):
    """By trying every place for every piece."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - sizes[i]])
        place(i + 1, [*rooms, length - sizes[i]])

    place(0, [])
    return best


def test_few_sequences_against_every_packing():
    rng, more = np.random.default_rng(7), 0
    for _ in range(60):
        sizes = np.sort(rng.integers(5, 60, 9))[::-1]
        more += len(set(empty_bins(sizes, best_fit(sizes, 100), 100).tolist())) - fewest_bins(sizes.tolist(), 100)
    assert 0 <= more <= 2


def test_shuffle_partitions_do_not_cost_sequences(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('stone river ', int(5 + id * 37 % 400)) AS text").repartition(40)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        total, used = pack_documents(docs, FILE).selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert used <= -(-total // 2048) + 1


def test_word_ids_equal_those_of_whole_texts():
    encoder = WordEncoder(FILE)
    for text in ("ab\u0130, c", "\u0915\u0958, c", "a <|ENDOFTEXT|> b", "River, STONE. x", "Ünter!!? l'Été 'sa ŉa\u01bb, ªa... I\u0307st x\u0301. don't'", ""):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
