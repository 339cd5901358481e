"""Token operators give exactly what the tokenizer libraries give."""

import hashlib
import math
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyline.llm import chunks, id_files, packing, range_coder, sentence_pieces, token_counts


def expected_ids(path, docs):
    tokenizer = Tokenizer.from_file(path)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_token_counts_equal_the_library(docs, vocabulary, vocabulary_path):
    ids = expected_ids(vocabulary_path("byte_bpe_50k.json"), docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_bytes, row.n_tokens) == (len(texts[row.doc_id].encode()), len(ids[row.doc_id]))


def test_pieces_equal_the_library_and_decode(docs, vocabulary, vocabulary_path):
    processor = SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    model = vocabulary("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(docs, model)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_pieces(encoded, model).collect()}
    rows = encoded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = processor.encode(texts[row.doc_id]) + [processor.eos_id()]
        assert row.ids == ids
        assert decoded[row.doc_id] == processor.decode(ids)


@pytest.mark.parametrize("ids", [
    [], [5], [range_coder.MAX_ID, 0] * 3000, [7] * 5000, np.random.default_rng(1).integers(0, range_coder.MAX_ID + 1, 9000),
    np.random.default_rng(2).zipf(1.3, 9000) % 50_000,
])
def test_coded_ids_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_coder_compresses_and_notices_damage():
    ids = np.tile(np.arange(100, dtype="<u4"), 100)
    data = range_coder.encode(ids)
    assert len(data) < len(ids)
    broken = bytearray(data)
    broken[-40] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(broken))
    with pytest.raises(ValueError, match="above"):
        range_coder.encode(np.array([range_coder.MAX_ID + 1], "<u4"))


def test_id_files_give_back_all_documents_in_order(docs, vocabulary, vocabulary_path, tmp_path, monkeypatch):
    folder = str(tmp_path / "ids")
    ids = expected_ids(vocabulary_path("word_bpe_49k.json"), docs)
    id_files.write_ids(docs, vocabulary("word_bpe_49k.json"), folder, end_id=1)
    rows = sorted(id_files.read_ids(docs.sparkSession, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    start = 0
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id] + [1]
        assert (row.start, row.n_tokens) == (start, len(ids[row.doc_id]) + 1)
        start += row.n_tokens


def test_documents_are_cut_and_packed_without_gaps(docs, vocabulary, vocabulary_path):
    ids = expected_ids(vocabulary_path("byte_bpe_50k.json"), docs)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json")).collect()
    by_doc, by_sequence = {}, {}
    for row in sorted(rows, key=lambda r: (r.piece, r.offset)):
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        whole = np.array(ids[doc] + [0], "<u4")
        assert sum(p.length for p in pieces) == len(whole)
        assert all(p.length == 2048 for p in pieces[1:])
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(whole[p.start : p.start + p.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_two_smaller_items_replace_the_smallest():
    # Greedy filling takes 6 and 3 of 10 and leaves a gap of 1; 2 + 2 in place of 3 closes it.
    bins, offsets = packing.best_two_fit([6, 3, 2, 2], 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]
    assert sorted(offsets[i] for i in (0, 2, 3)) == [0, 6, 8]


def test_packing_is_close_to_the_least_number_of_bins():
    lengths = np.random.default_rng(3).integers(1, 1500, 4000).tolist()
    bins, _ = packing.best_two_fit(lengths, 2048)
    assert len(set(bins)) <= math.ceil(sum(lengths) / 2048) + 2


@pytest.mark.parametrize("run", [
    lambda d, v: token_counts.count_tokens(d, v("byte_bpe_50k.json")),
    lambda d, v: sentence_pieces.encode_pieces(d, v("piece_bpe_32k.model")),
    lambda d, v: sentence_pieces.piece_digests(d, v("piece_bpe_32k.model")),
    lambda d, v: packing.pack_documents(d, v("byte_bpe_50k.json")),
])
def test_an_empty_table_gives_no_rows(docs, vocabulary, run):
    assert run(docs.limit(0), vocabulary).collect() == []


def test_piece_digests_are_those_of_ids_and_decoded_text(docs, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    encoded = {r.doc_id: r.ids for r in sentence_pieces.encode_pieces(docs, model).collect()}
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, model), model).collect()}
    for row in sentence_pieces.piece_digests(docs, model).collect():
        ids = encoded[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded[row.doc_id].encode()).hexdigest()


def test_chunk_memory_is_bounded_and_keeps_no_long_chunks():
    """Invented texts: many distinct words, then a text without any space."""
    asked = []
    table = chunks.ChunkTable(lambda some: asked.extend(some) or [len(c) for c in some], limit_bytes=100_000)
    texts = [" ".join(f"word{i}{j}" for j in range(100)) for i in range(50)] + ["\u4e2d" * 5000] * 2
    for text in texts:
        assert sum(table.values([text])[0]) == len(text)
        assert len(table._memory._values) <= 500 and max(map(len, table._memory._values), default=0) <= chunks.LONGEST_CHUNK
    table.values([texts[-3]])
    assert len([c for c in asked if len(c) == 5000]) == 2 and len(asked) <= 5000 + 2
