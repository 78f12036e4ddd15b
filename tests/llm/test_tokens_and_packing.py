"""Token counts and packed windows hold exactly the ids that the tokenizers give for whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import packing, tokens

SCHEMA = "doc_id long, text string, n_tokens int, ids string"


def texts():
    rng = random.Random(5)
    odd = [chr(c) for c in (0x20, 0x20, 0x20, 0x0A, 0x09, 0x0D, 0x1C, 0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0x0301)]
    alphabet = odd + list("aAbBzé'st1234!?.,-") + ["<|endoftext|>", "The", "ß", "İ", "中", "🙂", "Σ"]
    mixed = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "\n\n", "one", "word " * 3000, "x" * 5000, *mixed]


def rows():
    made = [(i, t, 1, "extra") for i, t in enumerate(texts())]
    return made + made[:3] + [(None, "no id", None, None)]


def whole(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_those_of_whole_texts(spark):
    encode = whole("word_bpe_49k.json")
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = tokens.count_tokens(spark.createDataFrame(rows(), SCHEMA).coalesce(1), definition).collect()
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), len(encode(t))) for i, t, *_ in rows()]


def test_counts_of_an_empty_table(spark):
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokens.count_tokens(spark.createDataFrame([], SCHEMA), definition).count() == 0


@pytest.mark.parametrize("capacity", [7, 1024])
def test_packed_pieces_give_back_every_document(spark, capacity):
    encode = whole("byte_bpe_50k.json")
    docs = spark.createDataFrame([r for r in rows() if r[0] is not None][:-3], SCHEMA).repartition(2)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), capacity=capacity, group=4).collect()
    by_doc, by_window = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_window.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, *_ in rows()[:-4]:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == encode(text) + [0]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for window in by_window.values():
        window.sort(key=lambda p: p.offset)
        assert [p.offset for p in window] == [sum(q.length for q in window[:i]) for i in range(len(window))]
        assert sum(p.length for p in window) <= capacity
    tokens_in_all = sum(p.length for p in pieces)
    assert len(by_window) <= tokens_in_all / capacity + 2 * 2


def test_packing_an_empty_table_and_checksums(spark):
    definition = packing.default_tokenizer()
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), definition).count() == 0
    one = packing.piece_checksums(packing.pack_documents(spark.createDataFrame([(1, None, 1, "")], SCHEMA), definition))
    assert one.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset").collect() == [
        (1, 0, 1, zlib.crc32(bytes(4)), 1, 0)
    ]


def test_differencing_gives_nearly_equal_sets():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 1000) for _ in range(300)]
    parts = packing.spread(sizes, 20)
    assert sorted(i for _, members in parts for i in members) == list(range(300))
    assert all(total == sum(sizes[i] for i in members) for total, members in parts)
    assert parts[0][0] - parts[-1][0] <= 10
    assert packing.spread([], 2) == [(0, []), (0, [])]


def test_differencing_is_exact_on_a_known_case():
    assert [total for total, _ in packing.spread([8, 7, 6, 5, 4], 2)] == [16, 14]
