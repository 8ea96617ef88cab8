"""Encoding, counting and packing against the public tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rfmlens.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, compiled_ids, encode_documents, encoder, tokenizer_file
from rfmlens.llm.packing import OpenBins, pack_documents
from rfmlens.llm.token_counts import count_tokens

ODD_TEXTS = [
    None, "", " ", "a  b", " \n x", "x \n\n  y", "\n \nfoo", "don't  stop'RE", "é  b　c", "\x1c a \x1c b", "日本語 123abc!!??",
    "<|endoftext|> end<|endoftext|>", "a" * 5000, "ababab" * 900, "tab\t\tx \t y ", "same text.", "same text.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate(ODD_TEXTS)] + [(1, "a repeated number", "kept", 2), (None, "no number", "kept", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string, piece int")


def random_texts(count: int) -> list[str]:
    letters = random.Random(5)
    return ["".join(letters.choices("ab \n\t.,'sé 1日　\x85", k=letters.randint(1, 40))) for _ in range(count)]


def test_ids_equal_those_of_the_rank_file_library():
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = encoder(path)
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(own.tokens) if t}, special_tokens={})
    texts = [t or "" for t in ODD_TEXTS] + random_texts(3000)
    assert own.encode(texts) == [np.array(library.encode_ordinary(t), "<i4").tobytes() for t in texts]


def test_ids_equal_those_of_the_json_file_library():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [t or "" for t in ODD_TEXTS] + random_texts(3000)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert BytePairEncoder(path).encode(texts) == [np.array(e.ids, "<i4").tobytes() for e in expected]


@pytest.mark.parametrize("run", [" ", "\n", "a", "\u3000\n"])
def test_very_long_runs_are_encoded_like_short_ones(run):
    path = tokenizer_file("byte_bpe_50k.json")
    text = f"one{run * (3_000_000 // len(run))}<|endoftext|>{run * 100_000}two{run * 70_000}"
    assert compiled_ids(text, path).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_encoding_round_trip(docs):
    rows = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((r["text"] or "").encode() for r in docs.collect())


def test_counts_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [(r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False))) for r in docs.collect()]
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, count_tokens(docs, path).collect()), key=key) == sorted(expected, key=key)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_words_common_to_many_documents_are_counted_in_every_block(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [f"the unconventional the{' unconventional' * (i % 3)} word{i}" for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    expected = [(i, len(t), len(library.encode(t, add_special_tokens=False))) for i, t in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(docs, path).collect())) == expected


def test_packed_pieces_restore_the_documents(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    packed = pack_documents(docs.coalesce(1), path, sequence_length=64).toPandas()
    library = Tokenizer.from_file(path)
    expected = sorted(np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in docs.collect())
    groups = np.cumsum(packed.piece == 0)
    assert sorted(b"".join(map(bytes, g.token_bytes)) for _, g in packed.groupby(groups)) == expected
    placed = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert ((placed.length.cumsum() - packed.length) == packed.offset).all()
    assert placed.length.sum().max() <= 64
    assert (packed.length[(packed.piece > 0)] == 64).all()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_best_fit_fills_bins_and_closes_the_fullest():
    bins = OpenBins(10, most=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = OpenBins(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 2)] == [(0, 0), (1, 0), (2, 0), (1, 7)]


def test_packing_stays_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1025, 4000)
    bins = OpenBins(1024, most=4096)
    for n in sorted(lengths.tolist(), reverse=True):
        bins.place(n)
    assert bins.made <= 1.02 * lengths.sum() / 1024


def test_token_folder_is_a_setting():
    assert tokenizer_file("x.json").startswith(os.environ["TOKENIZER_DIR"])
