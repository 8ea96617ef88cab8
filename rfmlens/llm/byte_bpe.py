"""Byte-level BPE encoding and decoding with padded numpy matrices.

Distinct pre-tokens are laid out as rows of a matrix, grouped by length. In every
round each row finds its leftmost pair of lowest rank through a hashed pair table,
merges it and closes the gap, so one round advances thousands of words at once.
Rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, slices

#: The pattern that byte-level vocabularies split text by before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a worker; only memory depends on it.
CACHED_WORDS = 400_000
#: Longer pre-tokens are merged with a heap instead of a matrix row.
LONGEST_ROW = 1024
NO_RANK = np.iinfo(np.int32).max
#: Characters of white space from which a run is encoded apart from its text.
LONG_SPACE = 1 << 16

_SPACE_THEN_SPACE = re.compile(r" (?:\s|$)")
_SPACE_THEN_WORD = re.compile(r" (?=\S)")
_LONG_SPACE_RUN = regex.compile(rf"\s{{{LONG_SPACE},}}")
split_text = regex.compile(SPLIT_PATTERN).findall


class PairTable:
    """Open-addressing hash table from a pair of ids to its merge rank and merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = self._key(left, right)
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rank = np.full(1 << self.bits, NO_RANK, np.int32)
        self.merged = np.full(1 << self.bits, -1, np.int32)
        self.probes = 0
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            self.probes += 1
            free = self.keys[slot] == -1
            _, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slot[placed]] = keys[waiting[placed]]
            self.rank[slot[placed]] = rank[waiting[placed]]
            self.merged[slot[placed]] = merged[waiting[placed]]
            left_over = np.ones(len(waiting), bool)
            left_over[placed] = False
            waiting, slot = waiting[left_over], (slot[left_over] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of every pair; ``NO_RANK`` and -1 where the pair never merges."""
        shape = left.shape
        keys = self._key(left, right).ravel()
        slot = self._slot(keys)
        held = self.keys[slot]
        rank = np.where(held == keys, self.rank[slot], NO_RANK)
        merged = np.where(held == keys, self.merged[slot], -1)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            rank[open_[hit]], merged[open_[hit]] = self.rank[slot[open_[hit]]], self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return rank.reshape(shape), merged.reshape(shape)


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that JSON vocabularies write for the 256 byte values."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """A byte-level vocabulary read from a ``.tiktoken`` rank file or a tokenizer ``.json`` file.

    Strings of special tokens listed in a JSON file are taken as one id where they
    occur in a text, as that file's own library does; rank files list none.
    """

    def __init__(self, path: str):
        self.special: dict[str, int] = {}
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                spec = json.load(file)
            alphabet = _byte_alphabet()
            written = spec["model"]["vocab"]
            self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            vocab = {bytes(alphabet[c] for c in t): i for t, i in written.items() if t not in self.special}
            pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
            merges = [(written[a], written[b], rank, written[a + b]) for rank, (a, b) in enumerate(pairs)]
        else:
            with open(path, "rb") as file:
                vocab = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
            merges = [
                (vocab[token[:cut]], vocab[token[cut:]], rank, rank)
                for token, rank in vocab.items()
                for cut in range(1, len(token))
                if token[:cut] in vocab and token[cut:] in vocab
            ]
        self.pairs = PairTable(*np.array(merges, np.int64).T)
        self.byte_ids = np.array([vocab[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.tokens[i] = token
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian 32-bit integers."""
        plain: list[str] = []
        layout: list[list[int | bytes]] = []
        for text in texts:
            parts = [text]
            if self.special_split is not None and any(s in text for s in self.special):
                parts = self.special_split.split(text)
            row: list[int | bytes] = []
            for part in parts:
                if part in self.special:
                    row.append(self.special[part].to_bytes(4, "little"))
                else:
                    row.append(len(plain))
                    plain.append(part)
            layout.append(row)
        done = self._encode_plain(plain)
        return [b"".join(x if isinstance(x, bytes) else done[x] for x in row) for row in layout]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        cut = [space_led_words(text) for text in texts]
        heads = [words.pop(0) for words in cut]
        seen = set().union(*cut)
        missing = seen.difference(self.words)
        if len(self.words) + len(missing) > CACHED_WORDS:
            self.words.clear()
            missing = seen
        letters = {word for word in missing if word.isalpha()}
        ended = {word for word in missing if word[-1:] in (",", ".") and word[:-1].isalpha()}
        split = {" " + word: split_text(" " + word) for word in missing - letters - ended}
        split |= {head: split_text(head) for head in heads}
        distinct = {" " + word for word in letters}.union((" " + word[:-1] for word in ended), ",.", *split.values())
        ids = dict(zip(distinct, self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in distinct])))
        self.words |= {word: ids[" " + word] for word in letters}
        self.words |= {word: ids[" " + word[:-1]] + ids[word[-1]] for word in ended}
        self.words |= {word[1:]: b"".join([ids[p] for p in split[word]]) for word in split if word[1:] in missing and word[:1] == " "}
        get = self.words.__getitem__
        return [b"".join([*(ids[p] for p in split[head]), *map(get, words)]) for head, words in zip(heads, cut)]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Merge each piece on its own; pieces of similar length share a matrix."""
        out = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > LONGEST_ROW:
                out[i] = self._encode_long(piece)
            elif piece:
                groups.setdefault((len(piece) - 1).bit_length() if len(piece) > 8 else -(-len(piece) // 2), []).append(i)
        for members in groups.values():
            width = max(len(pieces[i]) for i in members)
            step = max(1, (1 << 21) // width)
            for at in range(0, len(members), step):
                self._merge_rows(pieces, members[at : at + step], out)
        return out

    def _merge_rows(self, pieces: list[bytes], members: list[int], out: list[bytes]) -> None:
        width = max(len(pieces[i]) for i in members)
        raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8).reshape(-1, width)
        count = np.fromiter((len(pieces[i]) for i in members), np.int64, len(members))
        ids = np.where(np.arange(width) < count[:, None], self.byte_ids[raw], -1)
        row = np.array(members)
        rank = self.pairs.find(ids[:, :-1], ids[:, 1:])[0]
        while len(row):
            if ids.shape[1] > 1:
                at = rank.argmin(axis=1)
                done = rank[np.arange(len(row)), at] == NO_RANK
            else:
                at, done = np.zeros(len(row), np.int64), np.ones(len(row), bool)
            if done.any():
                flat = ids[done].astype("<i4")
                data, ends = flat[flat >= 0].tobytes(), 4 * np.cumsum(count[done])
                start = 0
                for i, end in zip(row[done].tolist(), ends.tolist()):
                    out[i] = data[start:end]
                    start = end
                ids, rank, row, count, at = ids[~done], rank[~done], row[~done], count[~done], at[~done]
                if not len(row):
                    return
            each = np.arange(len(row))
            merged = self.pairs.find(ids[each, at], ids[each, at + 1])[1]
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(row), -1)
            ids[each, at] = merged
            count -= 1
            keep = np.ones(rank.shape, bool)
            keep[each, at] = False
            rank = rank[keep].reshape(len(row), -1)
            has = at > 0
            rank[each[has], at[has] - 1] = self.pairs.find(ids[each[has], at[has] - 1], ids[each[has], at[has]])[0]
            has = at < ids.shape[1] - 1
            rank[each[has], at[has]] = self.pairs.find(ids[each[has], at[has]], ids[each[has], at[has] + 1])[0]

    def _encode_long(self, piece: bytes) -> bytes:
        """Merge one very long piece in O(n log n): a heap of pairs over a linked list of ids."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        rank, merged = (x.tolist() for x in self.pairs.find(np.array(ids[:-1]), np.array(ids[1:])))
        heap = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank, merged)) if r != NO_RANK]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, a, b, m = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = m, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] >= 0:
                    pair = (ids[at], ids[after[at]])
                    if pair not in known:
                        r, m2 = self.pairs.find(np.array([pair[0]]), np.array([pair[1]]))
                        known[pair] = int(r[0]), int(m2[0])
                    if known[pair][0] != NO_RANK:
                        heapq.heappush(heap, (known[pair][0], at, *pair, known[pair][1]))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def space_led_words(text: str) -> list[str]:
    """Cut a text before each space that a visible character follows, and drop that space.

    The split pattern never matches across such a place, so each word can be split
    on its own (with its space put back, but for the first).
    """
    if _SPACE_THEN_SPACE.search(text):
        return _SPACE_THEN_WORD.split(text)
    return text.split(" ")


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The worker's encoder of a vocabulary file, loaded once and kept between tasks."""
    return BytePairEncoder(path)


def split_word(word: str) -> list[str]:
    """Matches of the split pattern in one space-led word; plain words skip the regular expression."""
    body = word[1:]
    if body.isalpha():
        return [word]
    if body[-1:] in (",", ".") and body[:-1].isalpha():
        return [word[:-1], word[-1]]
    return split_text(word)


@lru_cache(maxsize=4)
def _compiled(path: str, pattern: str) -> tiktoken.Encoding:
    own = encoder(path)
    special = own.special
    ranks = {token: i for i, token in enumerate(own.tokens) if token and i not in special.values()}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def compiled_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text by a compiled library, for jobs that need nothing else.

    The library's pattern overflows its stack on very long runs of white space. Those are cut
    out where the pattern would end its match, and merged as one piece each.
    """
    tokens = _compiled(path, SPLIT_PATTERN)
    if len(text) < LONG_SPACE or not _LONG_SPACE_RUN.search(text):
        return tokens.encode_to_numpy(text, allowed_special="all")
    special = encoder(path).special_split
    found = []
    for part in special.split(text) if special else [text]:
        at = 0
        for run in _LONG_SPACE_RUN.finditer(part):
            end = run.end() if run.end() == len(part) else run.end() - 1
            found.append(tokens.encode_to_numpy(part[at : run.start()], allowed_special="all"))
            found.append(_compiled(path, "(?s).+").encode_to_numpy(part[run.start() : end], disallowed_special=()))
            at = end
        found.append(tokens.encode_to_numpy(part[at:], allowed_special="all"))
    return np.concatenate(found)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """The bytes (BINARY) that a column of token ids stands for; null ids give null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = encoder(vocabulary)
        values, at, decoded = rows.flatten().to_numpy(), 0, []
        for length in rows.value_lengths().to_pylist():
            decoded.append(None if length is None else tokens.decode(values[at : at + length].tolist()))
            at += length or 0
        return pa.array(decoded, pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of whole texts, and the bytes that those ids decode to.

    Returns ``doc_id``, ``token_ids`` and ``decoded`` for every input row. Null and empty texts
    give no ids and empty bytes; repeated rows are encoded each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder(vocabulary).encode([t or "" for t in part["text"].to_pylist()])
                offsets = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), lists], ["doc_id", "token_ids"])

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, token_ids array<int>")
    return encoded.withColumn("decoded", decode_column(F.col("token_ids"), vocabulary))


def document_encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary; digests of ids and decoded bytes."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
