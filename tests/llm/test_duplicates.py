"""Duplicate removal against brute force on small tables that the tests build."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rfmlens.llm.common import SENT_ROWS, connected_components, stored
from rfmlens.llm.embedding_duplicates import embedding_duplicate_groups
from rfmlens.llm.near_duplicates import near_duplicate_groups, shared_shingles, similarity_sketches
from rfmlens.llm.repeated_lines import without_repeated_lines
from rfmlens.llm.repeated_passages import without_repeated_passages

WORDS = [f"w{i}" for i in range(500)]


def groups_by_search(links: dict[int, set[int]]) -> dict[int, int]:
    """Smallest reachable node of every node."""
    label = {}
    for start in sorted(links):
        waiting = [start] if start not in label else []
        while waiting:
            node = waiting.pop()
            if node not in label:
                label[node] = start
                waiting += links[node]
    return label


def edited_copies(seed: int, originals: int, copies: int) -> list[str]:
    """Random texts, each followed by copies with a growing number of changed words."""
    draw, texts = random.Random(seed), []
    for _ in range(originals):
        words = draw.choices(WORDS, k=draw.randint(60, 150))
        for changes in range(copies):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    odd = [None, "", " \n\t ", "one", "ONE", "two words", "short text of four", "Short Text OF four", "x " * 30_000, "é à"]
    return dict(enumerate(edited_copies(3, 12, 9) + odd))


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    links = {a: {b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} for a in sets}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, component_id string")
    found = {r["doc_id"]: r for r in near_duplicate_groups(docs, shingle_words=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == groups_by_search(links)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_near_duplicates_with_repeated_and_missing_numbers(spark):
    text = " ".join(WORDS[:40])
    rows = [(5, text), (5, text), (5, "another text under the same number"), (7, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == [(5, 5, True)] * 3 + [(7, 5, False), (None, None, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_fill_every_bin_and_estimate_similarity():
    draw = np.random.default_rng(0)
    common, rest = draw.integers(0, 1 << 62, 600, np.uint64), draw.integers(0, 1 << 62, 200, np.uint64)
    sketch = similarity_sketches([np.sort(common), np.sort(np.concatenate([common, rest])), common[:1], common[:0]], 192)
    assert (sketch[:3] != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.75) < 0.12


def test_shared_shingle_counts():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 60, draw.integers(0, 50)).astype(np.uint64)) for _ in range(30)]
    common = shared_shingles(sets)
    assert all(common[a, b] == len(np.intersect1d(sets[a], sets[b])) for a in range(30) for b in range(30) if a != b)


def test_few_rows_are_sent_to_python_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["sent"])

    sent = [r["sent"] for r in stored(spark.range(0, 5 * SENT_ROWS, 1, 1).mapInArrow(sizes, "sent bigint")).collect()]
    assert sum(sent) == 5 * SENT_ROWS and max(sent) == SENT_ROWS


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {199: 199, 200: 199}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_embedding_groups_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = [(c + draw.standard_normal(16) * 0.12).tolist() for c in centres for _ in range(5)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    found = embedding_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, links string")).collect()
    unit = np.array(vectors[:202]) / np.linalg.norm(np.array(vectors[:202]), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    links = {i: set(np.flatnonzero(linked[i]).tolist()) - {i} if i < 202 else set() for i in range(len(vectors))}
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: len(x) for i, x in links.items()}
    assert {r["vec_id"]: r["component_id"] for r in found} == groups_by_search(links)
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert embedding_duplicate_groups(empty).count() == 0


def test_no_link_is_lost_among_crowded_embeddings(spark):
    draw = np.random.default_rng(6)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    own = unit(draw.standard_normal((12_000, 256)))
    own[6_000:] = unit(0.45 * own[:6_000] + 0.893 * own[6_000:])
    rows = unit(0.92 * unit(draw.standard_normal((1, 256))) + 0.392 * own)
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.FixedSizeListArray.from_arrays(rows.ravel(), 256).cast(pa.list_(pa.float64()))})
    linked = np.concatenate([rows[i : i + 1000] @ rows.T >= 0.9 for i in range(0, len(rows), 1000)])
    links = {i: set(np.flatnonzero(x).tolist()) - {i} for i, x in enumerate(linked)}
    found = embedding_duplicate_groups(spark.createDataFrame(table)).collect()
    assert sum(map(len, links.values())) > 6_000
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: len(x) for i, x in links.items()}
    assert {r["vec_id"]: r["component_id"] for r in found} == groups_by_search(links)


def test_passages_equal_brute_force(spark):
    draw = random.Random(8)
    shared = [draw.choices(WORDS, k=n) for n in (49, 50, 51, 120)]
    rows = [(1, None), (2, ""), (3, "same " * 200), (4, "same " * 120)]
    for i in range(5, 60):
        parts = [draw.choices(WORDS, k=draw.randint(0, 40)) for _ in range(3)]
        rows.append((i, "  ".join(w for p in (parts[0], draw.choice(shared), parts[1], draw.choice(shared), parts[2]) for w in p)))
    rows += [(59, rows[-1][1]), (None, rows[-1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, spans int")
    first: dict[tuple, int] = {}
    for i, text in rows:
        words = (text or "").split()
        for p in range(len(words) - 49):
            if i is not None:
                first.setdefault(tuple(words[p : p + 50]), i)
    expected = []
    for i, text in rows:
        words = (text or "").split()
        gone = {q for p in range(len(words) - 49) if i is not None and first[tuple(words[p : p + 50])] < i for q in range(p, p + 50)}
        expected.append((i, len(words), len(gone), " ".join(w for q, w in enumerate(words) if q not in gone)))
    assert sorted(map(tuple, without_repeated_passages(docs).collect()), key=str) == sorted(expected, key=str)
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    notice, first, second = "A notice that many pages carry at the top.", "Two short lines", "say this together."
    rows = [
        (1, f"{notice}\nOwn words.\nYes.", "a"),
        (2, f"{notice}\nOther words.\nYes.", "b"),
        (3, f"{first}\n{second}\nThree.", "c"),
        (4, f"Four.\n{first}\n{second}\n{first}", "d"),
        (5, f"{notice}\nOwn words.\nYes.", "e"),
        (6, None, None),
        (7, "", "g"),
        (None, notice, "h"),
        (4, "The same number.\n" + notice, "i"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted(((r["document"]["doc_id"], r["document"]["text"], r["document"]["runs"]) for r in without_repeated_lines(docs).collect()), key=str)
    expected = [
        rows[0],
        (2, "Other words.", "b"),
        rows[2],
        (4, "Four.", "d"),
        (5, "", "e"),
        *rows[5:8],
        (4, "The same number.", "i"),
    ]
    assert found == sorted(expected, key=str)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_short_repeated_lines_go_and_blank_lines_stay(spark):
    rows = [
        (1, "One.\n\nAll rights reserved."),
        (2, "Two.\n\nMore of two.\n\nAll rights reserved."),
        (3, "a\nb\n\n\n\n\n\nc"),
        (4, "Four.\nb\n\n\n\n\n\nc\nEnd."),
        (5, "\n\n\n\n\nc"),
    ]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["document"]["doc_id"]: r["document"]["text"] for r in found} == {
        1: rows[0][1],
        2: "Two.\n\nMore of two.",
        3: rows[2][1],
        4: "Four.\nEnd.",
        5: "",
    }


def test_only_first_copies_of_lines_stay_in_random_documents(spark):
    draw = random.Random(11)
    lines = ["", " ", *(f"line {i}" for i in range(60))]
    shared = [draw.choices(lines, k=draw.randint(2, 9)) for _ in range(12)]
    texts = {}
    for i in range(150):
        parts = [draw.choice(shared) if draw.random() < 0.5 else draw.choices([*lines, f"own {i}", f"own too {i}"], k=draw.randint(1, 4)) for _ in range(4)]
        texts[i] = "\n".join(line for part in parts for line in part)
    seen, expected = set(), {}
    for i, text in texts.items():
        expected[i] = [line for line in text.split("\n") if line.strip() and not (line in seen or seen.add(line))]
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {r["document"]["doc_id"]: r["document"]["text"].split("\n") for r in without_repeated_lines(docs).collect()}
    assert {i: [line for line in kept if line.strip()] for i, kept in found.items()} == expected
