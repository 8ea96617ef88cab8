"""Secret scan, quality classifier, vector search and the pipeline on small tables that the tests build."""

import base64
import gzip
import random
import re
import urllib.parse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rfmlens.llm.nearest_vectors import nearest_vectors, visited_scores
from rfmlens.llm.quality import document_quality, fit_quality_model, quality_score
from rfmlens.llm.secrets import document_secrets, find, find_secrets, redact_secrets

# Made up for the tests; no such credential exists.
SECRET = 'api_key = "Zx9-abcdef"'


def wrapped_in_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize(
    ("wrapped", "depth"),
    [
        (SECRET, 0),
        (urllib.parse.quote(SECRET), 1),
        (urllib.parse.quote(urllib.parse.quote(SECRET)), 2),
        ("".join(f"\\u{ord(c):04x}" for c in SECRET), 1),
        (wrapped_in_base64(SECRET.encode()), 1),
        (wrapped_in_base64(gzip.compress(SECRET.encode())), 1),
        (wrapped_in_base64(wrapped_in_base64(urllib.parse.quote(SECRET).encode()).encode()), 3),
    ],
)
def test_secrets_are_found_through_layers(wrapped, depth):
    text = f"é before {wrapped} after"
    kind, start, end, found_depth = find(text)[0]
    assert (kind, found_depth) == ("assign", depth)
    assert 9 <= start < end <= 9 + len(wrapped)


def test_plain_findings_keep_their_rules():
    assert find("token: token: abcdefgh") == []
    assert find("ſecret=abcdefgh SECRET=abcdef") == [("assign", 16, 29, 0)]
    assert find("AKIA" + "A" * 15 + " AKIA" + "B" * 16) == [("access", 20, 40, 0)]
    assert find("a" * 23 + " " + "0" * 24) == [("hex", 24, 48, 0)]
    assert find("") == []


def test_plain_findings_in_random_texts_equal_a_direct_search():
    # The pieces are made up for the test and hold no real credential.
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", '"', "'", " ", "  ", ":", "=", "abc", "Zx9-/+", "AKIA", "AKIA" + "Q" * 12, "0af" * 5, "f" * 9, "\n", "\u00e9", "\u017fecret="]
    kinds = {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    draw = random.Random(9)
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        expected = {
            (kind, m.start(), m.end())
            for kind, (pattern, group, least) in kinds.items()
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        }
        assert {(kind, a, b) for kind, a, b, depth in find(text) if depth == 0} == expected, text


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("end", ["", "\nRegards, A."])
def test_secrets_in_wrapped_base64(pack, end):
    # The credential is made up for this test.
    plain = "".join(f"{i * i} lines of text, " for i in range(40)) + "password=madeup12345 and so on"
    for shift in range(0, 57, 5):
        blob = base64.encodebytes(pack(("x" * shift + " " + plain).encode())).decode().strip()
        text = f"Mail:\n\n{blob}{end}"
        found = find(text)
        assert [(kind, depth) for kind, _, _, depth in found] == [("assign", 1)]
        assert 7 <= found[0][1] < found[0][2] <= 7 + len(blob)


def test_secrets_deep_in_compressed_text():
    # The credentials are made up for this test.
    late = gzip.compress(("é, " * (23 << 20) + "password=madeup12345").encode())
    members = gzip.compress(b"nothing here, ") + gzip.compress(b"and token=madeup67890")
    for data in (late, members):
        blob = wrapped_in_base64(data)
        assert find(blob) == [("assign", 0, len(blob.rstrip("=")) + blob.count("="), 1)]


def test_cycles_end():
    quoted = "%25" * 2000 + "41" * 50
    assert isinstance(find(quoted), list)


def test_redaction_and_odd_rows(spark):
    docs = spark.createDataFrame([(f"x {SECRET} y token=abcdefg",), (None,), ("",), ("clean",)], "text string")
    text = F.col("text")
    assert [r[0] for r in docs.select(redact_secrets(text)).collect()] == ['x [SECRET]" y [SECRET]', None, "", "clean"]


def test_document_secrets(spark, tmp_path):
    docs = spark.createDataFrame([(1, f"x {SECRET}"), (2, None), (None, "token=" + "a" * 24)], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in document_secrets(spark, str(tmp_path)).collect()}
    assert rows == {1: (1, 0, 0, "assign:2:23"), 2: (0, 0, 0, ""), None: (1, 0, 1, "assign:0:30,hex:6:30")}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sentences as good text, shouted or repeated words as bad text, with labels and odd rows."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        text = " ".join(draw.choices(words, k=draw.randint(40, 200))) + "."
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", "s", len(text)))
        labels.append((i, int(good), 0))
    rows += [(600, None, None, None, None), (601, "", "en", "s", 0), (602, rows[1][1], "en", "s", 1), (602, rows[1][1], "en", "s", 1)]
    rows += [(603, rows[2][1] + " password = hunter2hunter2", "en", "s", 1), (None, "a row without number " * 9, "en", "s", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (9999, 1, 0), (3, None, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_on_held_out_documents(spark, corpus):
    scored = document_quality(spark, corpus).toPandas()
    assert len(scored) == 606 and scored.score.between(0, 1).all()
    unseen = scored[scored.held_out & (scored.doc_id < 600)]
    assert ((unseen.predicted == 1) == (unseen.doc_id % 3 > 0)).mean() > 0.95


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id bigint, text string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r[0] for r in docs.select(quality_score(F.col("text"), model)).collect()] == [0.5, 0.5]


def test_pipeline_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns, name
    kept = docs.toPandas()
    assert {i for i in range(600) if i % 3} - set(kept.doc_id.dropna()) == set()
    assert 602 not in set(kept.doc_id) and not kept.text.fillna("").str.contains("hunter2").any()
    assert corpus_pipeline.run(spark, corpus).count() >= len(kept)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, corpus, stage):
    assert stage(spark, spark.read.parquet(f"{corpus}/documents.parquet").limit(0), corpus).count() == 0


def test_nearest_vectors_recall_and_order(spark):
    data = np.random.default_rng(3).standard_normal((1500, 16)).astype(np.float32)
    data[1] = data[0]
    vectors = [(i, row.tolist()) for i, row in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16), vectors[5], (2004, [1.0, 2.0])]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id bigint, embedding array<float>, score string")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    scores = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and query not in set(rows.vec_id)
        assert rows.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == rows.vec_id.tolist()
        hits += len(set(np.argsort(-scores[query])[:20]) & set(rows.vec_id))
    assert found.query_id.nunique() == 75 and hits / (20 * 75) >= 0.9
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_only_vectors_of_visited_cells_are_scored():
    draw = np.random.default_rng(5)
    queries, rows, cells = draw.standard_normal((7, 4)), draw.standard_normal((50, 4)), np.sort(draw.integers(0, 9, 50))
    visited = draw.random((7, 9)) < 0.4
    scores = visited_scores(queries, rows, cells, visited)
    assert (np.isfinite(scores) == visited[:, cells]).all() and not visited[:, cells].all()
    assert np.allclose(scores[visited[:, cells]], (queries @ rows.T)[visited[:, cells]])


def test_small_tables_give_all_neighbours_due(spark):
    rows = np.random.default_rng(3).standard_normal((30, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, table).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(i, 20) for i in range(30)]


def test_a_null_text_never_displaces_a_document(spark):
    rows = [(1, None), (1, "a text that is kept"), (2, None), (None, "no number")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
