"""Counts of texts and the interaction of filters against plain Python versions on made-up documents."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rfmlens.llm.filter_audit import document_filter_audit, failed_filters, text_counts

ODD_TEXTS = [
    None, "", " ", "a", "é", "\tA b\x0bB\x0c a\r\nA ", "\x1c\x85　 x　", "a\0 a a\0 \0 \0", "日本語 日本語 日本 #", "x" * 33 + " " + "x" * 33 + " " + "x" * 32 + "y",
    "AbcdefghI AbcdefghJ AbcdefghI", "word " * 300_000, "w" * 2_000_000 + " " + "w" * 2_000_000, " " * 1_000_000,
]


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    return len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall("[#$%&*|]", text or ""))


def test_counts_equal_regular_expressions(spark):
    letters = random.Random(4)
    texts = ODD_TEXTS + ["".join(letters.choices("abA \n\t#é日 ", k=letters.randint(1, 400))) for _ in range(2000)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
    found = table.select("i", text_counts(F.col("text")).alias("counts")).select("i", "counts.*").orderBy("i").collect()
    assert [tuple(r)[1:] for r in found] == [plain_counts(t) for t in texts]


def plain_audit(docs, labels):
    good, toxic = ({d for d, *mark in labels if mark[i] == 1} for i in (0, 1))
    failed = []
    for doc_id, text, lang in docs:
        words, distinct, capitals, length, symbols = plain_counts(text)
        rules = {
            "A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 3 * length, "D": symbols > 0,
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == (text or "") for d, t, _ in docs),
        }
        failed.append((lang or "", {name for name, fails in rules.items() if fails}, doc_id in good, doc_id in toxic))
    report = {}
    for part in {lang for lang, *_ in failed}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [row[1:] for row in failed if row[0] == part]
            every = list(left)
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                failing = [row for row in every if name in row[0]]
                total[name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(row[0] == {name} for row in every), sum(row[1] for row in gone), sum(row[2] for row in gone)
                ]
        for (lang, order, step), row in report.items():
            if lang == part:
                row.append(total[order[step - 1]])
    return {(*key, *row) for key, row in report.items()}


@pytest.fixture
def small_corpus(spark, tmp_path):
    draw = random.Random(9)
    texts = [None, "", "short", "Short TEXT", "many " * 250, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)) + " #"]
    docs = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(150)]
    docs += [(7, "short", "en"), (7, "short", "en"), (0, "many " * 250, "de"), (None, "short", "en"), (None, "alone", "en")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1)]
    tables = {
        "documents": spark.createDataFrame([(*row, "x", True) for row in docs], "doc_id bigint, text string, lang string, digest string, good boolean"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), docs, labels, tables


def test_audit_equals_a_plain_replay(spark, small_corpus):
    folder, docs, labels, tables = small_corpus
    found = document_filter_audit(spark, folder).collect()
    # A missing number matches no label.
    assert set(map(tuple, found)) == plain_audit(docs, [row for row in labels if row[0] is not None])
    assert len(found) == 3 * 600
    assert failed_filters(tables["documents"].limit(0), tables["labels"]).count() == 0
