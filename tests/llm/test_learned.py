"""Vector search by recall against all vectors, and grades by held-out accuracy."""

import math

import numpy as np
from pyspark.sql import functions as F

from curbside.llm import nearest
from curbside.llm.grades import document_grades, graded, rated_texts
from curbside.llm.nearest import nearest_neighbours
from tests.llm.samples import odd_documents, prose, table


def search(df, **kwargs):
    out = {}
    for r in nearest_neighbours(df, **kwargs).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score, r.rank))
    return out


def test_recall_against_all_vectors(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = {r.vec_id: np.array(r.embedding, float) for r in df.collect() if r.embedding and None not in r.embedding}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    ids, vectors = np.array(list(rows)), np.stack(list(rows.values()))
    found, hits, total = search(df), 0, 0
    assert set(found) == {i for i in rows if i % 20 == 0}
    for q, near in found.items():
        scores = vectors @ rows[q]
        scores[ids == q] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        hits, total = hits + len(best & {i for i, _, _ in near}), total + len(best)
        assert [x[2] for x in near] == list(range(1, len(near) + 1)) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(math.isclose(s, float(rows[i] @ rows[q]), rel_tol=1e-12, abs_tol=1e-12) for i, s, _ in near)
    assert hits >= 0.9 * total


def test_leaves_grow_with_the_table(spark, monkeypatch):
    """Full leaves are split again, and leaves too large for a part are searched in several."""
    pick = np.random.RandomState(3)
    centres = pick.normal(size=(40, 8))
    vectors = centres[pick.randint(0, 40, 4000)] + 0.1 * pick.normal(size=(4000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for name, value in (("FITTED_VECTORS", 300), ("LEAF_ROWS", 20), ("PART_VECTORS", 30), ("PART_QUERIES", 16)):
        monkeypatch.setattr(nearest, name, value)
    tree = nearest._fitted_tree(df, 4000)
    sizes = np.bincount(tree.file(vectors), minlength=tree.leaves)
    assert tree.leaves > 100 and sizes.max() <= 80
    first, blocks = nearest._parts(sizes)
    assert blocks.max() > 1 and (np.diff(first) >= 0).all()
    hits = 0
    for q, near in search(df).items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & {i for i, _, _ in near})
    assert hits >= 0.9 * 20 * 200


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, -0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [None, 1.0]), (8, []), (None, [1.0, 1.0]), (1, [0.5, 0.5]), (20, [0.0, 1.0]), (40, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other")).withColumn("leaf", F.lit(1))
    found = search(df)
    assert {q: [x[:2] for x in near] for q, near in found.items()} == {
        0: [(1, 0.5), (2, 0.5), (20, 0.0)], 20: [(1, 0.5), (0, 0.0), (2, -0.5)]}
    assert search(df.limit(0)) == {} and search(df.where("embedding IS NULL")) == {}


def test_many_equal_vectors(spark):
    df = spark.range(6000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.when(F.col("id") < 5990, 0.0).otherwise(1.0)).alias("embedding"))
    found = search(df)
    assert [x[0] for x in found[0]] == list(range(1, 21)) and len(found) == 300


def test_grades_of_held_out_texts(spark):
    """Good texts hold one set of words, middling ones another, bad ones a third."""
    def text(i):
        return " ".join(f"{('awful', 'plain', 'lovely')[i % 3]}{(i * 7 + k) % 25}" if k % 4 == 0 else w
                        for k, w in enumerate(prose(i, 40, 40).split()))
    docs = table(spark, [text(i) for i in range(900)])
    rated = docs.where("doc_id < 600").withColumn("grade", (F.col("doc_id") % 3).cast("int"))
    rows = graded(docs, rated).where("doc_id >= 600").collect()
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in rows) >= 0.9 * len(rows)
    assert sum(r.kept == (r.doc_id % 3 == 2) for r in rows) >= 0.9 * len(rows)


def test_grades_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(8, 1, 0), (8, 1, 1), (9, 0, 0), (18, 1, 0), (None, 1, 1), (10, None, 0)], "doc_id long, quality int, toxic int")
    grades = document_grades(labels)
    assert {tuple(r) for r in grades.collect()} == {(8, 0), (9, 1), (18, 2)}
    rated = rated_texts(docs, grades)
    assert rated.count() == docs.join(grades, "doc_id").count()
    assert graded(docs, rated).count() == docs.count()
    unknown = graded(docs, rated.limit(0)).collect()
    assert len(unknown) == docs.count() and all(r.expected_grade is None and r.kept for r in unknown)
    assert graded(docs.limit(0), rated).isEmpty()
