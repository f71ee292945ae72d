"""Whitening, hard negatives and quality rules against brute force and labels,
on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm import hard_negatives, queries
from aerolith.llm.hard_negatives import mine_negatives
from aerolith.llm.quality import default_rules, good_probability, learn_votes, measure_texts
from aerolith.llm.whitening import identity_error, learn_whitening, whiten

NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "id long, vector array<double>").repartition(3)


@pytest.mark.parametrize("case", ["plain", "wide", "equal variances", "two rows", "few dimensions"])
def test_whitening_matches_the_covariance(spark, case):
    pick = np.random.default_rng(1)
    rows = {"plain": np.floor(pick.standard_normal((300, 20)) * 90) + 100_000,
            "wide": pick.standard_normal((400, 90)) * np.linspace(9, 1, 90)**2,
            "equal variances": np.vstack([np.eye(12) * 100] * 3) + 5,
            "two rows": np.array([[1.0, 2, 3], [3, 4, 9]]), "few dimensions": pick.standard_normal((50, 3))}[case]
    learned = learn_whitening(table(spark, rows))
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    want = [v for v in values[::-1][:8] if v > 1e-9 * values[-1]]
    assert np.allclose(learned.variances, want, rtol=1e-10) and np.isclose(learned.total, values.sum())
    assert identity_error(table(spark, rows), learned) < 1e-9
    got = np.array([r[0] for r in table(spark, rows).orderBy("id").select(whiten(F.col("vector"), learned)).collect()])
    if case != "equal variances":  # whose axes are free
        own = (rows - rows.mean(axis=0)) @ axes[:, ::-1][:, :len(want)] / np.sqrt(want)
        assert np.allclose(np.abs(got), np.abs(own), atol=1e-7)


def test_whitening_without_rows_or_variance(spark):
    assert learn_whitening(table(spark, np.zeros((0, 2))).limit(0)) is None
    assert learn_whitening(table(spark, np.ones((4, 2)))).variances.tolist() == []


VECTORS = "vec_id long, embedding array<double>, label int, score string"


def vectors_in(spark, folder, n, seed=5):
    """Clustered vectors with copies, ties and odd rows, and a column named like a result."""
    pick = np.random.default_rng(seed)
    rows = pick.standard_normal((7, 8))[pick.integers(0, 7, n)] + 0.4 * pick.standard_normal((n, 8))
    rows[n // 2:n // 2 + n // 6] = rows[0]
    made = [(i, r.tolist(), i % 3 if i % 11 else None, "x") for i, r in enumerate(rows)]
    odd = [None, [NAN] * 8, [None, *[1.0] * 7], [INF] * 8, [0.0] * 8]
    made += [(700 + 100 * i, v, 1, "x") for i, v in enumerate(odd)]
    spark.createDataFrame(made, VECTORS).repartition(2).write.parquet(f"{folder}/embeddings.parquet")
    return [(i, np.floor(np.array(v) * 256).astype(int), c) for i, v, c, _ in made
            if v is not None and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("block", [8192, 40])
def test_hard_negatives_match_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 60)
    rows = [(i, v, c if i % 7 or c is None else (c + 1) % 10) for i, v, c in vectors_in(spark, tmp_path, 400)]
    rows, want = [r for r in rows if r[2] is not None], []
    for a, anchor, label in rows:
        if a % 100 == 0:
            near = sorted((-int(anchor @ v), i, c) for i, v, c in rows if i != a)
            for p, i, _ in [x for x in near if x[2] == label][:5]:
                fits = [(s, j) for s, j, c in near if c != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
                want += [(a, i, k, j, -p, -s) for k, (s, j) in enumerate(fits, 1)]
    assert sorted(map(tuple, queries.hard_negatives(spark, str(tmp_path)).collect())) == sorted(want) != []


def test_hard_negatives_of_few_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 2, "")], VECTORS)
    assert mine_negatives(alone, F.lit(True)).count() == 0  # no positives


def test_whitened_embeddings_as_registered(spark, tmp_path):
    x = np.array([v for _, v, _ in vectors_in(spark, tmp_path, 90)])
    raw = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    whole = {i: np.floor(np.array(v, float) * 1024).astype(int) + 100_000 for i, v in raw.items()
             if v is not None and None not in v and np.isfinite(v).all()}
    sums, n = sum(whole.values()), len(x)
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(got) == 8 * n and {r["component"] for r in got} == set(range(1, 9))
    for r in got:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == ((n * whole[r["vec_id"]] - sums)**2).sum()
    assert sum({r["component"]: r["explained"] for r in got}.values()) == pytest.approx(1)


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, inside = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_quality_separates_made_up_junk(spark, tmp_path):
    pick = random.Random(3)
    prose = lambda n: "\n".join(" ".join(f"{a}{b}" for a, b in zip(pick.choices("aeiou", k=9), pick.choices(
        ["lm", "rst", "ndek", "tor"], k=9), strict=True)) + f" x{pick.randrange(10**6)}." for _ in range(n))
    good = [prose(pick.randrange(8, 30)) for _ in range(300)]
    junk = [t.replace(" ", "### ") for t in good[:15]] + [t.replace(" ", "!! ").upper() for t in good[15:30]]
    junk += ["Home again now.\n" * 40 for _ in range(10)]
    odd = [None, "", " \n\t", "one", "a b a b a b", "é\x85é " * 60, "w " * 200_000, "1 2 3 " * 30]
    texts = good + junk + odd
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_quality(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        if len(text or "") < 10_000:
            assert tuple(got[i])[1:6] == base_counts(text)
        n, repeats = got[i]["n_words"], got[i]["n_repeat_words"]
        assert got[i]["base_failed"] == (n < 50 or 100 * repeats > 50 * n) and not (got[i]["base_failed"] and got[i]["kept"])
    assert got[len(good + junk) + 6]["n_repeat_words"] == 200_000
    assert all(got[i]["kept"] for i in range(len(good)))
    assert not any(got[len(good) + i]["kept"] for i in range(len(junk)))


def test_quality_of_an_empty_table(spark):
    none = spark.createDataFrame([], "text string").select(measure_texts(F.col("text")).alias("m"))
    rules = default_rules(F.col("m"))
    model = learn_votes(none.select(*(v.alias(k) for k, v in rules.items())))
    assert none.select(good_probability(list(rules.values()), model)).count() == 0
