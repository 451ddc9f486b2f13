"""Exact duplicates, clusters and collocations against plain Python."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormgrid.llm import clustering, queries
from stormgrid.llm import exact_duplicates as duplicates
from stormgrid.llm.collocations import collocations, frequent_phrases
from stormgrid.llm.search import quantised


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7], [0, 1, 2], [2**61], rng.integers(0, 2**40, 5000), rng.integers(0, 6000, 5000)):
        values = np.unique(np.array(values, np.int64))
        code, shift = duplicates.golomb_encode(values)
        assert duplicates.golomb_decode(code, shift, len(values)).tolist() == values.tolist()
    spread = np.unique(rng.integers(0, 2**30, 1 << 16))
    assert 8 * len(duplicates.golomb_encode(spread)[0]) < 17 * len(spread)


@pytest.mark.parametrize("owner_rows, message_rows, spare, hot", [(2_000_000, 1 << 18, 10, 100_000), (20, 7, 10, 5), (50, 30, -8, 100_000)])
def test_exact_duplicates_equal_grouping_by_text(spark, monkeypatch, owner_rows, message_rows, spare, hot):
    """With few spare bits, most fingerprints collide and only the bytes tell texts apart."""
    for name, value in (("OWNER_ROWS", owner_rows), ("MESSAGE_ROWS", message_rows), ("SPARE_BITS", spare), ("HOT", hot)):
        monkeypatch.setattr(duplicates, name, value)
    rng = random.Random(2)
    texts = [f"text {i}" for i in range(150)] + ["a  b\n", "a b ", "a b", " a b", "a b", "", None, " ", "\t\n", "x" * 300_000, "x" * 300_000 + "\v"] + ["hot copy"] * 150
    texts += [t.replace(" ", "\n \r") for t in texts[:30]]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    rows += [rows[0], (None, "text 1"), (None, "alone"), (None, "twice"), (None, "twice")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string").repartition(5)
    plain = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    want = Counter((i, min((x for x in groups[plain(t)] if x is not None), default=None), len(groups[plain(t)]), sha256(plain(t).encode()).digest()) for i, t in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in duplicates.exact_duplicates(docs).collect()) == want
    assert duplicates.exact_duplicates(docs.limit(0)).count() == 0


def plain_k_means(vectors, centroids, rounds):
    for nth in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if nth < rounds:
            centroids = np.array([vectors[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centroids)])
    return cluster, distance.min(1), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack((rng.integers(-900, 900, (6, 64))[rng.integers(0, 6, 400)] + rng.integers(-80, 80, (400, 64)), np.full((200, 64), 5), [[0] * 64]))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    first = clustering.first_centroids(table, 8, 3)
    order = sorted(range(len(rows)), key=lambda i: sha256(f"3:{i}".encode()).hexdigest())
    assert (first == vectors[order[:8]]).all()
    cluster, distance, centroids = plain_k_means(vectors, first, 10)
    found = {r.id: r for r in clustering.k_means(table, first, 10).collect()}
    assert len(found) == len(rows)
    for i in range(len(rows)):
        r = found[i]
        assert (r.cluster, r.distance, r.centroid) == (cluster[i], distance[i], centroids[cluster[i]].tolist())
        assert (r.cluster_inertia, r.inertia) == (distance[cluster == cluster[i]].sum(), distance.sum())


def test_bounds_hold_and_save_distances():
    rng = np.random.default_rng(5)
    centres = rng.integers(-2000, 2000, (8, 64))
    vectors = centres[rng.integers(0, 8, 2000)] + rng.integers(-100, 100, (2000, 64))
    bound = clustering.lower_bounds(clustering.pivot_distances(vectors, centres), centres + 3, centres)
    real = clustering.pivot_distances(vectors, centres + 3)
    assert (bound <= real).all()
    assert (bound > real.min(1)[:, None]).mean() > 0.8


def test_clusters_of_few_odd_vectors(spark):
    bad = [(1, None), (2, [1.0] * 63), (3, [float("nan")] + [0.0] * 63), (4, [None] + [0.0] * 63), (5, [float("inf")] * 64)]
    good = [(6, [0.5] * 64), (6, [0.5] * 64), (None, [0.25] * 64)]
    table = spark.createDataFrame(bad + good, "id long, vector array<double>").withColumn("cluster", F.lit("clash"))
    table = table.filter(F.size("vector") == 64).withColumn("vector", quantised("vector", 1024)).filter("vector is not null")
    found = clustering.k_means(table, clustering.first_centroids(table, 8, 3), 10).collect()
    # Both centroids start at 512, so all vectors go to the first, which moves away from the repeated ones.
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found) == [(0, 0, 0), (6, 1, 0), (6, 1, 0)]
    assert clustering.k_means(table.limit(0), clustering.first_centroids(table.limit(0), 8, 3), 10).count() == 0


def plain_phrases(rows, most, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            longer = [q for q in f if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and f[q] >= least]
            if any(100 * f[q] >= 50 * a for q in longer):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(6)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "x y", "in", "fact", "a", "b"]
    rows = []
    for _ in range(300):
        parts = [rng.choice(vocabulary + ["new york city"] * 2 + ["in fact"] * 3) + rng.choice([" "] * 8 + [", ", "\n", "  ", "\t", ".", "\v "]) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(parts)))
    return rows + [("en", None), ("fr", ""), (None, " . ,"), ("en", "in fact " * 20_000), ("en", "z" * 200_000)]


@pytest.mark.parametrize("most, window, filter_bits", [(3, 2_000_000, 27), (4, 500, 12)])
def test_collocations_equal_plain_counts(spark, monkeypatch, most, window, filter_bits):
    module = __import__("stormgrid.llm.collocations", fromlist=["x"])
    monkeypatch.setattr(module, "WINDOW_BYTES", window)
    monkeypatch.setattr(module, "FILTER_BITS", filter_bits)
    rows = phrase_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(3)
    found = collocations(docs, most_words=most, top=25)
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, most, 10, 25)


def test_phrases_of_a_window_are_spelled_out_as_one_array():
    module = __import__("stormgrid.llm.collocations", fromlist=["x"])
    batch = pa.RecordBatch.from_pydict({"lang": ["fr"], "text": ["Un  été à\tla mer. Fin"]})
    ((_, words),) = module._windows(batch, 1000)
    found = words.texts(words.runs(2), 2)
    assert isinstance(found, pa.StringArray) and found.to_pylist() == ["un été", "été à", "à la", "la mer"]
    assert words.texts(words.runs(9), 9).to_pylist() == []


def test_phrases_of_no_text(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(empty).count() == 0
    assert frequent_phrases(spark.createDataFrame([("en", None)], "lang string, text string"), 2, 1).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    """The largest scores multiply counts of billions."""
    a, l, r = 3_000_000_019, 7_000_000_001, 9_000_000_011
    row = spark.sql(f"select (cast(1000000 as decimal(38, 0)) * {a}L * {a}L) div (cast({l}L as decimal(38, 0)) * {r}L) as score").first()
    assert row.score == 1_000_000 * a * a // (l * r)


def test_queries_return_their_columns(spark, tmp_path):
    rows = [(1, "en", "Good  day"), (2, "en", "Good day"), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, [0.5] * 64), (8, [0.5] * 3)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    digest = lambda text: sha256(text.encode()).hexdigest()
    found = queries.exact_duplicate_documents(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, True, digest("Good day")), (2, 1, 2, False, digest("Good day")), (3, 3, 1, True, digest(""))]
    assert [tuple(r) for r in queries.vector_clusters(spark, str(tmp_path)).collect()] == [(7, 0, 0, 0, 0, digest(",".join(["512"] * 64)))]
    assert queries.phrase_collocations(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
