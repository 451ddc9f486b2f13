"""Near-duplicates and fingerprints against plain set arithmetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from stormgrid.llm import texts, winnowing
from stormgrid.operators.graph import components
from stormgrid.llm.near_duplicates import REGISTERS, band_size, likely_similarity, near_duplicates, sketches
from stormgrid.llm.shingles import shingle_sets


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows, base = [], [word() for _ in range(200)]
    for i in range(120):  # versions that drift apart, so links form chains
        if i % 40 == 0:
            base = [word() for _ in range(200)]
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(200)] = word()
        rows.append((1000 - i, " ".join(base)))
    rows += [(i, " ".join(word() for _ in range(30))) for i in range(50)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One two"), (2004, "one  TWO"), (2005, "one two three"), (2006, "x " * 100_000), (2007, "x " * 90_000), (2007, "x " * 90_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")
    sets = dict((i, shingles(t)) for i, t in rows)
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    least = smallest_reachable(sets, links)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), least[i]) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_the_corpus_keeps_one_of_two_documents_with_four_fifths_in_common(spark):
    # Of 200 words the last 20 differ: 176 of 216 shingles are common, a similarity of 0.815.
    texts = [" ".join(f"w{i}x{k if k < 180 else k + 1000 * copy}" for k in range(200)) for i in range(50) for copy in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == set(range(0, 100, 2))


def test_pairs_at_the_threshold_share_a_bucket():
    assert [band_size(x) for x in (0.85, 0.8)] == [6, 5]
    for threshold in (0.3, 0.5, 0.8, 0.85, 0.95):
        size = band_size(threshold)
        assert (1 - threshold**size) ** (REGISTERS // size) <= 1e-6


def test_sketches_estimate_similarity():
    a, b = " ".join(map(str, range(1000))), " ".join(map(str, range(100, 1100)))
    sets, sizes = shingle_sets(pa.array([a, b]))
    rows = sketches(sets, sizes)
    true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert abs(likely_similarity(rows[:1], rows[1:], sizes[:1].astype(float), sizes[1:].astype(float))[0] - true) < 0.12
    both, size = shingle_sets(pa.array([" ".join(map(str, range(1100)))]))
    assert (sketches(both, size)[0] == np.maximum(rows[0], rows[1])).all()  # the union's sketch is the merged sketch


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(6, 40)}}


def test_fingerprints_of_texts_that_share_a_passage_overlap(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(winnowing.K + winnowing.W - 1))
    rows = [(i, f"{' '.join(word() for _ in range(i))} {passage} {' '.join(word() for _ in range(40 - i))}") for i in range(40)]
    rows += [(40, None), (41, ""), (42, "one"), (43, "ONE\n"), (44, "a " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = {r.doc_id: r.marks for r in docs.select("doc_id", winnowing.fingerprint(F.col("text")).alias("marks")).collect()}
    for i in range(1, 40):
        assert {m.hash for m in marks[0]} & {m.hash for m in marks[i]}
    assert marks[40] == marks[41] == [] and marks[42] == marks[43] and len(marks[42]) == 1
    assert marks[44][0].position == winnowing.W - 1  # of equal hashes the rightmost counts


def test_the_next_row_is_found_across_ranges(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 500)
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.next_text for r in winnowing.with_next(docs, "text", rows=20).collect()}
    ids.sort()
    assert found == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}
    assert [r.next_text for r in winnowing.with_next(docs.filter(F.col("doc_id") == ids[0]), "text").collect()] == [str(ids[0])]
    assert winnowing.with_next(docs.limit(0), "text").count() == 0


def test_long_texts_are_chosen_by_id_without_shuffling_the_others(spark, monkeypatch):
    docs = spark.range(0, 3000, 1, 4).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    docs = docs.union(docs.filter("doc_id < 10")).union(spark.createDataFrame([(None, "made up")], "doc_id long, text string"))
    ids = spark.range(0, 3000, 7).select(F.col("id").alias("doc_id"))
    maybe = texts._marked(docs, ids).filter("_maybe").count()
    assert 431 <= maybe < 450
    for words in (texts.WORDS, 4):  # a full map rules out nothing, and the rows stay the same
        monkeypatch.setattr(texts, "WORDS", words)
        chosen, others = (sorted(r.doc_id if r.doc_id is not None else -1 for r in f(docs, ids).collect()) for f in (texts.with_ids, texts.without_ids))
        assert chosen == sorted([*range(0, 3000, 7), 0, 7])
        assert others == sorted([-1, *(i for i in range(3000) if i % 7), *(i for i in range(10) if i % 7)])
