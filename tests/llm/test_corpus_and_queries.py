"""The corpus pipeline and the queries over stored tables, on texts made up for these tests."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline as corpus
from stormgrid.llm import queries

SYLLABLES = {"aa": "ka lo mi ra tu ne so vi".split(), "bb": "brun stal ekt vorm dral pint".split()}
WITHOUT_LETTERS = {1000: None, 1001: "", 1002: "12 34 ... 5²"}


def rows_of_documents():
    """400 texts, every fifth with two invented insults; then a copy, a near copy and texts without letters."""
    rng, rows = random.Random(8), []
    for i in range(400):
        lang = rng.choice(sorted(SYLLABLES))
        text = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(2 * (i % 5 == 0)):
            text.insert(rng.randrange(len(text)), "grobzak" + rng.choice("bdfghjk") + rng.choice("aeiou"))
        rows.append([i, " ".join(text), lang, f"source{i % 3}"])
    long = next(r for r in rows if r[0] % 5 and len(r[1].split()) == 300)
    rows.append([900, long[1], long[2], None])
    rows.append([901, long[1] + " kalomi", None, "source1"])
    rows += [[i, text, "aa", "source1"] for i, text in WITHOUT_LETTERS.items()]
    return [(*r, len(r[1] or "")) for r in rows], long[0]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows, _ = rows_of_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 3, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    lettered = corpus.materialize(corpus.keep_known_languages(spark, docs, folder), "test")
    assert set(ids(lettered)) == set(ids(docs)) - set(WITHOUT_LETTERS)

    clean = corpus.materialize(corpus.drop_toxic(spark, lettered, folder), "test")
    expected = {i for i in ids(lettered) if i >= 400 or i % 5}
    assert len(set(ids(clean)) ^ expected) <= 4

    single = corpus.materialize(corpus.drop_near_duplicates(spark, clean, folder), "test")
    assert set(ids(clean)) - set(ids(single)) == {900, 901}

    mixed = corpus.materialize(corpus.mix(spark, single, folder), "test")
    chosen = ids(mixed)
    assert len(chosen) == len(set(chosen)) and set(chosen) <= set(ids(single))
    size = lambda df: sum(len(r.text.split()) for r in df.collect())
    assert 0.6 * size(single) <= size(mixed) <= 0.9 * size(single)
    assert all(df.columns == docs.columns for df in (lettered, clean, single, mixed))

    pieces = corpus.pack(spark, mixed, folder).collect()
    assert {p.doc_id for p in pieces} == set(chosen)
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for sequence in places.values():
        ends = [0] + [offset + length for offset, length in sorted(sequence)]
        assert [offset for offset, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 4096


def test_the_whole_pipeline_and_an_empty_table(spark, folder, tmp_path):
    packed = {r.doc_id for r in corpus.run(spark, folder).select("doc_id").collect()}
    assert packed and not packed & {900, 901, *WITHOUT_LETTERS}
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus.run(spark, str(tmp_path)).count() == 0


def test_scores_of_held_out_documents(spark, folder):
    toxic = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    texts = {r[0]: r for r in rows_of_documents()[0]}
    assert toxic.keys() == texts.keys()
    crc = lambda i: zlib.crc32(str(i).encode())
    assert all(r.held_out == (crc(i) % 4 == 2) and r.predicted == int(r.score >= 0.3) for i, r in toxic.items())
    assert not any(toxic[i].predicted for i in (900, 901, *WITHOUT_LETTERS))
    held_out = [r.predicted == int(i % 5 == 0) for i, r in toxic.items() if r.held_out and i < 400]
    assert sum(held_out) >= 0.95 * len(held_out)

    langs = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert langs.keys() == texts.keys() and all(r.held_out == (crc(i) % 5 == 0) for i, r in langs.items())
    held_out = [r.lang_pred == texts[i][2] for i, r in langs.items() if r.held_out and i < 400]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert {langs[i].lang_pred for i in WITHOUT_LETTERS} == {"und"}


def test_fingerprints_of_edited_copies(spark, folder):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    texts = {r[0]: r[1] or "" for r in rows_of_documents()[0]}
    order = sorted(texts)
    assert sorted(found) == order
    for i, after in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert found[i].n_chars == len(texts[i])
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if i < 399:
            assert found[i].near_next < 0.1 < found[i].near_edited
    assert found[900].fingerprint == found[rows_of_documents()[1]].fingerprint


def test_one_document_of_each_group_is_kept(spark, folder):
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    first = rows_of_documents()[1]
    assert {i for i, r in found.items() if not r.kept} == {900, 901}
    assert found[900].component_id == found[901].component_id == first
    assert found[1000].n_shingles == found[1001].n_shingles == 0
