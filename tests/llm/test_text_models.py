"""Toxicity and language models on texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormgrid.llm.language import Parser, has_letter, identify_language, language_samples
from stormgrid.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"aa": "ka lo mi ra tu ne so vi".split(), "bb": "brun stal ekt vorm dral pint".split(), "cc": "ouè ail éto chu ière ça".split()}


def words(lang: str, n: int, rng: random.Random) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lang = rng.choice(sorted(SYLLABLES))
        text = words(lang, rng.choice([8, 40, 300]), rng)
        toxic = int(i % 4 == 0)
        for _ in range(2 * toxic):  # an invented insult with an ending of its own each time
            text.insert(rng.randrange(len(text)), "grobzak" + rng.choice("bdfghjkmnprs") + rng.choice("aeiou"))
        rows.append((i, " ".join(text), lang, toxic, "kept"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string").cache()


def odd_rows(spark):
    return spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, " \n\t", "c"), (4, "123 ... 45", "d"), (5, "kalomi " * 60_000, "e"), (5, "kalomi " * 60_000, "e")],
        "doc_id long, text string, score string",
    )


def test_toxicity_of_held_out_documents_with_unseen_endings(spark, documents):
    train = documents.filter("doc_id < 400")
    model = fit_toxicity(train, train.select("doc_id", "toxic"))
    scored = score_toxicity(documents.filter("doc_id >= 400"), model)
    right = scored.select(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.97
    odd = score_toxicity(odd_rows(spark), model).collect()
    assert len(odd) == 6 and all(0 <= r.score < 0.3 for r in odd)
    assert score_toxicity(odd_rows(spark).limit(0), model).count() == 0


def test_toxicity_is_learnt_from_words_late_in_long_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(240):  # an invented insult after some 4,000 characters of every third text
        text = words("aa", 1000, rng)
        if i % 3 == 0:
            text[-20:-20] = ["grobzak" + rng.choice("bdfg") + rng.choice("aeiou") for _ in range(2)]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = docs.filter("doc_id < 180")
    scored = score_toxicity(docs.filter("doc_id >= 180"), fit_toxicity(train, train.select("doc_id", "toxic")))
    assert scored.filter((F.col("score") >= 0.3).cast("int") == F.col("toxic")).count() >= 58


def test_toxicity_without_labels_gives_every_text_the_same_score(documents):
    model = fit_toxicity(documents, documents.select("doc_id", "toxic").limit(0))
    assert score_toxicity(documents, model).select("score").distinct().count() == 1


def test_language_of_held_out_documents(spark, documents):
    samples = language_samples(documents.filter("doc_id < 400"))
    found = identify_language(documents.filter("doc_id >= 400"), samples)
    assert found.filter("lang_pred = lang").count() >= 0.98 * found.count()
    odd = {r.doc_id: r for r in identify_language(odd_rows(spark), samples).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und"] * 4 + ["aa"]
    assert odd[1].score == 0 and 0.99 < odd[5].score <= 1


def test_language_without_labelled_text_is_undetermined(documents):
    samples = language_samples(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_language(documents, samples).select("lang_pred").distinct().collect()} == {"und"}


def test_phrases_are_the_longest_passages_of_the_labelled_text():
    rng = random.Random(8)
    known = "".join(rng.choices("abc", k=400))
    texts = ["".join(rng.choices("abcd", [5, 5, 5, 1], k=60)) for _ in range(50)]

    def plain(text):  # a letter that continues no passage begins the next phrase
        phrases, phrase = 1, ""
        for c in text:
            if phrase + c in known:
                phrase += c
            else:
                phrases, phrase = phrases + 1, c if c in known else ""
        return phrases

    parser = Parser.of(np.array(["abcd".index(c) for c in known]), 4)
    read = np.array([["abcd".index(c) for c in t] + [4] * 5 for t in texts], np.int32).T
    assert parser.phrases(read).tolist() == [plain(t) for t in texts]


def test_whole_sampled_texts_are_learnt(spark):
    docs = spark.createDataFrame([(1, "a " * 3000 + "end", "x"), (2, "5\u00b2", "x")], "doc_id long, text string, lang string")
    assert language_samples(docs) == (("x", "a " * 3000 + "end"),)


def test_numbers_are_no_letters():
    assert [has_letter(t) for t in (None, "", "5\u00b2", "\u00bd", "_ 7", "7\u00e9", "\u4e2d")] == [False] * 5 + [True] * 2
