"""Token pieces are exact, and packed sequences are gapless and few."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormgrid.llm.packing import pack, plan_packing
from stormgrid.llm.tokens import tokenize

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_join_to_the_tokenizers_ids(spark):
    texts = ["The storm, the STORM. Isn't over", "É à Straße. İx ΑΣ, Σ.\x1cq　r 12,5 <|endoftext|>x", "", None, " \n", "wind " * 3000, "é é , . ,."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    own = Tokenizer.from_file(FILE)
    found: dict = {}
    for r in tokenize(docs, FILE, piece_tokens=1000, end_id=1).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4) and r.start == 1000 * r.piece
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_plans_place_every_piece_and_come_close_to_the_bound():
    rng = np.random.default_rng(1)
    for capacity, lengths, spare in ((4096, np.clip(rng.lognormal(6, 1.1, 20_000).astype(int), 1, 4096), 1.002), (100, rng.integers(1, 101, 3000), 1.06), (10, np.array([10, 1]), 1)):
        counts = np.bincount(lengths, minlength=capacity + 1)
        runs = plan_packing(counts)
        assert (np.bincount(runs[:, 0], runs[:, 2], capacity + 1) == counts).all()
        assert runs[:, 3].max() + 1 <= -(-lengths.sum() // capacity) * spare + 1


def test_packed_sequences_are_gapless(spark):
    rng = np.random.default_rng(2)
    rows = [(i // 3, i % 3, int(n), "same") for i, n in enumerate(rng.choice([7, 7, 7, 7, 30, 64, 100], 6000))] + [(0, 0, 5, "same")] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, rank string")
    placed = pack(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == len(rows) and list(placed.columns) == ["doc_id", "piece", "length", "rank", "sequence_id", "offset"]
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 100
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 100 * 1.04 + 1
    assert pack(pieces.filter(F.lit(False)), 100).count() == 0
