"""Toxicity of whole texts from averaged subword embeddings and a linear softmax.

A text is cut into windows of a few words. A window is the average of the embeddings of its
character n-grams, and a softmax layer over that average gives its toxicity, so a misspelt
or inflected form of a known word scores by the n-grams they share. A text is as toxic as
its most toxic window: a few bad words count the same in a short and in a long text.

Embeddings and softmax are trained together in numpy on a bounded sample of labelled
documents. Labels belong to documents and not to windows, so training alternates between
picking the windows that carry a toxic document's label and fitting the model to them.
For scoring, the layer is folded into the embeddings: one number for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.samples import labelled_sample
from stormgrid.llm.texts import flat, slices, with_text_columns

GRAMS = (3, 4, 5, 6)  # lengths of the n-grams in bytes, with the separators at a word's ends
BUCKET_BITS = 18  # n-grams share 2**18 embeddings by hash
WINDOW_WORDS = 12
LEAST_GRAMS = 100  # a window with fewer n-grams is averaged as if it had so many
DOCS_PER_LABEL = 1000  # bound on the documents sampled for training, for each label
BLOCK = 50_000  # windows whose n-grams are weighed at once in training
DIMENSIONS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """`weights`: contribution of each n-gram bucket; a document's log-odds are
    `slope` * (its highest window average) + `offset`."""

    weights: np.ndarray
    slope: float
    offset: float


def _separators(data: np.ndarray) -> np.ndarray:
    """True for bytes that end a word: ASCII characters other than letters and digits."""
    table = np.zeros(256, bool)
    table[:128] = [not chr(i).isalnum() for i in range(128)]
    return table[data]


def _words(data: np.ndarray, gap: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each word (with the separator before it), its text, and whether it only repeats the word before it."""
    word = np.flatnonzero(~gap[1:] & gap[:-1])
    text = np.searchsorted(starts, word + 1, "right") - 1
    if not len(word):
        return word, text, np.zeros(0, bool)
    pair = data[:-1].astype(np.uint32) * np.uint32(257) + data[1:]
    pair[gap[1:]] = 0  # the last letter stands with the one before it
    pair ^= pair >> np.uint32(7)
    key = np.add.reduceat(pair * pair * np.uint32(0x85EBCA6B), word)
    same = np.concatenate(([False], (key[1:] == key[:-1]) & (text[1:] == text[:-1])))
    return word, text, same


def _grams(data: np.ndarray, gap: np.ndarray, keep: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the bucket of the n-gram starting at each byte, and whether it counts:
    it lies within one word and its start is kept."""
    h, within = data.astype(np.uint32), keep[:-1]
    for n in range(2, max(GRAMS) + 1):
        h = h[:-1] * np.uint32(0x01000193) + data[n - 1 :]
        if n > 2:
            within = within[:-1] & ~gap[n - 2 : len(gap) - 1]
        if n in GRAMS:
            yield (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), within


def _kept(size: int, word: np.ndarray, same: np.ndarray) -> np.ndarray:
    """For each byte, whether its word counts; a word said many times over in a row counts once."""
    keep = np.zeros(size, bool)
    if len(word):
        keep[word[0] :] = np.repeat(~same, np.diff(word, append=size))
    return keep


def _windows(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of each window of WINDOW_WORDS words; no window spans two texts."""
    nth = np.arange(len(word)) - np.searchsorted(text, text)
    return word[nth % WINDOW_WORDS == 0], text[nth % WINDOW_WORDS == 0]


def _highest(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The highest window average of each text; 0 for a text without words."""
    data, starts, _ = flat(pc.utf8_lower(texts), gap=2)
    gap = _separators(data)
    word, text, same = _words(data, gap, starts)
    out = np.zeros(len(texts))
    if not len(word):
        return out
    total, count = np.zeros(len(data), np.float32), np.zeros(len(data), np.float32)
    for bucket, counts in _grams(data, gap, _kept(len(data), word, same)):
        total[: len(bucket)] += weights[bucket] * counts
        count[: len(bucket)] += counts
    at, text = _windows(word, text)
    mean = np.add.reduceat(total, at) / np.maximum(np.add.reduceat(count, at), LEAST_GRAMS)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    out[text[first]] = np.maximum.reduceat(mean, first)
    return out


def _softmax_layer(grams, lengths, toxic, emb, layer, bias, rng, epochs=4, batch=512, rate=0.5):
    """Gradient descent on the embeddings and the softmax layer together; `grams` holds the windows' buckets end to end."""
    ends = np.cumsum(lengths)
    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for some in np.array_split(order, max(1, len(order) // batch)):
            idx = np.concatenate([grams[ends[i] - lengths[i] : ends[i]] for i in some])
            owner, size = np.repeat(np.arange(len(some)), lengths[some]), np.maximum(lengths[some], LEAST_GRAMS)[:, None]
            mean = np.stack([np.bincount(owner, emb[idx, d], len(some)) for d in range(emb.shape[1])], 1) / size
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(some)), toxic[some]] -= 1
            back = p @ layer.T / size
            layer -= rate * mean.T @ p / len(some)
            bias -= rate * p.mean(0)
            for d in range(emb.shape[1]):
                emb[:, d] -= rate * np.bincount(idx, back[owner, d], len(emb))
    return emb, layer, bias


def _window_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all windows' n-grams end to end, the number each window has, and its text."""
    data, starts, _ = flat(pc.utf8_lower(texts), gap=2)
    gap = _separators(data)
    word, text, same = _words(data, gap, starts)
    if not len(word):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), text
    at, text = _windows(word, text)
    # All n-grams in order of where they start, so those of a window lie side by side.
    grid = np.full((len(data), len(GRAMS)), -1, np.int32)
    for k, (bucket, counts) in enumerate(_grams(data, gap, _kept(len(data), word, same))):
        grid[: len(bucket), k] = np.where(counts, bucket.astype(np.int32), -1)
    lengths = np.add.reduceat((grid >= 0).sum(1), at)
    bucket = grid[at[0] :].ravel()
    return bucket[bucket >= 0], lengths, text


def _window_means(weights: np.ndarray, bucket: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The average weight of each window, a block of windows at a time."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    total = np.zeros(len(lengths))
    for low in range(0, len(lengths), BLOCK):
        some = ends[low : low + BLOCK + 1]
        sums = np.concatenate(([0.0], np.cumsum(weights[bucket[some[0] : some[-1]]])))
        total[low : low + BLOCK] = np.diff(sums[some - some[0]])
    return total / np.maximum(lengths, LEAST_GRAMS)


def _typical(weights: np.ndarray, bucket: np.ndarray, lengths: np.ndarray) -> float:
    """The average weight of all n-grams of the windows."""
    return float(np.sum(_window_means(weights, bucket, lengths) * np.maximum(lengths, LEAST_GRAMS)) / max(1, lengths.sum()))


def train(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Fit the model to labelled texts. With only one label present, every text gets that label's share."""
    rng = np.random.default_rng(seed)
    label = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 4.0 if 1 in toxic else -4.0)
    blocks = [part.column("text") for part in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text")]
    first = np.cumsum([0] + [len(block) for block in blocks])
    parts = [_window_grams(block) for block in blocks]
    bucket, lengths = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    text = np.concatenate([part[2] + start for part, start in zip(parts, first)])
    del parts
    if not len(lengths):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 0.0)
    ends = np.cumsum(lengths)

    # Windows of toxic documents start out ranked by how much more toxic documents use their n-grams.
    counts = np.ones((2, 1 << BUCKET_BITS))
    of_text = np.searchsorted(text, np.arange(len(texts) + 1))
    bounds = np.concatenate(([0], ends))[of_text]
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        counts[label[k], np.unique(bucket[a:b])] += 1
    weights = np.log(counts[1] / (np.sum(label == 1) + 2)) - np.log(counts[0] / (np.sum(label == 0) + 2))
    weights[counts.sum(0) < 5] = 0

    emb = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    kind = label[text]
    for _ in range(3):
        mean = _window_means(weights, bucket, lengths)
        rank = np.lexsort((-mean, text))
        place = np.empty(len(lengths), np.int64)
        place[rank] = np.arange(len(lengths)) - np.searchsorted(text, text[rank])
        # The two highest windows of each document, and as many others of clean documents.
        use = np.flatnonzero((lengths > 0) & ((place < 2) | (kind == 0) & (rng.random(len(lengths)) < 2 * len(texts) / len(lengths))))
        grams = np.concatenate([bucket[ends[i] - lengths[i] : ends[i]] for i in use])
        emb, layer, bias = _softmax_layer(grams, lengths[use], kind[use], emb, layer, bias, rng, rate=2.0)
        weights = emb @ (layer[:, 1] - layer[:, 0])
    # What a short window or an empty text lacks counts as 0, so 0 has to stand for ordinary clean text.
    clean = kind == 0
    weights = (weights - _typical(weights, bucket[np.repeat(clean, lengths)], lengths[clean])).astype(np.float32)
    high = np.concatenate([_highest(weights, block) for block in blocks])
    slope, offset = _logistic(high, label)
    return ToxicityModel(weights, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly ridged logistic regression of `y` on `x`, by Newton's method."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.diag([0.05, 1e-3]), a.T @ (p - y) + np.array([0.05, 1e-3]) * w)
        w -= np.clip(step, -5, 5)
    return float(w[0] / scale), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL, seed: int = 7) -> ToxicityModel:
    """Train on the whole texts of a sample of the labelled documents.

    `documents` needs `doc_id` and `text`, `labels` needs `doc_id` and `toxic`; documents
    without a label, a text or an id take no part, and equal texts count once.
    """
    marks = labelled_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", "doc_id", docs_per_label, seed)
    rows = (
        documents.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(marks), "doc_id")  # at most about two labels' samples
        .select("text", "toxic")
        .toPandas()
        .drop_duplicates("text")
        .sort_values("text")
    )
    return train(rows["text"].tolist(), rows["toxic"].tolist(), seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with `score` (0 to 1), each from its whole text.

    Null and empty texts get the score of a text without any known n-gram. Repeated rows are
    scored each, and a column named `score` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # fixed size: one number for each bucket

    def score(texts: pa.Array) -> list[pa.Array]:
        odds = shared.value.slope * _highest(shared.value.weights, texts) + shared.value.offset
        return [pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))), pa.float64())]

    return with_text_columns(documents, score, "score double")
