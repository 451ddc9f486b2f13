"""Phrases whose words occur together more often than chance has it, found by Rabin-Karp fingerprints.

Running sums of a polynomial over the bytes give the fingerprint of any run of words as a
difference of two sums. Phrases are counted length by length, since a frequent phrase has only
frequent parts:

1. Tasks count the fingerprints of all runs of words whose parts passed the length before and send
   them, sorted and without their common leading bits, to the owners of ranges of fingerprints, where
   they are added up. The frequent ones are marked in a filter of fixed size.
2. Once all lengths are known, each task keeps a pointer to one occurrence of each marked
   fingerprint, compares the bytes of every other occurrence with it, and spells out the phrase.
3. A shuffle by the phrases themselves gives their exact counts. Colliding fingerprints can only
   let rare phrases through to here, where they are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.llm.shingles import BASE, mix
from stormgrid.session import materialize

FILTER_BITS = 27  # the filter has 2**FILTER_BITS marks (16 MB); a fuller one only lets more rare phrases through
WINDOW_BYTES = 1_000_000  # text handled at a time, cut between pieces
PRINT_BITS = 40  # of a fingerprint that are counted; equal ones are told apart by their text later
LOW_BITS = 29  # of them that are sent for each fingerprint; the others name its owner, one of 2048
TALLY = 1_000_000  # fingerprints that a task adds up before it sends them on
SPAN_BYTES = 2_000_000  # bytes of phrases compared at a time
LANGUAGE_PARTS = 64  # of a language's phrases, ranked apart before its best are ranked together
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)  # ends a piece
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()  # ends a word
_GAP[[9, 32]] = True
UNKNOWN = "und"


class _Words:
    """The words of some text, end to end with one space after each, and the polynomial's running sums."""

    def __init__(self, data: np.ndarray, language: str):
        gap = _GAP[data]
        start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        self.piece = np.cumsum(_BREAK[data])[start]
        kept = ~gap
        kept[1:] |= gap[1:] & ~gap[:-1]
        self.data = np.where(gap, 32, _LOWER[data])[kept]
        self.end = np.flatnonzero(self.data == 32)
        self.start = np.concatenate((np.zeros(1, np.int64), self.end[:-1] + 1))[: len(self.end)]
        power = np.full(len(self.data) + 1, BASE, np.uint64)
        power[0] = 1
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((self.data + np.uint64(1)) * np.multiply.accumulate(power)[:-1], dtype=np.uint64)))
        power[1:] = pow(BASE, -1, 1 << 64)
        self._back = np.multiply.accumulate(power)
        self._seed = np.uint64(int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little"))

    def runs(self, n: int) -> np.ndarray:
        """First words of all runs of n words within a piece."""
        first = np.arange(max(0, len(self.end) - n + 1))
        return first[self.piece[first] == self.piece[first + n - 1]]

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        """Of the runs of n words that begin at the words `first`."""
        a, b = self.start[first], self.end[first + n - 1]
        return mix((self._sums[b] - self._sums[a]) * self._back[a] ^ self._seed)

    def differ(self, first: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
        """Whether runs of n words have other bytes than the runs at `other`."""
        a, b = self.start[first], self.start[other]
        size = self.end[first + n - 1] - a
        out = size != self.end[other + n - 1] - b
        ends = np.cumsum(size)
        for part in np.split(np.arange(len(first)), np.searchsorted(ends, np.arange(SPAN_BYTES, ends[-1] if len(ends) else 0, SPAN_BYTES))):
            part = part[~out[part] & (a[part] != b[part])]
            owner = np.repeat(part, size[part])
            at = np.arange(len(owner)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
            out[owner[self.data[a[owner] + at] != self.data[b[owner] + at]]] = True
        return out

    def texts(self, first: np.ndarray, n: int) -> pa.StringArray:
        """The runs of n words that begin at the words `first`, copied together and not one by one."""
        size = self.end[first + n - 1] - self.start[first]
        ends = np.append(0, np.cumsum(size))
        at = np.arange(ends[-1]) + np.repeat(self.start[first] - ends[:-1], size)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(self.data[at]))


def _windows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, _Words]]:
    """Each language's texts in windows of about `size` bytes that end between two pieces."""
    languages = np.array([x if x is not None else UNKNOWN for x in batch.column("lang").to_pylist()], object)
    for language in sorted(set(languages)):
        texts = batch.column("text").filter(pa.array(languages == language)).to_pylist()
        data = np.frombuffer(("\n" + "\n".join(x or "" for x in texts) + "\n").encode(), np.uint8)
        breaks = np.flatnonzero(_BREAK[data])
        at = 0
        while at < len(data) - 1:
            end = breaks[min(np.searchsorted(breaks, at + size), len(breaks) - 1)]
            yield language, _Words(data[at : end + 1], language)
            at = end


def _marked(marks: np.ndarray | None, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the filter has each fingerprint; without a filter all pass."""
    if marks is None:
        return np.ones(len(fingerprints), bool)
    slot = fingerprints >> np.uint64(65 - (64 * len(marks)).bit_length())
    return (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _candidates(words: _Words, n: int, marks: np.ndarray | None) -> np.ndarray:
    """Runs of n words whose first and last n - 1 words passed the filter of that length."""
    first = words.runs(n)
    if n > 1:
        first = first[_marked(marks, words.fingerprints(first, n - 1))]
        first = first[_marked(marks, words.fingerprints(first + 1, n - 1))]
    return first


def _frequent(documents: DataFrame, n: int, least: int, before: Broadcast | None) -> np.ndarray:
    """The filter of runs of n words that occur `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = None if before is None else before.value
        tally, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for _, words in _windows(batch, WINDOW_BYTES):
                found = words.fingerprints(_candidates(words, n, marks), n) >> np.uint64(64 - PRINT_BITS)
                tally.append(np.unique(found, return_counts=True))
                size += len(tally[-1][0])
                if size >= TALLY:
                    tally = [added_up(tally)]
                    size = len(tally[0][0])
                    if size >= TALLY // 2:
                        yield sent(*tally[0])
                        tally, size = [], 0
        if size:
            yield sent(*added_up(tally))

    def added_up(tally: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        prints, counts = (np.concatenate(x) for x in zip(*tally))
        order = np.argsort(prints)
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
        return prints[first], np.add.reduceat(counts, first)

    def sent(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """One row for each owner of a range of fingerprints. What exceeds `least` makes no difference."""
        owner = (prints >> np.uint64(LOW_BITS)).astype(np.int32)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = pa.array(np.append(first, len(owner)).astype(np.int32))
        low = (prints & np.uint64((1 << LOW_BITS) - 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (low, np.minimum(counts, least).astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(owner[first]), *lists], ["owner", "low", "times"])

    # Grouped by owner too, the fingerprints are added up where their owner is, without another shuffle.
    messages = documents.mapInArrow(count, "owner int, low array<int>, times array<int>").repartition("owner")
    totals = messages.select("owner", F.inline(F.arrays_zip("low", "times"))).groupBy("owner", "low").agg(F.sum("times").alias("times"))
    totals = totals.withColumn("fingerprint", F.shiftleft(F.col("owner").cast("long"), LOW_BITS) + F.col("low"))
    slot = F.shiftrightunsigned("fingerprint", PRINT_BITS - FILTER_BITS)
    mark = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = totals.filter(F.col("times") >= least).select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(mark).alias("marks"))
    found = found.toArrow()  # at most as many rows as the filter has 64-bit words
    marks = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    marks[found.column("place").to_numpy()] = found.column("marks").to_numpy().view(np.uint64)
    return marks


def frequent_phrases(documents: DataFrame, most_words: int, least: int) -> DataFrame:
    """`lang`, `phrase`, `words` and `times` of every run of up to `most_words` words that occurs `least` times or more.

    Words have A-Z in lower case and are joined by single spaces. A run never crosses a line break
    or one of `.,;:!?`. Every language counts on its own; null counts as the language `und`. A row
    with 0 words and an empty phrase has the number of all words of a language, and each language
    with a word has one. Null and empty texts have no words.
    """
    texts = documents.select("lang", "text")
    context, filters, marks = documents.sparkSession.sparkContext, [], None
    for n in range(1, most_words + 1):
        marks = context.broadcast(_frequent(texts, n, least, marks))
        filters.append(marks)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, words in _windows(batch, WINDOW_BYTES):
                phrases, counts = [pa.array([""])], [[len(words.end)]]
                for n, own in enumerate(filters, 1):
                    first = _candidates(words, n, filters[n - 2].value if n > 1 else None)
                    prints = words.fingerprints(first, n)
                    kept = _marked(own.value, prints)
                    first, prints = first[kept], prints[kept]
                    _, pointer, place = np.unique(prints, return_index=True, return_inverse=True)
                    other = words.differ(first, first[pointer[place]], n)
                    times = np.bincount(place[~other], minlength=len(pointer))
                    phrases += words.texts(first[pointer], n), words.texts(first[other], n)  # the others are collisions
                    counts += times, np.ones(np.count_nonzero(other), np.int64)
                key = pc.binary_join_element_wise(language, pa.concat_arrays(phrases), "\n")  # no phrase has a line break
                yield pa.RecordBatch.from_arrays([key, pa.array(np.concatenate(counts), pa.int64())], ["key", "times"])

    # Language and phrase are one short key while they are shuffled.
    found = texts.mapInArrow(spell_out, "key string, times long").groupBy("key").agg(F.sum("times").alias("times"))
    phrase = F.substring_index("key", "\n", -1)
    language = F.substring(F.col("key"), F.lit(1), F.length("key") - F.length(phrase) - 1)
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    found = found.select(language.alias("lang"), phrase.alias("phrase"), words.alias("words"), "times")
    return found.filter((F.col("times") >= least) | (F.col("words") == 0) & (F.col("times") > 0))


def collocations(documents: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase has 2 to `most_words` words and occurs `a` times, at least `least`. Cut in two, its parts
    occur `l` and `r` times, and the cut scores floor(1,000,000 a a / (l r)); the lowest-scoring cut
    counts, and of equal ones the first. A phrase inside a longer one is left out if the longer one has
    at least `covered_percent` of its occurrences. Equal scores are ordered by `a`, then by the
    phrase's bytes. `n` is the number of words of the language. See `frequent_phrases` for what
    counts as a word and how nulls and empty tables are handled.
    """
    counted = materialize(frequent_phrases(documents, most_words, least), "collocations")
    words = F.split("phrase", " ")
    phrases = counted.filter("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))

    def joined(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    # The parts alone are shuffled; they make up the phrase again.
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "a", "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.filter("words > 0").select("lang", F.col("phrase").alias(side), F.col("times").alias(times)), ["lang", side])
    score = F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(38, 0)) * r)")
    best = cuts.groupBy("lang", F.concat_ws(" ", "left", "right").alias("phrase"), "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # Every shorter phrase inside a phrase, with the highest count of one that has it.
    inner = phrases.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", joined(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    # The first of each part of a language are found apart, so that no task sorts a whole language.
    ranked = kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(LANGUAGE_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("best.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counted.filter("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
