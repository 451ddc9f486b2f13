"""Language of whole texts by cross-parsing against labelled text of each language.

A suffix automaton of some labelled text recognises every passage of it. Reading a new text
through the automaton cuts it greedily into the longest passages that the labelled text
also has. The fewer such phrases a text needs, the closer it is to the language. A phrase
costs log2(size of the labelled text) bits, which makes languages with unequal amounts of
labelled text comparable, and the language with the smallest total wins.

Texts are read in blocks of fixed length, each starting a new phrase. That lets numpy step
thousands of blocks through the automata at once, and costs all languages the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.samples import labelled_sample
from stormgrid.llm.texts import flat, with_text_columns

DOCS_PER_LANGUAGE = 40  # bound on the documents sampled for each language
BLOCK = 512
UNKNOWN = "und"


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """For each state of the automaton of all passages of `symbols`, the state that each symbol leads to."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


@dataclass
class Parser:
    """A suffix automaton that numpy steps through, for many texts at once.

    Most states have a single way on, stored as its symbol and state. The others have a row of
    `table`, which gives (next state) * 2 + (1 if a phrase ended) for each symbol. A symbol that no
    passage continues with ends the phrase and begins the next one; row 0 does that for the states
    with a single way. The extra symbol `size` marks padding, which ends nothing.
    """

    symbol: np.ndarray
    following: np.ndarray
    row: np.ndarray
    table: np.ndarray
    bits: float  # what a phrase costs

    @staticmethod
    def of(symbols: np.ndarray, size: int) -> Parser:
        step = suffix_automaton(symbols)
        symbol, following, row = np.full(len(step), -1, np.int16), np.zeros(len(step), np.int32), np.zeros(len(step), np.int32)
        fail = np.ones(size + 1, np.int32)
        for c, to in step[0].items():
            fail[c] = to * 2 + 1
        fail[size] = 0
        rows = [fail]
        for state, ways in enumerate(step):
            if len(ways) == 1:
                (symbol[state], to), = ways.items()
                following[state] = to * 2
            elif ways:
                row[state] = len(rows) * (size + 1)
                rows.append(own := fail.copy())
                own[list(ways)] = np.array(list(ways.values()), np.int32) * 2
        return Parser(symbol, following, row, np.concatenate(rows), float(np.log2(len(symbols) + 1)))

    def phrases(self, read: np.ndarray) -> np.ndarray:
        """Phrases of the text in each column of `read`."""
        at, phrases = np.zeros(read.shape[1], np.int32), np.ones(read.shape[1], np.int32)
        for symbol in read:
            to = np.where(self.symbol[at] == symbol, self.following[at], self.table[self.row[at] + symbol])
            phrases += to & 1
            at = to >> 1
        return phrases


def _normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with every ASCII character that is not a letter as a space."""
    data, starts, ends = flat(pc.utf8_lower(texts))
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [i if chr(i).isalpha() else 32 for i in range(128)]
    return table[data], starts, ends


def parsers(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Parser], int]:
    """The symbol of each byte, a parser for each language's labelled text, and the number of symbols."""
    normal = [_normal(pa.array([text]))[0] for _, text in samples]
    known = np.unique(np.concatenate(normal)) if normal else np.zeros(0, np.uint8)
    symbol = np.full(256, len(known), np.int32)  # one symbol for all bytes that no sample has
    symbol[known] = np.arange(len(known))
    size = len(known) + 1
    return symbol, [Parser.of(symbol[x], size) for x in normal], size


def phrase_bits(texts: pa.Array, symbol: np.ndarray, languages: list[Parser], size: int) -> np.ndarray:
    """Bits that each text needs in each language (rows: texts, columns: `languages`)."""
    data, starts, ends = _normal(texts)
    blocks = -(-(ends - starts) // BLOCK)
    text = np.repeat(np.arange(len(starts)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = starts[text] + nth * BLOCK
    size_of = np.minimum(ends[text] - begin, BLOCK)
    out = np.zeros((len(starts), len(languages)))
    order = np.argsort(-size_of, kind="stable")
    for lanes in np.array_split(order, max(1, len(order) // 4096)) if len(order) else []:
        longest = int(size_of[lanes[0]])
        place = begin[lanes][None, :] + np.arange(longest)[:, None]
        inside = np.arange(longest)[:, None] < size_of[lanes][None, :]
        read = np.where(inside, symbol[data[np.minimum(place, len(data) - 1)]], size).astype(np.int32)
        for k, parser in enumerate(languages):
            out[:, k] += np.bincount(text[lanes], parser.phrases(read), len(starts)) * parser.bits
    return out


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; digits in other forms, such as a superscript 2, are none."""
    return any(map(str.isalpha, text or ""))


def language_samples(documents: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, seed: int = 3) -> tuple[tuple[str, str], ...]:
    """Labelled text of each language: the whole texts of about `docs_per_language` documents.

    `documents` needs `doc_id`, `text` and `lang`; rows where one of them is null take no part.
    """
    usable = documents.select("doc_id", "text", "lang").filter("doc_id is not null and text is not null and lang is not null")
    rows = labelled_sample(usable, "lang", "doc_id", docs_per_language, seed).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        if has_letter(row["text"]):
            found.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(texts)) for lang, texts in sorted(found.items()))


def identify_language(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """`documents` with `lang_pred` and `score`, each from its whole text.

    `score` is the winner's share when each language weighs 2**-bits. A text that is null or
    has no letter is `und` with score 0, and so is every text when `samples` is empty. Ties go
    to the language that sorts first. Repeated rows are judged each, and columns with the
    names of the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parsers(samples))  # grows with the sample, not with the documents
    names = np.array([lang for lang, _ in samples] + [UNKNOWN], dtype=object)

    def judge(texts: pa.Array) -> list[pa.Array]:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        lettered = np.array([has_letter(t) for t in texts.to_pylist()], bool)
        if len(names) > 1 and lettered.any():
            bits = phrase_bits(texts, *shared.value)
            share = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            best, score = np.where(lettered, bits.argmin(1), best), np.where(lettered, share, 0.0)
        return [pa.array(names[best], pa.string()), pa.array(score, pa.float64())]

    return with_text_columns(documents, judge, "lang_pred string, score double")
