"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stormgrid.llm.texts import slices

# Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on
# for the bytes that aren't printable in Latin-1, in their order.
UNPRINTABLE = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(UNPRINTABLE)}

WORDS_KEPT = 200_000  # bound on the words whose ids a Python worker remembers, some 30 MB


class WordTokenizer(dict):
    """Ids of words by a tokenizer that ignores case, drops white space and splits words from punctuation,
    with a byte-level vocabulary.

    Such a tokenizer gives a text the ids of its words in turn, so a word is encoded when it
    first comes up and looked up after that. Pickled, it is its definition alone: as the value of
    a broadcast, a Python worker keeps its words as long as tasks use the broadcast.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._definition = definition
        tokenizer = Tokenizer.from_str(definition)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize

    def __reduce__(self):
        return WordTokenizer, (self._definition,)

    def __missing__(self, word: str) -> bytes:
        core, mark = (word[:-1], word[-1]) if word[-1] in ",." else (word, "")
        # Lower case of these two letters depends on their neighbours or takes two characters.
        low = core.lower() if core.isalpha() and "Σ" not in core and "İ" not in core else ""
        if low and (mark or low != word):
            found = self[low] + self[mark]
        elif low and is_normalized("NFC", low):  # letters alone go straight to the merges
            found = array("I", [part.id for part in self._merge(low.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        else:
            found = array("I", self._encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Unsigned 32-bit ids of each text in the machine's (little-endian) order; none for a null text."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self[""] = b""
        return [b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) for text in texts]


def _shared_tokenizer(documents: DataFrame, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as f:  # read here: executors need not have the file
        return documents.sparkSession.sparkContext.broadcast(WordTokenizer(f.read()))


def count_tokens(documents: DataFrame, tokenizer_file: str, name: str) -> DataFrame:
    """`documents` with the number of tokens of each text as the column `name`, in place of `text`.

    Null and empty texts have none.
    """
    shared = _shared_tokenizer(documents, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for whole in batches:
            for batch in slices(whole, "text"):
                sizes = [len(ids) // 4 for ids in words.ids(batch.column("text").to_pylist())]
                yield batch.drop_columns(["text"]).append_column(name, pa.array(sizes, pa.int64()))

    return documents.mapInArrow(count, StructType([f for f in documents.schema if f.name != "text"] + [StructField(name, LongType())]))


def tokenize(documents: DataFrame, tokenizer_file: str, piece_tokens: int, end_id: int) -> DataFrame:
    """The token ids of every document, cut into pieces of at most `piece_tokens`.

    Returns `doc_id`, `piece` (from 0), `start` (ids of the document before the piece),
    `length` and `ids` (unsigned 32-bit little-endian). `end_id` closes every document, so a
    null or empty text is one piece with that id alone. Repeated rows are cut each.
    """
    shared = _shared_tokenizer(documents, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * piece_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = [
                    (doc, at // size, at // 4, min(size, len(ids) - at) // 4, ids[at : at + size])
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), (x + end for x in words.ids(batch.column("text").to_pylist())))
                    for at in range(0, len(ids), size)
                ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"]
                )

    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
