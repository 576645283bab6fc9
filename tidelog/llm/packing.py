"""Packing tokenised documents into sequences of fixed length.

Each task tokenises its documents and places them at once, with a fixed number
of open sequences (bounded-space online best fit). A document goes to the
fullest open sequence that has room. When none has room and no more may be
opened, the fullest is closed. Nothing is shuffled and no text is held back.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from string import punctuation

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidelog.llm.batches import read_in_small_batches
from tidelog.llm.wordcache import WordCache

CAPACITY = 4096
OPEN_SEQUENCES = 1024
LATIN_LETTERS = [c for c in map(chr, range(0x250)) if c.isalpha()]


class OpenSequences:
    """Open sequences by free space; bit f of ``sizes`` is set when one has f tokens free."""

    def __init__(self, capacity: int = CAPACITY, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.sizes, self.by_free = 0, {}
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and their offset in it."""
        room = self.sizes >> length
        if room:
            free = length + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.limit:
                self._take((self.sizes & -self.sizes).bit_length() - 1)
            free, sequence = self.capacity, self.opened
            self.opened += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


@cache
def word_token_ids(path: str) -> WordCache:
    """Token ids of words as little-endian 32-bit integers, by the tokenizer file at ``path``.

    A Python worker remembers words from one task to the next.
    """
    # Tasks already use every core; threads of their own would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    to_model, letters = tokenizer.model.tokenize, letters_as_read(tokenizer)

    def encode_any(text: str) -> bytes:
        return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    marks = lru_cache(10_000)(encode_any)

    def encode(word: str) -> bytes:
        stem = word.rstrip(punctuation)
        try:
            read = "".join(map(letters.__getitem__, stem))
        except KeyError:
            read = ""
        if not read:
            return encode_any(word)
        # The model alone takes a third of the time.
        ids = array("I", [x.id for x in to_model(read)]).tobytes()
        return ids + marks(word[len(stem) :]) if len(stem) < len(word) else ids

    return WordCache(encode)


def letters_as_read(tokenizer) -> dict[str, str]:
    """What the model reads for each Latin letter, such as a lower-case one or a symbol for each byte.

    Empty if the tokenizer does not keep a word of such letters whole and apart from marks that follow it.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def pieces(text: str) -> list[str]:
        return [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    # A letter that falls apart, as a dotted capital I may, is left to the tokenizer.
    letters = {c: found[0] for c in LATIN_LETTERS if len(found := pieces(c)) == 1}
    return letters if pieces("".join(letters) + punctuation) == ["".join(letters.values()), punctuation] else {}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = 1,
    open_sequences: int = OPEN_SEQUENCES,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``. Only a document longer
    than ``capacity`` is cut, into pieces of that length and a rest. One row per
    piece: the id column, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``sequence_id`` and ``offset`` (its place there, gapless from 0).

    A null text counts as empty and takes one token. Repeated rows are packed
    each. The tokenizer must not join characters across spaces or line ends,
    as those that split words first do not: words are then tokenised one by one
    and remembered. Ids of sequences are unique over all tasks.
    """
    read_in_small_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_token_ids(tokenizer_path)
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, whole in zip(batch["id"], batch["text"], strict=True):
                ids = b"".join(words.values_of((whole or "").replace("\n", " ").split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    sequence, offset = bins.place(len(part) // 4)
                    rows.append((doc, piece, at // 4, len(part) // 4, part, first + sequence, offset))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    packed = docs.select(docs[id_col].alias("id"), docs[text].alias("text")).mapInPandas(
        pack, f"id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)
