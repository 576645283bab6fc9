"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts each word into the vocabulary pieces with the best
total score. For a count only the best score and its number of pieces are
carried along the word: an Aho-Corasick automaton lists the pieces that end at
each character, and the best way to reach their start is already known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tidelog.llm.batches import read_in_small_batches
from tidelog.llm.wordcache import WordCache

SPACE = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def rank_scores(pieces: Sequence[str]) -> list[tuple[str, float]]:
    """Scores for pieces in order of frequency: the logarithm of their share by Zipf's law."""
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return [(piece, -math.log(i + 1) - total) for i, piece in enumerate(pieces)]


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """Text pieces of a sentencepiece file, most frequent first, with scores by rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    return rank_scores([model.id_to_piece(i) for i in ids])


class PieceCounter:
    """Counts the pieces of words.

    Ties go to the longer last piece, and an unknown character is taken only
    where no one-character piece is in the vocabulary; it counts one piece for
    each of its UTF-8 bytes. These are the rules of the usual implementations.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        best = [0.0] + [-math.inf] * len(word)
        pieces = [0] * (len(word) + 1)
        reached = 0

        def pass_unknown(to: int) -> None:
            """Settle the characters up to ``to`` that no piece of one character covers."""
            for at in range(reached, to):
                if word[at] not in self.single and best[at] + self.unknown > best[at + 1]:
                    best[at + 1] = best[at] + self.unknown
                    pieces[at + 1] = pieces[at] + len(word[at].encode("utf-8", "surrogatepass"))

        # Matches come by their end, the longest first.
        for last, (length, score) in self.automaton.iter(word):
            if last > reached:
                pass_unknown(last)
                reached = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], pieces[last + 1] = best[start] + score, pieces[start] + 1
        pass_unknown(len(word))
        return pieces[-1]


def count_tokens(
    docs: DataFrame,
    vocabulary: Sequence[tuple[str, float]],
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokens of each text: the id column, ``n_words`` and ``n_tokens``.

    ``vocabulary`` has pieces and scores; ``\\u2581`` stands for a space and
    starts each word, the first one included. A null or empty text has no
    tokens. Repeated rows are counted each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    read_in_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(shared.value)
        cache = WordCache(lambda word: counter.count(SPACE + word))
        for batch in batches:
            totals = []
            for whole in batch["text"]:
                marked = (whole or "").replace(" ", SPACE)
                words = marked.removeprefix(SPACE).split(SPACE) if marked else []
                totals.append((len(words), sum(cache.values_of(words))))
            counts = pd.DataFrame(totals, columns=["n_words", "n_tokens"])
            yield counts.assign(id=batch["id"].to_numpy())[["id", "n_words", "n_tokens"]]

    return (
        docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
        .mapInPandas(count, f"id {id_type}, n_words long, n_tokens long")
        .withColumnRenamed("id", id_col)
    )
