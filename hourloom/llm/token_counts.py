"""Token counts under a unigram vocabulary, without building the tokens.

A text falls into words at its spaces, each with the space mark in front.
For every word an Aho-Corasick automaton lists the vocabulary pieces that
end at each character, and dynamic programming carries the best score and
its number of pieces.  Ties go to the piece that starts first, as in the
tokenizers that use such vocabularies; a character no piece covers counts
as its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
#: Longer words, as in text without spaces, are not kept.
CACHED_WORDS, CACHED_LENGTH = 400_000, 64


@lru_cache(maxsize=1)
def unigram_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces and log probabilities of a sentencepiece vocabulary file.

    A unigram model's own scores are taken.  Other files hold merge ranks,
    whole numbers, in their place; there a piece's probability falls with
    its rank as words' frequencies do.  Control and byte pieces never match
    text and are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    numbers = [i for i in range(model.vocab_size()) if not any(kind(i) for kind in special)]
    scores = [model.get_score(i) for i in numbers]
    if all(score.is_integer() for score in scores):
        scores = [-math.log(rank + 2) for rank in range(len(scores))]
    return dict(zip(map(model.id_to_piece, numbers), scores, strict=True))


class WordCounts(dict):
    """The number of pieces of each word, by best score."""

    def __init__(self, vocabulary: dict[str, float]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - 10
        self.known = {piece for piece in vocabulary if len(piece) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        marked = SPACE + word
        best, count = [0.0] + [-math.inf] * len(marked), [0] * (len(marked) + 1)
        ends, done = self.pieces.iter(marked), 0

        def close(upto: int) -> None:
            """Reach the characters up to ``upto`` that no piece ends at, or that none covers alone."""
            nonlocal done
            while done < upto:
                letter = marked[done]
                score = best[done] + self.unknown
                if letter not in self.known and score > best[done + 1]:
                    best[done + 1], count[done + 1] = score, count[done] + len(letter.encode())
                done += 1

        for last, (length, score) in ends:
            close(last)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], count[last + 1] = best[start] + score, count[start] + 1
        close(len(marked))
        if len(word) <= CACHED_LENGTH:
            self[word] = count[-1]
        return count[-1]

    def text(self, text: str) -> int:
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_counts(model_path: str) -> WordCounts:
    return WordCounts(unigram_vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of every document; a null text has none.

    A space that begins a text is the mark of its first word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(model_path)
        for batch in batches:
            chars, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                chars.append(len(text))
                tokens.append(counts.text(text))
            columns = [batch.column(0), pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_chars long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the public 32k vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
