"""Language of documents, word by word.

A model of letter trigrams per language scores every word.  The script of
a word (a range of code points) narrows the languages it can belong to.
Viterbi decoding with a penalty for switching then labels runs of words,
so a document that mixes languages falls into spans; its prediction is the
language that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: First and last code point of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58A)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
UNDETERMINED = "und"
#: What falls out of a word.  Marks stay, as many scripts write vowels with them.
NOT_LETTERS = r"[^\p{L}\p{M}]+"
_not_letters = regex.compile(NOT_LETTERS)
CACHED_WORDS, CACHED_LETTERS = 300_000, 20_000_000
#: Log score of a word for a language whose texts never use the word's script.
WRONG_SCRIPT = -50.0


@lru_cache(maxsize=65_536)
def script_of(letter: str) -> str | None:
    point = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= point <= b for a, b in ranges)), None)


@dataclass
class LanguageModel:
    """Log probabilities of letter trigrams, one column per language.

    ``scripts`` has the languages of each script that some of them lack.
    """

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: list[tuple[str, str, int]]) -> LanguageModel:
        """From (language, trigram, count) rows."""
        languages = sorted({lang for lang, _, _ in counts})
        rows: dict[str, int] = {}
        for _, gram, _ in counts:
            rows.setdefault(gram, len(rows))
        # The last row stands for trigrams never seen.
        table = np.full((len(rows) + 1, len(languages)), 0.5)
        letters = {name: np.zeros(len(languages)) for name in SCRIPTS}
        for lang, gram, n in counts:
            column = languages.index(lang)
            table[rows[gram], column] += n
            if script := script_of(gram[1]):
                letters[script][column] += n
        total = sum(letters.values(), np.full(len(languages), 1e-9))
        scripts = {name: seen / total >= 0.01 for name, seen in letters.items()}
        scores = np.log(table / np.maximum(table.sum(axis=0), 1e-9))
        # Only differences between languages count; the best at 0 keeps long sums small.
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf) if languages else 0
        return cls(languages, rows, scores, {name: able for name, able in scripts.items() if able.any() and not able.all()})

    def word(self, letters: str) -> np.ndarray:
        """The word's score for each language."""
        if not self.languages:
            return np.zeros(0)
        padded = f" {letters} "
        row, unseen = self.rows.get, len(self.rows)
        scores = np.add.reduce(self.scores[[row(padded[i : i + 3], unseen) for i in range(len(letters))]])
        able = self.scripts.get(script_of(letters[0]))
        return scores if able is None else np.where(able, scores, WRONG_SCRIPT + scores.min())


class _ScoredWords(dict):
    """Row of each word in ``scores``; words without a letter share row 0."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((CACHED_WORDS, len(model.languages)), np.float32)
        self.letters = np.zeros(CACHED_WORDS, np.int64)
        self.used, self.held = 1, 0

    def __missing__(self, word: str) -> int:
        letters = _not_letters.sub("", word).lower()
        self.held += len(word)
        if not letters:
            self[word] = 0
            return 0
        if self.used == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.letters = np.concatenate([self.letters, np.zeros_like(self.letters)])
        row = self[word] = self.used
        self.scores[row], self.letters[row] = self.model.word(letters), len(letters)
        self.used += 1
        return row

    def trim(self) -> None:
        """Start afresh once full; only between batches, as rows are in use within one."""
        if self.used >= CACHED_WORDS or self.held >= CACHED_LETTERS:
            self.clear()
            self.__dict__.update(_ScoredWords(self.model).__dict__)


def label_words(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word of several texts at once.

    ``words`` holds the texts' rows in ``scores`` one after the other.  A
    change of language between neighbouring words costs ``penalty``.
    """
    order = np.argsort(-lengths, kind="stable")
    start, long_first = (np.cumsum(lengths) - lengths)[order], lengths[order]
    longest = int(long_first[0]) if len(lengths) else 0
    active = np.searchsorted(-long_first, -np.arange(longest), side="left")
    labels = np.zeros(len(words), np.int16)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came: list[tuple[np.ndarray, np.ndarray]] = []
    for t in range(longest):
        n = active[t]
        held = best[:n]
        top = held.argmax(axis=1).astype(np.int16)
        change = held.max(axis=1, keepdims=True) - penalty
        came.append((top, held < change))
        best[:n] = np.maximum(held, change) + scores[words[start[:n] + t]]
    now = best.argmax(axis=1).astype(np.int16)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        labels[start[:n] + t] = now[:n]
        top, changed = came[t]
        now[:n] = np.where(changed[np.arange(n), now[:n]], top, now[:n])
    return labels


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts: int = 500
) -> LanguageModel:
    """A model of the languages named in ``lang``.

    Fits on about ``texts`` documents of each language, drawn by a hash of
    ``key``; that bounds the model's size, and no language takes room from
    another.  Rows without a text or language are left out; with none left
    the model knows no language.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel.from_counts([])
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, texts / n))])[F.col(lang)]
    drawn = labelled.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    words = drawn.select(lang, F.explode(F.split(F.lower(text), r"(?U)\s+")).alias("word"))
    words = words.withColumn("word", F.regexp_replace("word", NOT_LETTERS, "")).filter("word <> ''")
    padded = words.groupBy(lang, "word").count().withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    grams = padded.select(
        lang, "count", F.explode(F.expr("transform(sequence(1, length(word) - 2), i -> substring(word, i, 3))")).alias("gram")
    )
    counts = grams.groupBy(lang, "gram").agg(F.sum("count").alias("n"))
    return LanguageModel.from_counts([tuple(r) for r in counts.collect()])


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text", penalty: float = 12.0
) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``spans`` of every document.

    ``score`` is the share of the letters labelled with the predicted
    language.  ``spans`` lists the runs of words (split at white space,
    first and last counted from 0, the last exclusive).  A null text or one
    without a letter is undetermined, with score 0 and no spans; so is every
    text under a model that knows no language.
    """
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("lang", pa.string())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ScoredWords(model)
        # Back pointers take a few bytes for each word and language.
        most = 40_000_000 // max(1, len(model.languages))
        for batch in batches:
            texts, at = batch.column(read.index(text_col)), 0
            kept = batch.select(list(keep))
            while at < len(texts):
                parts, held, begin = [], 0, at
                while at < len(texts) and (held < most or not parts):
                    words = (texts[at].as_py() or "").split()
                    parts.append(np.fromiter(map(cache.__getitem__, words), np.int64, len(words)))
                    held += len(words)
                    at += 1
                yield summary(kept.slice(begin, at - begin), parts, cache)
                cache.trim()

    def summary(kept: pa.RecordBatch, parts: list[np.ndarray], cache: _ScoredWords) -> pa.RecordBatch:
        lengths, words = np.array([len(p) for p in parts], np.int64), np.concatenate(parts)
        if model.languages:
            labels = label_words(cache.scores, words, lengths, penalty)
        else:
            labels, cache.letters = np.zeros(len(words), np.int16), np.zeros_like(cache.letters)
        predicted, scores, found, a = [], [], [], 0
        for n in lengths.tolist():
            own, letters = labels[a : a + n], cache.letters[words[a : a + n]]
            a += n
            held = np.bincount(own, weights=letters, minlength=max(1, len(model.languages)))
            total = held.sum()
            predicted.append(model.languages[int(held.argmax())] if total else UNDETERMINED)
            scores.append(float(held.max() / total) if total else 0.0)
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), n] if total else [0]
            found.append(
                [{"first_word": i, "end_word": j, "lang": model.languages[own[i]]} for i, j in zip(cuts, cuts[1:])]
            )
        columns = [*kept.columns, pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(found, spans)]
        return pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score", "spans"])

    read = list(dict.fromkeys([*keep, text_col]))
    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*read).mapInArrow(
        identify, kinds + "lang_pred string, score double, spans array<struct<first_word:long,end_word:long,lang:string>>"
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by a checksum of its id stays out of the training set."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans")
