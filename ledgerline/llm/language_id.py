"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for every piece of one fixed public vocabulary.  A word's
likelihood is the sum, over all its segmentations, of the product of the piece probabilities; a
forward pass over the word's characters computes that sum without listing segmentations.  A text's
score is the posterior probability of its best language over all its words.

The probabilities are learned by expectation maximisation from a bounded sample of labelled
documents: at most about ``SAMPLE_DOCS`` for each language, picked by a hash of their ids.  Whole
texts are scored, in Arrow batches, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texthash import letter_runs, prefix_hashes_of, substring_hashes

SAMPLE_DOCS = 2000
UNDETERMINED = "und"
LONGEST = 16  # characters in a piece; the vocabulary's pieces of letters have no more
_COMMON = 3  # most places in a word end a piece of up to this many characters, few a longer one
_TRAINED_LENGTH = 24  # words beyond this many characters are left out of training only
_PASSES = 4
_UNSEEN = 0.01  # count that every piece has from the start
_STRANGE = 1e-8  # probability of a character outside the vocabulary
_BATCH = 500


class LanguageModel(NamedTuple):
    """Languages, sorted piece hashes and one row of probabilities per piece and language."""

    languages: list[str]
    pieces: np.ndarray
    probabilities: np.ndarray


def vocabulary_hashes(path: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's pieces made of letters, at most ``LONGEST`` long."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {vocabulary.id_to_piece(i).lstrip("▁").lower() for i in range(vocabulary.get_piece_size())}
    texts = [t for t in texts if t.isalpha() and len(t) <= LONGEST]
    starts, prefix = _word_table(texts)
    return np.unique(substring_hashes(prefix, starts[:-1], starts[1:]))


def _word_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in the joined characters (and their total), and the prefix hashes."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    return starts, prefix_hashes_of(codes.astype(np.uint64))


def _piece_ids(starts: np.ndarray, prefix: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """``ids[k, end]``: the piece of ``k + 1`` characters before ``end``; ``len(pieces)`` if there is none.

    A single character that is no piece gets ``len(pieces) + 1``.  Pieces never reach into the word before.
    """
    ids = np.full((LONGEST, len(prefix)), len(pieces), dtype=np.int32)
    ends = np.arange(1, len(prefix))
    within = ends - np.repeat(starts[:-1], np.diff(starts))
    for k in range(LONGEST):
        ends, within = ends[within > k], within[within > k]
        hashes = substring_hashes(prefix, ends - k - 1, ends)
        found = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
        ids[k, ends] = np.where(pieces[found] == hashes, found, len(pieces) + (k == 0))
    return ids


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log likelihood of each word in each language."""
    order = np.argsort([-len(w) for w in words], kind="stable")
    starts, prefix = _word_table([words[i] for i in order])
    lengths = np.diff(starts)
    ids = _piece_ids(starts, prefix, model.pieces)
    ring = np.zeros((LONGEST, len(words), len(model.languages)))  # sums up to each of the last ends, in turn
    ring[0] = 1
    logs = np.zeros((len(words), 1))
    out = np.zeros((len(words), len(model.languages)))
    for end in range(1, (lengths[0] if len(words) else 0) + 1):
        n = int(np.searchsorted(-lengths, -end, side="right"))  # words that are at least this long
        ring, logs = ring[:, :n], logs[:n]
        now = np.zeros((n, len(model.languages)))
        for k in range(min(LONGEST, end)):
            piece, before = ids[k, starts[:n] + end], ring[(end - k - 1) % LONGEST]
            if k < _COMMON:
                now += before * model.probabilities[piece]
            else:
                some = np.flatnonzero(piece < len(model.pieces))
                now[some] += before[some] * model.probabilities[piece[some]]
        ring[end % LONGEST] = now
        if end % 16 == 0:
            largest = ring.max(axis=(0, 2))[:, None]
            ring, logs = ring / largest, logs + np.log(largest)
        done = int(np.searchsorted(-lengths, -end, side="left"))
        out[done:n] = np.log(np.maximum(ring[end % LONGEST, done:n], 1e-300)) + logs[done:n]
    result = np.empty_like(out)
    result[order] = out
    return result


def fit_pieces(words: list[str], counts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language from its distinct words and their counts."""
    starts, prefix = _word_table(words)
    lengths = np.diff(starts)
    ids = _piece_ids(starts, prefix, pieces)
    longest = int(lengths.max(initial=0))
    at = np.minimum(starts[:-1, None] + np.arange(longest + 1), len(prefix) - 1)
    cells = ids[:, at]  # piece by length, word and end
    weights = np.ones(len(pieces) + 2)
    for step in range(_PASSES):
        weights[len(pieces):] = 0, _STRANGE
        weights[:-2] /= weights[:-2].sum()
        before = np.zeros((len(words), longest + 1))
        before[:, 0] = 1
        for end in range(1, longest + 1):
            for k in range(min(LONGEST, end)):
                before[:, end] += before[:, end - k - 1] * weights[cells[k, :, end]]
        after = np.zeros_like(before)
        after[np.arange(len(words)), lengths] = 1
        for end in range(longest, 0, -1):
            for k in range(min(LONGEST, end)):
                after[:, end - k - 1] += after[:, end] * weights[cells[k, :, end]]
        share = counts / np.maximum(after[:, 0], 1e-300)
        expected = np.full(len(pieces) + 2, _UNSEEN)
        for k in range(min(LONGEST, longest)):
            used = before[:, :longest - k] * weights[cells[k, :, k + 1:]] * after[:, k + 1:] * share[:, None]
            expected += np.bincount(cells[k, :, k + 1:].ravel(), used.ravel(), minlength=len(expected))
        weights = expected
    weights[len(pieces):] = 0, 0
    weights /= weights.sum()
    weights[-1] = _STRANGE
    return weights


def train(labelled: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn a model from rows with a text and a language; rows without either are left out.

    Without such rows the model knows no language, and every text is undetermined.

    Each language is fitted by one task on its sample.  What returns to the driver is one number for
    each piece and language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = dict(rows.groupBy("lang").count().collect())
    pieces = vocabulary_hashes(vocabulary)
    if not sizes:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 2, 0)))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit("language")), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def fit(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        words, _ = letter_runs(pa.array(rows["text"], type=pa.string()))
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)).astype(float)
        texts = words.dictionary.to_pylist()
        use = [i for i, w in enumerate(texts) if 0 < len(w) <= _TRAINED_LENGTH]
        return pd.DataFrame({"lang": [key[0]], "weights": [fit_pieces([texts[i] for i in use], counts[use], pieces)]})

    fitted = (rows.filter(draw < shares[F.col("lang")]).select("lang", "text")
              .groupBy("lang").applyInPandas(fit, "lang string, weights array<double>").orderBy("lang").collect())
    return LanguageModel([r["lang"] for r in fitted], pieces, np.array([r["weights"] for r in fitted]).T.copy())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), the posterior of that language.

    A null text or one without letters is ``und`` with score 0; equal scores go to the language that
    sorts first.  Columns with these two names are replaced, all others pass through.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                words, begins = letter_runs(part.column(place))
                scores = np.concatenate((word_scores(words.dictionary.to_pylist(), model)[words.indices.to_numpy()],
                                         np.zeros((1, len(model.languages)))))
                totals = np.add.reduceat(scores, begins[:-1])
                totals -= totals.max(axis=1, keepdims=True)
                best = totals.argmax(axis=1)
                sure = 1 / np.exp(totals).sum(axis=1)
                some = pc.match_substring_regex(pc.fill_null(part.column(place), ""), r"\p{L}").to_numpy(zero_copy_only=False)
                names = [model.languages[b] if s else UNDETERMINED for b, s in zip(best, some, strict=True)]
                yield pa.record_batch([*part.columns, pa.array(names, pa.string()), pa.array(np.where(some, sure, 0.0))],
                                      names=[*part.schema.names, "lang_pred", "lang_score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
