"""Scores texts with a small causal self-attention model over subword ids, trained in numpy.

Words are counted over all training texts.  From these counts come the unigram baseline, the classes that the
model predicts, and the share of each word within its class.  A word's class is that of its first subword, so what
came before, read subword by subword, says how likely each class is.  The model is trained on all
training texts, each in one of ``ROUNDS`` rounds: shares of their context windows train copies of it side by side
where the texts are read, and the copies are averaged after each round, so no task holds all windows and none are shuffled.

For scoring, a text is cut into overlapping context windows that are attended in batches under a causal mask;
each word is scored once, in the window that shows it the longest past.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage

WINDOW, STEP = 32, 24  # subwords that a context window holds, and by how many the next one is ahead
ROUNDS = 2
FREQUENT_WORDS = 1 << 17  # sent to every task; the counts of all others are joined
_LEAST_SHARE, _MOST_SHARE = 12_000, 200_000  # windows that one copy of the model is trained on, about
_STEPS = 400  # by which a copy is trained, fewer if it has few windows
_CLASSES, _OWN_CLASS = 128, 96  # classes in all, and how many first subwords have one to themselves
_INPUTS, _WIDTH, _HIDDEN = 4096, 16, 32
_TEXTS, _WINDOWS, _TRAINED_WINDOWS = 300, 64, 32  # per batch, the last at least
_KEPT_WORDS = 400_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHAPES = {"token": (_INPUTS, _WIDTH), "place": (WINDOW, _WIDTH), "ask": (_WIDTH, _WIDTH), "key": (_WIDTH, _WIDTH),
           "value": (_WIDTH, _WIDTH), "mix": (_WIDTH, _WIDTH), "hidden": (_WIDTH, _HIDDEN), "shift": (1, _HIDDEN),
           "out": (_HIDDEN, _CLASSES), "bias": (1, _CLASSES)}
_PAST = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))


def unpacked(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The model's matrices as views of one flat array."""
    out, at = {}, 0
    for name, (rows, columns) in _SHAPES.items():
        out[name] = weights[at:at + rows * columns].reshape(rows, columns)
        at += rows * columns
    return out


def attend(m: dict[str, np.ndarray], tokens: np.ndarray, begin: int = 0) -> dict[str, np.ndarray]:
    """What a batch of windows reads at the places from ``begin`` on, each seeing itself and the places before it."""
    x = m["token"][tokens] + m["place"]
    here = x[:, begin:]
    ask, key, value = here @ (m["ask"] / np.float32(_WIDTH ** 0.5)), x @ m["key"], x @ m["value"]
    seen = ask @ key.transpose(0, 2, 1)
    np.exp(np.minimum(seen, 60, out=seen), out=seen)
    seen *= _PAST[begin:]
    total = np.maximum(seen.sum(axis=2, keepdims=True), np.float32(1e-30))
    read = seen @ value / total
    return {"x": x, "ask": ask, "key": key, "value": value, "seen": seen, "total": total, "read": read,
            "joined": here + read @ m["mix"]}


def hidden_layer(m: dict[str, np.ndarray], joined: np.ndarray) -> np.ndarray:
    return np.maximum(joined @ m["hidden"] + m["shift"], 0)


def gradient(m: dict[str, np.ndarray], tokens: np.ndarray, classes: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log probability of ``classes`` at the ``counted`` places."""
    s = attend(m, tokens)
    at = np.flatnonzero(counted)
    joined = s["joined"].reshape(-1, _WIDTH)[at]
    hidden = hidden_layer(m, joined)
    flat = np.zeros(sum(r * c for r, c in _SHAPES.values()), dtype=np.float32)
    g = unpacked(flat)

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    p = hidden @ m["out"] + m["bias"]
    np.exp(p - p.max(axis=1, keepdims=True), out=p)
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(at)), classes.ravel()[at]] -= 1
    p /= max(len(at), 1)
    g["out"][:], g["bias"][:] = hidden.T @ p, p.sum(axis=0)
    d_hidden = (p @ m["out"].T) * (hidden > 0)
    g["hidden"][:], g["shift"][:] = joined.T @ d_hidden, d_hidden.sum(axis=0)
    d_x = np.zeros_like(s["joined"])
    d_x.reshape(-1, _WIDTH)[at] = d_hidden @ m["hidden"].T
    g["mix"][:] = product(s["read"], d_x)
    d_read = d_x @ m["mix"].T
    seen = np.divide(s["seen"], s["total"], out=s["seen"])
    d_score = d_read @ s["value"].transpose(0, 2, 1)
    d_score -= (d_read * s["read"]).sum(axis=2, keepdims=True)
    d_score *= seen
    parts = {"ask": d_score @ s["key"] / np.float32(_WIDTH ** 0.5), "key": d_score.transpose(0, 2, 1) @ s["ask"],
             "value": seen.transpose(0, 2, 1) @ d_read}
    for name, part in parts.items():
        g[name][:] = product(s["x"], part)
        d_x += part @ m[name].T
    g["place"][:] = d_x.sum(axis=0)
    cells = tokens.reshape(-1, 1).astype(np.int64) * _WIDTH + np.arange(_WIDTH)
    np.add.at(g["token"].reshape(-1), cells.ravel(), d_x.ravel())
    return flat


def trained(weights: np.ndarray, tokens: np.ndarray, classes: np.ndarray, counted: np.ndarray, rate: float) -> np.ndarray:
    """The weights after one pass over the windows (Adam steps)."""
    weights, mean, square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
    size = max(_TRAINED_WINDOWS, -(-len(tokens) // _STEPS))
    steps = range(0, len(tokens), size)
    for i, at in enumerate(steps, 1):
        part = slice(at, at + size)
        g = gradient(unpacked(weights), tokens[part], classes[part], counted[part])
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        slower = rate * min(1.0, 1.2 - i / len(steps))
        weights -= np.float32(slower) * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + np.float32(1e-6))
    return weights


class Subwords:
    """Words as subword ids of a public vocabulary: twice the id, plus 1 for the last one of a word."""

    def __init__(self, vocabulary: bytes, frequent: dict[bytes, int] | None = None) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.coding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = 2 * (max(ranks.values()) + 1)
        self.frequent = frequent or {}
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {b"": 0}  # no word is empty: this entry stands for the end of a text
        self.flat, self.begins = array("i", [self.end]), array("q", [0, 1])
        self.texts, self.counts = [""], array("q", [self.frequent.get(b"", 0)])

    def learn(self, words: set[bytes]) -> None:
        """Number and encode words not met before, with their counts among the frequent words."""
        for word in words.difference(self.numbers):
            text = word.decode()
            ids = [2 * i for i in self.coding.encode_ordinary(text)]
            ids[-1] += 1
            self.numbers[word] = len(self.begins) - 1
            self.flat.extend(ids)
            self.begins.append(len(self.flat))
            self.texts.append(text)
            self.counts.append(self.frequent.get(word, 0))

    def stream(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of a sequence of word numbers, and where each word's begin."""
        flat, begins = np.array(self.flat), np.array(self.begins)
        sizes = (begins[1:] - begins[:-1])[numbers]
        starts = np.cumsum(sizes) - sizes
        return flat[np.repeat(begins[numbers] - starts, sizes) + np.arange(sizes.sum())], starts


def context_windows(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over the texts at ``[first, last)`` of a stream: places, and which of them are scored there."""
    number = 1 + np.maximum(0, -(-(last - first - WINDOW) // STEP))
    text = np.repeat(np.arange(len(first)), number)
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    places = (first[text] + nth * STEP)[:, None] + np.arange(WINDOW)
    scored = (places < last[text][:, None]) & ((nth == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - STEP))
    return np.minimum(places, last[text][:, None] - 1), scored


@dataclass
class LanguageModel:
    """A trained model: weights, classes, and counts of the training texts.

    ``counts`` is the full table ``(word, n)`` of the training texts; the others are bounded by the vocabulary.
    """

    vocabulary: bytes
    weights: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    frequent: dict[bytes, int]
    train_tokens: int
    train_words: int
    counts: DataFrame | None = None


def _cut(texts: list[str | None], subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each text closed by an end, and where the texts begin."""
    if len(subwords.numbers) > _KEPT_WORDS:
        subwords.clear()
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]  # ASCII letters and white space only
    subwords.learn(set().union(*words))
    sizes = np.array([len(w) for w in words])
    numbers = np.fromiter(map(subwords.numbers.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=sizes.sum())
    return numbers, np.cumsum(sizes) - sizes


def _classes(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input number and class of every subword id, and the size of each class.

    The subwords that begin words most often have classes of their own.  The others share classes of about equal
    frequency, apart for subwords that are whole words and those that aren't.  A class is as large as its
    words are frequent, each counted once more, and has room for one unknown word.
    """
    inputs, classes = np.full(len(pieces), _INPUTS - 1, dtype=np.int32), np.empty(len(pieces), dtype=np.int64)
    order = np.argsort(-pieces["n"].to_numpy(), kind="stable")[:_INPUTS - 1]
    inputs[order] = np.arange(len(order))
    begun = (pieces["begun"] + pieces["words"]).to_numpy()
    order = np.argsort(-begun, kind="stable")
    classes[order[:_OWN_CLASS]] = np.arange(_OWN_CLASS)
    shared = (_CLASSES - _OWN_CLASS) // 2
    for last in (0, 1):
        rest = order[_OWN_CLASS:][order[_OWN_CLASS:] % 2 == last]
        before = np.cumsum(begun[rest]) - begun[rest]
        classes[rest] = _OWN_CLASS + last * shared + np.minimum(before * shared // max(begun[rest].sum(), 1), shared - 1)
    return inputs, classes, np.bincount(classes, begun, _CLASSES) + 1


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency that at most ``most`` words exceed, in steps of a sixteenth octave."""
    step = F.floor(F.log2("n") * 16)
    least, held = 0, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a thousand rows at most
        held += r["count"]
        if held > most:
            least = r.step + 1
            break
    return counts.filter(step >= least)


def _learner(vocabulary: bytes, inputs: np.ndarray, classes: np.ndarray, weights: np.ndarray, rate: float):
    """Trains copies of the model on the context windows of a task's texts."""
    def copy(parts: list[np.ndarray]) -> pa.RecordBatch:
        data = np.concatenate(parts)
        data = data[np.random.default_rng(0).permutation(len(data))]
        learned = trained(weights, data[:, 0], data[:, 1], data[:, 2], rate)
        return pa.record_batch([pa.array([len(data)]), pa.array([learned], pa.list_(pa.float32()))], names=["windows", "weights"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, held, size = Subwords(vocabulary), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                numbers, first = _cut(batch.column(0).slice(at, _TEXTS).to_pylist(), subwords)
                ids, starts = subwords.stream(numbers)
                begins = starts[first]
                places, scored = context_windows(begins, np.append(begins[1:], len(ids)))
                begun = np.zeros(len(ids), dtype=bool)
                begun[starts] = True
                scored &= begun[places]
                before = inputs[np.concatenate(([subwords.end], ids[:-1]))].astype(np.int16)
                held.append(np.stack([before[places], classes[ids].astype(np.int16)[places], scored], axis=1))
                size += len(places)
                if size >= _MOST_SHARE:
                    yield copy(held)
                    held, size = [], 0
        if held:
            yield copy(held)
    return learn


def train(docs: DataFrame, vocabulary: str, text_col: str = "text", id_col: str = "doc_id",
          train_every: int = 1) -> LanguageModel:
    """Count the words of all texts of ``docs``, and train the weights on them, or on one text in ``train_every``.

    ``vocabulary`` is a file of byte-pair ranks.  Null texts count as empty; without any row the model knows no word.
    The weights depend slightly on how the texts are dealt over partitions.
    """
    texts = docs.select(F.xxhash64(F.col(id_col).cast("string")).alias("chosen"), F.col(text_col).cast("string").alias("text"))
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate("text", capitals, capitals.lower()), r"[\x20\x09-\x0D]+")
    counts = stage(texts.select(F.explode(words).alias("word")).filter("word <> ''")
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word_counts")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)
        total = np.zeros((3, subwords.end + 2))
        for batch in batches:
            subwords.clear()
            found = [w.encode() for w in batch.column(0).to_pylist()]
            subwords.learn(set(found))
            ids, starts = subwords.stream(np.array([subwords.numbers[w] for w in found]))
            n = batch.column(1).to_numpy()
            for row, at, weight in ((0, ids, np.repeat(n, np.diff(np.append(starts, len(ids))))), (1, ids[starts], n), (2, ids[starts], None)):
                total[row] += np.bincount(at, weight, total.shape[1])
        held = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(held), *(pa.array(row[held].astype(np.int64)) for row in total)], names=["id", "n", "begun", "words"])

    n_docs = texts.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # at most twice as many rows as the vocabulary has entries
    by_piece = (counts.mapInArrow(pieces, "id long, n long, begun long, words long").groupBy("id")
                .agg(F.sum("n").alias("n"), F.sum("begun").alias("begun"), F.sum("words").alias("words")).toPandas())
    end = Subwords(ranks).end
    by_piece = by_piece.set_index("id").reindex(range(end + 2), fill_value=0)
    by_piece.loc[end] = (n_docs, n_docs, min(n_docs, 1))
    inputs, classes, sizes = _classes(by_piece)
    frequent = {r.word.encode(): r.n for r in _most_frequent(counts, FREQUENT_WORDS).collect()}
    frequent[b""] = n_docs
    rng = np.random.default_rng(0)
    weights = np.concatenate([rng.normal(0, 0.3 if name == "token" else rows ** -0.5, rows * columns)
                              for name, (rows, columns) in _SHAPES.items()]).astype(np.float32)
    start = unpacked(weights)
    start["out"][:] *= 0.1
    start["bias"][:], start["shift"][:], start["place"][:] = np.log(sizes / sizes.sum()), 0, 0
    model = LanguageModel(ranks, weights, inputs, classes, sizes, frequent, totals[0] + n_docs,
                          totals[1] + min(n_docs, 1), counts)
    if not n_docs:
        return model

    shares = int(by_piece["n"].sum()) // (STEP * ROUNDS * _LEAST_SHARE) + 1
    for turn in range(ROUNDS):
        part = texts.filter((F.pmod("chosen", F.lit(train_every)) == 0)
                            & (F.pmod(F.xxhash64("chosen"), F.lit(ROUNDS)) == turn)).select("text")
        copies = (part.coalesce(shares)  # copies trained on few windows would learn little
                  .mapInArrow(_learner(ranks, inputs, classes, weights, 0.01 / (turn + 1)), "windows long, weights array<float>"))
        mean = (copies.select("windows", F.posexplode("weights").alias("at", "w")).groupBy("at")
                .agg((F.sum(F.col("w") * F.col("windows")) / F.sum("windows")).alias("w")))
        averaged = mean.toPandas().sort_values("at")["w"].to_numpy(dtype=np.float32)  # as many rows as the model has weights
        weights = averaged if len(averaged) else weights
    model.weights = weights
    return model


def word_probabilities(model: LanguageModel, ids: np.ndarray, starts: np.ndarray, begins: np.ndarray, end: int) -> np.ndarray:
    """Natural log probability of the class of each word that begins at ``starts``, given its text so far."""
    m = unpacked(model.weights)
    before = model.inputs[np.concatenate(([end], ids[:-1]))]  # each text ends with the token that starts the next
    places, scored = context_windows(begins, np.append(begins[1:], len(ids)))
    begun = np.zeros(len(ids), dtype=bool)
    begun[starts] = True
    scored &= begun[places]
    out, classes = np.zeros(len(ids)), model.classes[ids]
    opens = np.isin(places[:, 0], begins)
    for windows, begin in ((np.flatnonzero(opens), 0), (np.flatnonzero(~opens), WINDOW - STEP)):
        for at in range(0, len(windows), _WINDOWS):
            there, counted = places[windows[at:at + _WINDOWS]], scored[windows[at:at + _WINDOWS], begin:]
            target = there[:, begin:][counted]
            logits = hidden_layer(m, attend(m, before[there], begin)["joined"][counted]) @ m["out"]
            logits += m["bias"]
            np.minimum(logits, 80, out=logits)
            chosen = logits[np.arange(len(target)), classes[target]]
            out[target] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
    return out[starts]


_loaded: dict[int, Subwords] = {}  # the model's words met so far, for the next task of the same process


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per row, scores as log10 probabilities.

    Tokens are the words (A to Z in lower case) and one end per text; a null text counts as empty and has
    the end only.  ``n_known`` tokens occur in the training texts.  ``base_score`` is the unigram probability
    with one added to every count, ``score`` the model's.  Repeated rows give repeated results, and
    other columns are ignored.
    """
    shipped = LanguageModel(**{**model.__dict__, "counts": None})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((shipped.weights.tobytes(), shipped.train_tokens, shipped.train_words))
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Subwords(shipped.vocabulary, shipped.frequent)
        subwords = _loaded[key]
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                numbers, first = _cut(part.column(2).to_pylist(), subwords)
                n = np.array(subwords.counts)[numbers]
                ids, starts = subwords.stream(numbers)
                by_class = word_probabilities(shipped, ids, starts, starts[first], subwords.end)
                score = (by_class - np.log(shipped.sizes)[shipped.classes[ids[starts]]]) / np.log(10)
                others = np.flatnonzero((n == 0) & (numbers > 0))
                names = pa.array(list(map(subwords.texts.__getitem__, numbers[others].tolist())), pa.string())
                ends = np.append(np.searchsorted(others, first), len(others)).astype(np.int32)
                yield pa.record_batch([
                    part.column(0), part.column(1), pa.array(np.diff(np.append(first, len(numbers)))),
                    pa.array(np.add.reduceat((n > 0).astype(np.int64), first)), pa.array(np.add.reduceat(np.log10(n + 1), first)),
                    pa.array(np.add.reduceat(score, first)), pa.ListArray.from_arrays(ends, names)],
                    names=["row", "doc_id", "n_tokens", "n_known", "frequency", "score", "others"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).cast("string").alias("text"))
    scored = stage(source.mapInArrow(run, "row long, doc_id long, n_tokens long, n_known long, frequency double, "
                                          "score double, others array<string>"), "scored")
    n = F.coalesce("n", F.lit(0))
    rest = (scored.select("row", F.explode("others").alias("word")).join(model.counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(n + 1)).alias("more"), F.count_if(n > 0).alias("known")))
    frequency = F.col("frequency") + F.coalesce("more", F.lit(0.0))  # sum of log10(count + 1)
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("n_tokens") * math.log10(model.train_tokens + model.train_words + 1)).alias("base_score"),
        (frequency + F.col("score")).alias("score"))
