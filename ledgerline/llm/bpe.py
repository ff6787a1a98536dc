"""Byte-pair encoding of a text table by walking a trie of its distinct words.

The encoding of a word's prefix always ends in one certain last token, and what comes before that
token is the encoding of a shorter prefix.  So it is enough to know the last token of every prefix:
distinct words go into a trie, a depth-first walk gives each node its last token from the nodes
above it, and a prefix that many words share is encoded once.  A token can follow another exactly
when no merge would have joined characters of the two before both were complete.

The vocabulary is a ``tokenizers`` JSON file with word ends (``</w>``), NFC and lower case, and no
decoder; its path is an argument and every executor must be able to read it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

# Characters up to here have no combining forms that normalising would change.
_PLAIN_BELOW = "\u0300"
# str.split() also splits at these, which the vocabulary doesn't count as white space.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Encoded chunks that a worker keeps between batches before it starts afresh.
KEPT_CHUNKS = 800_000
_BATCH = 500


class TrieEncoder:
    """Encodes texts as the vocabulary file's own tokenizer does."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.end = spec["model"]["end_of_word_suffix"]
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.made = {a + b: (rank, (a, b)) for (a, b), rank in self.ranks.items()}
        self.begun = {t[:n] for t in (token.removesuffix(self.end) for token in self.ids) for n in range(len(t) + 1)}
        self.closing: dict[str, tuple[tuple[int, str], ...]] = {}
        self.special = {" " + t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join((re.escape(t[1:]) for t in self.special)) + ")") if self.special else None
        rules = Tokenizer.from_file(path)
        self.normalize, self.pieces = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.spelled = {c: self.pieces(c)[0][0] for c in map(chr, range(0x21, ord(_PLAIN_BELOW))) if c.isalpha()}
        self.id_text = {token: str(i) for token, i in self.ids.items()}
        self.follows: dict[tuple[str, str], bool] = {}
        self.chunk_ids: dict[str, str] = {}
        self.chunk_tokens: dict[str, str] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain merging, best rank first and leftmost of equals."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == 1 << 60:
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        bare = token.removesuffix(self.end)
        return [*bare] if bare == token else [*bare[:-1], bare[-1] + self.end]

    def can_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` may stand after ``before``; an empty ``before`` is the start of a word."""
        known = self.follows.get((before, token))
        if known is None:
            known = self._is_stable(token) and (not before or self._stays_apart(before, token))
            self.follows[before, token] = known
        return known

    def _is_stable(self, token: str) -> bool:
        """Whether the token's own characters merge back to it."""
        known = self.follows.get(("", token))
        if known is None:
            known = self.follows["", token] = self.merged(self._symbols(token)) == [token]
        return known

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens: undo their merges, latest first, and look at what
        touches the border each time.  Of equal merges the leftmost comes first."""
        limit = len(self.ranks)
        while True:
            if self.ranks.get((left, right), limit) < limit:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                limit, left = made_left[0], made_left[1][1]
            elif made_right:
                limit, right = made_right[0] + 1, made_right[1][0]
            else:
                return True

    def _closing(self, tail: str) -> tuple[tuple[int, str], ...]:
        """Tokens that the text before a place may end with, longest first, and their lengths in characters.

        ``tail`` is the longest part before that place that begins a token, with the word end at the end of a word.
        """
        ends = len(self.end) if tail.endswith(self.end) else 0
        found = tuple((len(tail) - ends - at, tail[at:]) for at in range(len(tail) - ends) if tail[at:] in self.ids)
        self.closing[tail] = found
        return found

    def encode_words(self, words: set[str]) -> dict[str, list[str]]:
        """Tokens of each distinct word.

        Sorted words are the trie's leaves in depth-first order.  ``last[n]``, the last token of the
        first ``n`` characters, is the path from the root to the present node, and each word goes
        back only to where it leaves the word before.  ``tails[n]`` is the longest part before that
        place that begins a token, so only tokens that end there are tried.
        """
        out: dict[str, list[str]] = {}
        follows, begun, closing = self.follows, self.begun, self.closing
        last, tails, before = [""], [""], ""
        for word in sorted(words):
            n = len(word)
            shared, most = 0, min(len(last), n) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], tails[shared + 1:]
            tail = tails[shared]
            for end in range(shared + 1, n + 1):
                tail += word[end - 1]
                while tail not in begun:
                    tail = tail[1:]
                key = tail if end < n else tail + self.end
                for size, token in closing.get(key) or self._closing(key):
                    fits = follows.get((last[end - size], token))
                    if fits or fits is None and self.can_follow(last[end - size], token):
                        break
                else:
                    raise ValueError(f"the vocabulary can't encode {word!r}")
                last.append(token)
                tails.append(tail)
            tokens, at = [last.pop()], n - size
            tails.pop()
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            out[word] = tokens[::-1]
            before = word
        return out

    def _words(self, chunk: str) -> list[str]:
        """The chunk's words, their bytes spelled as the vocabulary's characters."""
        word, mark = (chunk[:-1], chunk[-1:]) if chunk[-1] in ".,;:!?" else (chunk, "")
        if word.isalpha():
            if word.isascii():
                return [word, mark] if mark else [word]
            if max(word) < _PLAIN_BELOW:
                return ["".join([self.spelled[c] for c in word]), *mark]
        return [word for word, _ in self.pieces(chunk)]

    def _learn(self, chunks: set[str]) -> None:
        """Encode the chunks between white space that were not met before."""
        if len(self.chunk_ids) > KEPT_CHUNKS:
            self.chunk_ids.clear()
            self.chunk_tokens.clear()
        new = {c: self._words(c) for c in chunks.difference(self.chunk_ids)}
        tokens = self.encode_words({w for words in new.values() for w in words})
        for chunk, words in new.items():
            found = tokens[words[0]] if len(words) == 1 else [t for w in words for t in tokens[w]]
            self.chunk_ids[chunk] = " ".join([self.id_text[t] for t in found])
            self.chunk_tokens[chunk] = " ".join(found)

    def _chunks(self, text: str) -> list[str]:
        """The normalised text cut at white space; no token reaches across it."""
        text = text.lower() if text.isascii() or max(text) < _PLAIN_BELOW else self.normalize(text)
        if any(c in text for c in _CONTROLS):
            return [c for c in _SPACES.split(text) if c]
        return text.split()

    def encode(self, texts: list[str]) -> list[tuple[str, str, int]]:
        """Per text: ids joined by spaces, decoded text, number of tokens."""
        parts = []  # per text its chunks; special tokens are marked by a space, which no chunk holds
        for text in texts:
            if self.at_special and self.at_special.search(text):
                cut = self.at_special.split(text)
                parts.append([c for i, p in enumerate(cut) for c in ([" " + p] if i % 2 else self._chunks(p))])
            else:
                parts.append(self._chunks(text))
        self._learn(set().union(*parts).difference(self.special))
        self.chunk_ids |= {t: str(i) for t, i in self.special.items()}
        self.chunk_tokens |= {t: t[1:] for t in self.special}
        out = []
        for chunks in parts:
            ids = " ".join(map(self.chunk_ids.__getitem__, chunks))
            out.append((ids, " ".join(map(self.chunk_tokens.__getitem__, chunks)), ids.count(" ") + 1 if ids else 0))
        return out


_encoders: dict[str, TrieEncoder] = {}


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` per row: token ids joined by spaces and the decoded text.

    With ``digests`` the two texts are replaced by their SHA-256 (``ids_sha256``, ``decoded_sha256``),
    which keeps long results out of the output.  Whole texts are encoded; a null text counts as empty
    and has no tokens.  Repeated rows give repeated results.  Columns named in ``keep`` follow unchanged,
    others are ignored.
    """
    names = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, TrieEncoder(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                rows = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                if digests:
                    rows = [(*(hashlib.sha256(v.encode()).hexdigest() for v in r[:2]), r[2]) for r in rows]
                yield pa.record_batch([part.column(0), pa.array([r[2] for r in rows], pa.int64()),
                                       pa.array([r[0] for r in rows], pa.string()),
                                       pa.array([r[1] for r in rows], pa.string()), *part.columns[2:]],
                                      names=["doc_id", "n_tokens", *names, *keep])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         *[docs[f"`{c}`"] for c in keep])
    result = StructType.fromDDL(f"doc_id long, n_tokens long, {names[0]} string, {names[1]} string")
    return source.mapInArrow(run, StructType([*result.fields, *source.schema.fields[2:]]))
