"""Byte-level BPE: exact encoding by backtracking over longest matches, decoding by an offset table.

A text is cut into pre-tokens by the usual byte-level pattern. Within one pre-token, an Aho-Corasick
scan gives the longest token that starts at each byte. The encoder takes the longest match, checks
that the merges would leave it beside the token before it, and falls back to the next shorter token,
or to the token before, where they would not. The result equals applying the merges one by one, in
time linear in the text.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwise.llm.arrays import prefix_sums, slices, span_hashes, spread

#: Pre-tokens kept per Python worker with their ids; the store is emptied when full.
CACHED_WORDS = 600_000

_NEVER = sys.maxsize


_OTHER, _SPACE, _LETTER, _NUMBER = range(4)
_WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(len(kinds)):
        kinds[c] = {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _OTHER)
    kinds[[ord(c) for c in _WHITE]] = _SPACE
    return kinds


def pre_token_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in texts given as code points, one text after another.

    A pre-token is a run of letters, of numbers or of other signs, each with one blank before it, or
    a run of white space that leaves its last sign to what follows; an apostrophe that starts one
    takes s, t, m, d, re, ve or ll with it.
    """
    n = len(codes)
    kind = _kinds()[codes]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    starts = first.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    followed = np.zeros(n, bool)
    followed[:-1] = ~space[1:] & ~first[1:n]
    last = space & followed
    starts[:n] |= last
    blank = np.flatnonzero(last & (codes == 32))
    starts[blank + 1] = False
    quote = np.flatnonzero((codes == 39) & starts[:n])
    quote = quote[(quote + 1 < n)]
    quote = quote[starts[quote + 1] & ~first[quote + 1]]
    after = codes[quote + 1]
    third = np.where((quote + 2 < n) & ~first[np.minimum(quote + 2, n)], codes[np.minimum(quote + 2, n - 1)], 0)
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = ((after == ord("r")) | (after == ord("v"))) & (third == ord("e")) | (after == ord("l")) & (third == ord("l"))
    starts[quote[one | two] + 1] = False
    starts[quote[one] + 2] |= kind[np.minimum(quote[one] + 2, n - 1)] == _LETTER
    starts[quote[two] + 3] |= kind[np.minimum(quote[two] + 3, n - 1)] == _LETTER
    return np.flatnonzero(starts[:n])


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens, merges and special tokens of one byte-level BPE file, ready to encode and decode."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        byte = _byte_alphabet()
        raw = lambda token: bytes(byte[c] for c in token).decode("latin-1")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self._scan = ahocorasick.Automaton()
        for token, i in ids.items():
            self._scan.add_word(token, (len(token), i))
        self._scan.make_automaton()
        self._length = {i: len(t) for t, i in ids.items()}
        self._shorter: dict[int, int | None] = {}
        for token, i in ids.items():
            self._shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None)
        self._merge: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (raw(p) for p in (pair.split(" ") if isinstance(pair, str) else pair))
            self._merge[ids[left], ids[right]] = rank
            self._parts.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = 1 + max([*ids.values(), *self.special.values()])
        spelled = [b""] * size
        for token, i in ids.items():
            spelled[i] = token.encode("latin-1")
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._sizes = np.array([len(s) for s in spelled], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.decimal = [str(i) for i in range(size)]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that lie at one edge of a token while it is merged, each with the rank that ends it."""
        if (found := self._edges.get((token, side))) is None:
            found, ends = [], _NEVER
            while True:
                found.append((token, ends))
                if token not in self._parts:
                    break
                parts = self._parts[token]
                token, ends = parts[side], parts[2]
            found.reverse()
            self._edges[found[-1][0], side] = found
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        Replays in rank order what happens at their border. A merge across the border comes first if
        its rank is lower than that of the next merge on the left, and not higher than on the right.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self._merge.get((x, y), _NEVER)
            if across < x_ends and across <= y_ends and across != _NEVER:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _fit(self, left: int, right: int) -> bool:
        """The pair-compatibility table, filled as pairs are met."""
        if (good := self._fits.get((left, right))) is None:
            good = self._fits[left, right] = self._compatible(left, right)
        return good

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-token, whose characters stand for its bytes."""
        found = [token for _, (_, token) in self._scan.iter_long(word)]
        if all(map(self._fit, found, found[1:])):
            return found
        longest = [0] * len(word)
        for end, (size, token) in self._scan.iter(word):
            longest[end - size + 1] = token
        found = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            end = at + self._length[token]
            if end not in dead and (not found or self._fit(found[-1], token)):
                found.append(token)
                if end == len(word):
                    return found
                at, token = end, longest[end]
            elif (shorter := self._shorter[token]) is not None:
                token = shorter
            else:
                dead.add(at)
                token = found.pop()
                at -= self._length[token]

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts in which special tokens have no meaning."""
        bounds = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.int32)] * len(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = pre_token_starts(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        _, where, which = np.unique(span_hashes(prefix_sums(codes), starts, ends), return_index=True, return_inverse=True)
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
            self._fits.clear()
        known, ids = self._words, []
        for s, e in zip(starts[where].tolist(), ends[where].tolist(), strict=True):
            if (got := known.get(word := joined[s:e])) is None:
                got = known[word] = array("i", self.encode_word(word.encode().decode("latin-1"))).tobytes()
            ids.append(got)
        sizes = np.array([len(x) // 4 for x in ids])
        at = np.cumsum(sizes) - sizes
        all_ids = np.frombuffer(b"".join(ids), np.int32)[spread(at[which], sizes[which])]
        tokens = np.append(0, np.cumsum(sizes[which]))[np.searchsorted(starts, bounds)]
        return [all_ids[a:b] for a, b in pairwise(tokens)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (int32) of whole texts; a special token's own spelling gives its id."""
        if not self._special or not any(map(self._special.search, texts)):
            return self._encode_plain(texts)
        parts = [self._special.split(t) for t in texts]
        plain = iter(self._encode_plain([p for ps in parts for p in ps[::2]]))
        return [
            np.concatenate([np.array([self.special[p]], np.int32) if k % 2 else next(plain) for k, p in enumerate(ps)])
            for ps in parts
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become the replacement character."""
        return self._bytes[spread(self._starts[ids], self._sizes[ids])].tobytes().decode("utf-8", "replace")


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a definition, built once in each Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The text of a tokenizer file, which tasks receive with their code."""
    return Path(path).read_text(encoding="utf-8")


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again; return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of
    the decoded text in UTF-8). A null or empty text has no tokens and decodes to the empty text.
    Repeated rows each give a row; other columns are ignored.
    """
    definition = read_definition(tokenizer_file)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in slices(batches, 1):
            sizes, ids_sha, text_sha = [], [], []
            for ids in bpe.encode([t or "" for t in batch.column(1).to_pylist()]):
                sizes.append(len(ids))
                ids_sha.append(sha(",".join(map(bpe.decimal.__getitem__, ids.tolist()))))
                text_sha.append(sha(bpe.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
