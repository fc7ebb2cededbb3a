"""Language identification that also labels the spans of mixed-language text.

Each word is scored for every language by hashed letter triples counted on labelled documents. The
script of a word narrows the languages to those that were seen in that script. The Viterbi algorithm
then labels all words at once: changing the language from one word to the next costs a penalty, so a
borrowed word does not split a sentence but a quoted passage becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.llm.arrays import in_step, lower, slices, text_bytes, word_spans
from clickwise.llm.carrying import carried, with_carried

#: Hash buckets of letter triples; the model holds one number for each and each language.
BUCKETS = 1 << 16
#: What a change of language costs, as a difference of log probabilities.
SWITCH = 12.0
#: First code points of the ranges told apart, and the script of each (0: none; the same number, the same script):
#: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts, Thai and Lao, Tibetan to Georgian, Hangul, Kana, Han. Signs such as emoji have none.
SCRIPT_STARTS = np.array([0, 0x41, 0x5B, 0x61, 0x7B, 0xAA, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0, 0xF900, 0xFB00, 0x20000])
SCRIPTS = np.array([0, 1, 0, 1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 9, 1, 2, 0, 11, 12, 10, 0, 12, 0, 12])
#: A language is a candidate in a script if it has this share of its words there.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"


def _triples(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each byte; all white space is alike and surrounds every text."""
    small = lower(raw).astype(np.uint32)
    small[(raw == 32) | ((raw >= 9) & (raw <= 13))] = 32
    before, after = np.roll(small, 1), np.roll(small, -1)
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full] = 32
    after[full - 1] = 32
    key = (before << np.uint32(16) | small << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    return key >> np.uint32(16)


def _script(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The script of each word's first letter."""
    letter = (raw >= 0xC2) | ((raw | 32) >= 97) & ((raw | 32) <= 122)
    at = np.append(np.flatnonzero(letter), len(raw))
    at = at[np.searchsorted(at, starts)]
    none = at >= ends
    at = np.where(none, 0, at)
    byte = lambda k: raw[np.minimum(at + k, len(raw) - 1)].astype(np.int64) & 0x3F
    lead = raw[at].astype(np.int64)
    code = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | byte(1), (lead & 0x0F) << 12 | byte(1) << 6 | byte(2)],
        (lead & 0x07) << 18 | byte(1) << 12 | byte(2) << 6 | byte(3),
    )
    return np.where(none, 0, SCRIPTS[np.searchsorted(SCRIPT_STARTS, code, "right") - 1])


class Model:
    """Languages, their triple scores (bucket x language) and the scripts each is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray) -> None:
        self.languages = languages
        share = (counts + 0.5) / (counts + 0.5).sum(axis=0)
        scores = np.log(share)
        self.scores = (scores - scores.max(axis=1, keepdims=True, initial=-np.inf)).astype(np.float32)
        self.candidates = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        self.candidates[0] = True
        self.foreign = ~self.candidates.any(axis=1)
        self.candidates[self.foreign] = True


def train(docs: DataFrame) -> Model:
    """Count letter triples and scripts per language over all rows (text, lang) that have both.

    The counts are summed on the cluster; what reaches the driver is bounded by languages x buckets.
    Without any labelled text the model has no language.
    """
    labelled = docs.select("text", "lang").dropna()
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros((SCRIPTS.max() + 1, 0)))
    number, width = {name: i for i, name in enumerate(languages)}, BUCKETS + SCRIPTS.max() + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * width, np.int64)
        for batch in slices(batches, 0):
            raw, bounds = text_bytes(batch.column(0))
            if not len(raw):
                continue
            base = np.array([number[x] for x in batch.column(1).to_pylist()]) * width
            starts, ends, first = word_spans(raw, bounds)
            totals += np.bincount(_triples(raw, bounds) + np.repeat(base, np.diff(bounds)), minlength=len(totals))
            totals += np.bincount(BUCKETS + _script(raw, starts, ends) + np.repeat(base, np.diff(first)), minlength=len(totals))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    summed = labelled.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(languages) * width)
    totals[summed["at"]] = summed["n"]
    totals = totals.reshape(len(languages), width).T
    return Model(languages, totals[:BUCKETS], totals[BUCKETS:])


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The best state of each word, given scores (word x state) and the first word of each text (n + 1)."""
    states = np.zeros(len(scores), np.int32)
    order, active = in_step(np.diff(first))
    at = first[:-1][order]
    stay = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int32)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        if t:
            now = total[:n]
            top = now.argmax(axis=1)
            change = now[np.arange(n), top] - switch
            best[at[:n] + t] = top
            stay[at[:n] + t] = kept = now >= change[:, None]
            np.copyto(now, change[:, None], where=~kept)
        total[:n] += scores[at[:n] + t]
    state = np.zeros(len(order), np.int64)
    above = 0
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        state[above:n] = total[above:n].argmax(axis=1)
        above = n
        here = at[:n] + t
        states[here] = state[:n]
        if t:
            state[:n] = np.where(stay[here, state[:n]], state[:n], best[here])
    return states


def identify(docs: DataFrame, model: Model, switch: float = SWITCH, carry: bool = False) -> DataFrame:
    """Label the spans of every whole text and name its main language.

    Returns doc_id, lang_pred (the language of most of the text; `und` if the text is null or has no letter,
    or the model has no language), score (its share of the words' bytes, 0 to 1), foreign (whether the text
    is mostly in scripts that no language of the model is written in, which makes lang_pred a mere guess) and
    spans: start and end in bytes of the UTF-8 text, and lang. Repeated rows each give a row; other columns
    are ignored, or come along in the struct `carried`, the text beside it, if `carry` is set.
    """
    schema = "doc_id long, lang_pred string, score double, foreign boolean, spans array<struct<start: long, end: long, lang: string>>"
    rows = carried(docs, carry)
    out = with_carried(rows, f"{schema}, text string") if carry else StructType.fromDDL(schema)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, 1, 2 << 20):
            raw, bounds = text_bytes(batch.column(1))
            ascii_letters = np.append(0, np.cumsum(((raw | 32) >= 97) & ((raw | 32) <= 122)))[bounds]
            lettered = np.diff(ascii_letters) > 0
            for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)):
                lettered[i] = any(map(str.isalpha, batch.column(1)[int(i)].as_py()))
            starts, ends, first = word_spans(raw, bounds)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            size, foreign = len(model.languages), np.zeros(batch.num_rows, bool)
            if not size or not len(starts):
                lettered[:] = False
                states = np.zeros(len(starts), np.int32)
            else:
                triples = _triples(raw, bounds)
                scores = np.empty((len(starts), size), np.float32)
                edges = np.column_stack([starts, ends]).ravel()
                for k in range(size):
                    values = np.append(model.scores[triples, k], np.float32(0))
                    scores[:, k] = np.add.reduceat(values, edges)[::2]
                script = _script(raw, starts, ends)
                scores[~model.candidates[script]] -= 4 * switch
                states = viterbi(scores, first, switch)
                if model.foreign[script].any():
                    letters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
                    letters = letters[ends] - letters[starts]
                    foreign = 2 * np.bincount(doc, letters * model.foreign[script], batch.num_rows) > np.bincount(doc, letters, batch.num_rows)
            weight = np.bincount(doc * max(size, 1) + states, ends - starts, batch.num_rows * max(size, 1)).reshape(batch.num_rows, -1)
            top = np.where(lettered, weight.argmax(axis=1), size)
            share = np.where(lettered, weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1), 0.0)
            change = np.ones(len(starts), bool)
            change[1:] = (states[1:] != states[:-1]) | (doc[1:] != doc[:-1])
            change &= lettered[doc]
            opens = np.flatnonzero(change)
            closes = np.minimum(np.append(opens[1:], len(starts)), first[doc[opens] + 1]) - 1
            begin = bounds[doc[opens]]
            spans = pa.StructArray.from_arrays(
                [pa.array(starts[opens] - begin), pa.array(ends[closes] - begin), pa.array(names[states[opens]], pa.string())],
                fields=list(span_type.value_type),
            )
            at = np.searchsorted(doc[opens], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[top], pa.string()), pa.array(share), pa.array(foreign & lettered), pa.ListArray.from_arrays(at, spans).cast(span_type), *batch.columns[1:][: 2 * carry]],
                [field.name for field in out],
            )

    return rows.mapInArrow(label, out)
