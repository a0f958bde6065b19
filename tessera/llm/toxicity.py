"""Toxicity scores from compression: which dictionaries shorten a text, those of toxic or of ordinary texts.

The dictionaries are learnt from labelled texts. Zstandard trains one on the toxic
texts and one on the ordinary ones; every window of a text is compressed with both,
and the difference in length says which class it resembles. A third dictionary holds
the words, and beginnings of words, whose presence makes a text likelier toxic than
not; the bytes that it saves against none are the window's gain. A logistic curve,
fitted on training texts that the dictionaries did not see, turns the figures of a
text's windows into a score between 0 and 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import scan, text_slices, window_hashes
from tessera.runtime import read_table

WINDOW = 48
#: Greatest number of labelled texts that a model is fitted on.
SAMPLE = 8000
#: A string counts as if it had also been seen in so many texts of the usual mix of classes.
PRIOR_TEXTS = 8
THRESHOLD = 0.3
#: Ends every window, so that short windows compress at all and matches at their end are found.
_TAIL = 24
MAX_DICTIONARY = 1 << 16
#: Bytes of a trained dictionary, and of the windows that it is trained on.
TRAINED_BYTES = 1 << 14
TRAINED_ON = 4 << 20
#: The dictionary to compare with: it fits no text.
NO_STRINGS = bytes(16)


def _strings(word: str) -> list[str]:
    return [f" {word} ", *(f" {word[:n]}" for n in (4, 5, 6, 7) if len(word) > n)]


def telling_strings(texts: list[str], others: list[str]) -> bytes:
    """Words and beginnings of words that tell ``texts`` from ``others``, most frequent last.

    The share of ``texts`` among all texts with a string, drawn towards their
    overall share while the string is rare, must lie more than halfway from that
    to 1. Of a word and its beginnings only the most telling one is taken.
    """
    counts, there = (Counter(s for text in part for s in {s for w in set(text.split()) for s in _strings(w)}) for part in (texts, others))
    usual = len(texts) / max(1, len(texts) + len(others))
    share = {s: (n + PRIOR_TEXTS * usual) / (n + there[s] + PRIOR_TEXTS) for s, n in counts.items()}
    found: Counter[str] = Counter()
    for text in texts:
        best = (max(_strings(w), key=lambda s: (share[s], len(s))) for w in set(text.split()))
        found.update(s for s in best if 2 * share[s] > 1 + usual)
    chosen: list[str] = []
    for s in sorted(found, key=lambda s: (-found[s], -len(s), s)):
        if not any(c.strip() in s or s.strip() in c for c in chosen):
            chosen.append(s)
    return "".join(reversed(chosen)).encode()[-MAX_DICTIONARY:] + NO_STRINGS


def trained_dictionary(texts: list[str]) -> bytes:
    """A dictionary that zstandard trains on the windows of ``texts``, the same number of each text.

    Too few texts to train on are themselves the dictionary.
    """
    each = max(1, TRAINED_ON // WINDOW // max(1, len(texts)))
    windows = [text[at : at + WINDOW].encode() for text in texts for at in range(0, min(len(text), each * WINDOW), WINDOW)]
    try:
        return zstandard.train_dictionary(TRAINED_BYTES, windows, k=WINDOW, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[-TRAINED_BYTES:] + NO_STRINGS


def window_gains(texts: pa.Array, strings: bytes, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: greatest gain of a window by ``strings``, mean gain, share of windows with a clear gain, number of
    those; mean and greatest number of bytes that ``toxic`` makes a window shorter than ``ordinary``.
    """
    words = scan(texts, lower=True)
    out = np.zeros((len(texts), 6))
    if not len(words.starts):
        return out
    doc = words.doc_of_word()
    cell = (words.starts - words.text_start[doc]) // WINDOW
    heads = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    doc = doc[heads]
    # The white space around a window belongs to it: strings begin and end with it.
    starts = np.maximum(words.starts[heads] - 1, words.text_start[doc])
    ends = np.minimum(np.append(words.ends[heads[1:] - 1], words.ends[-1]) + 1, words.text_start[doc + 1])
    sizes = ends - starts
    at = np.concatenate(([0], np.cumsum(sizes + _TAIL)))
    data, step = np.zeros(at[-1], dtype=np.uint8), np.arange(sizes.sum())
    before = np.cumsum(sizes) - sizes
    data[step + np.repeat(at[:-1] - before, sizes)] = words.data[step + np.repeat(starts - before, sizes)]
    windows = zstandard.BufferWithSegments(data.tobytes(), np.stack([at[:-1], sizes + _TAIL], axis=1).astype("<u8").tobytes())
    lengths = []
    for content in (NO_STRINGS, strings, ordinary, toxic):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=5, strategy=zstandard.STRATEGY_BTLAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
        packed = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).multi_compress_to_buffer(windows, threads=1)
        lengths.append(np.fromiter(map(len, packed), dtype=np.int64, count=len(heads)))
    gain = np.maximum(lengths[0] - lengths[1], 0)
    number = np.bincount(doc, minlength=len(texts))
    np.maximum.at(out[:, 0], doc, gain)
    out[:, 3] = np.bincount(doc, weights=gain >= 3, minlength=len(texts))
    out[:, 1] = np.bincount(doc, weights=gain, minlength=len(texts)) / np.maximum(number, 1)
    out[:, 2] = out[:, 3] / np.maximum(number, 1)
    out[:, 3] = np.log1p(out[:, 3])
    nearer = lengths[2] - lengths[3]
    out[:, 4] = np.bincount(doc, weights=nearer, minlength=len(texts)) / np.maximum(number, 1)
    np.maximum.at(out[:, 5], doc, nearer)
    return out


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, intercept last."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights)), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return weights


def fit(texts: list[str], labels: list[int]) -> tuple[tuple[bytes, bytes, bytes], np.ndarray]:
    """The dictionaries and the curve from labelled texts; any number of either class will do.

    Near copies would make a text's own words look telling, so of texts that
    share one of their smallest three-word hashes only the first counts for the
    dictionaries.
    """
    texts = [t.lower() for t in texts]
    distinct, seen = [], set()
    for i in range(0, len(texts), 2):
        words = scan(pa.array([texts[i]]))
        least = set(np.sort(window_hashes(words.hashes(), words.first, 3)[1])[:8].tolist())
        if not least & seen:
            distinct.append(i)
        seen |= least
    toxic, ordinary = ([texts[i] for i in distinct if labels[i] == label] for label in (1, 0))
    dictionaries = telling_strings(toxic, ordinary), trained_dictionary(toxic), trained_dictionary(ordinary)
    return dictionaries, fit_curve(window_gains(pa.array(texts[1::2], pa.string()), *dictionaries), np.array(labels[1::2], dtype=float))


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score of every row of ``docs`` (doc_id, text), by a model of ``labelled`` (doc_id, toxic).

    The model sees at most ``SAMPLE`` labelled rows, chosen by a hash of their
    id; scoring covers whole texts. Null and empty texts get the curve's base score.
    """
    sample = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null").select("text", "toxic", "doc_id").toArrow()
    rows = rows.take(np.argsort(np.asarray(rows["doc_id"]), kind="stable"))
    dictionaries, weights = fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 1 << 20):
            value = window_gains(part.column(1), *dictionaries) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_digest(spark, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from three quarters of ``labels``; the other quarter is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
