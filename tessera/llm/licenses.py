"""Licence notices in documents: exact phrases, and an exact set-similarity join with templates.

The blocks of text to join are all runs of words as long as a template, over line
breaks as well. A block matches if it holds at least ``THRESHOLD`` of the
template's distinct words, among them those that name the licence, where the
template does so. Words are put in order of their frequency over all documents,
rarest first. A matching block must hold one of a template's first words in that
order (prefix filter); only around these, and only where enough template words lie
close by (length filter), are blocks counted, all of them, so that no match is lost.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordscan import ALNUM, scan, text_slices
from tessera.runtime import read_table

THRESHOLD = 0.8
#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual wording of notices: label, text, and the words in it that name the licence.
TEMPLATES = [
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc", "Licensed under CC BY 4.0", "cc"),
    ("cc", "Licensed under CC BY-SA 4.0", "cc"),
    ("cc", "Licensed under CC BY-NC 4.0", "cc"),
]
#: Weight of a naming word in a block's count, above any number of words.
_NAMING = 1 << 20


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))


def _word_hashes(words: list[str]) -> np.ndarray:
    return scan(pa.array(words, pa.string()), ALNUM).hashes()


def _numbers(hashes: np.ndarray, known: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Position in the vocabulary of every word, or -1; ``known`` is sorted, ``order`` maps back."""
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, order[place], -1)


def block_counts(place: np.ndarray, word: np.ndarray, weight: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of blocks of ``length`` places, and the weight of the distinct words in each.

    Every count that any block reaches is among them. A word at a place counts for
    the blocks that begin behind its last occurrence before, so that a block counts it once.
    """
    order = np.lexsort((place, word))
    again = order[1:][word[order[1:]] == word[order[:-1]]]
    opens = place - length + 1
    opens[again] = np.maximum(opens[again], place[order[:-1][word[order[1:]] == word[order[:-1]]]] + 1)
    starts, change = np.concatenate((opens, place + 1)), np.concatenate((weight[word], -weight[word]))
    order = np.argsort(starts, kind="stable")
    starts, sums = starts[order], np.cumsum(change[order])
    last = np.append(starts[1:] != starts[:-1], True)
    return starts[last], sums[last]


def license_notices(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text); null and empty texts have none.

    score is 1 for a phrase, else the greatest share of a template's words in a
    block that matches it, else 0. Repeated rows get the same labels each.
    """
    sets = [set(_words(text)) for _, text, _ in templates]
    phrases = [(_words(p), label) for p, label in PHRASES.items()]
    vocabulary = sorted(set().union(*sets, *(p for p, _ in phrases)))
    hashes = _word_hashes(vocabulary)
    order = np.argsort(hashes)
    known = hashes[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for part in text_slices(batches, 0):
            found = _numbers(scan(part.column(0), ALNUM, lower=True).hashes(), known, order)
            total += np.bincount(found[found >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counts = dict.fromkeys(range(len(vocabulary)), 0)
    counts |= {r["word"]: r["n"] for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    number = {w: i for i, w in enumerate(vocabulary)}
    rank = {i: r for r, i in enumerate(sorted(counts, key=lambda i: (counts[i], vocabulary[i])))}
    # Of each template: its words' own numbers, which are rare ones, their weights, its length and the words needed.
    plans = []
    for words, (_, text, naming) in zip(sets, templates):
        ranked = sorted(words, key=lambda w: rank[number[w]])
        needed = math.ceil(threshold * len(words) - 1e-9)
        own = np.full(len(vocabulary) + 1, -1)
        own[[number[w] for w in ranked]] = np.arange(len(ranked))
        weight = np.array([1 + _NAMING * (w in _words(naming)) for w in ranked])
        plans.append((own, len(ranked) - needed + 1, weight, len(_words(text)), needed, len(_words(naming))))
    gap = 2 * max(length for *_, length, _, _ in plans)
    wanted = [([number[w] for w in p], label) for p, label in phrases]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1):
            words = scan(part.column(1), ALNUM, lower=True)
            n, size = len(part), len(words.starts)
            found, doc = _numbers(words.hashes(), known, order), words.doc_of_word()
            base, scores, places = [set() for _ in range(n)], np.zeros(n), []
            for phrase, label in wanted:
                at = np.flatnonzero(found == phrase[0])
                at = at[at + len(phrase) <= size]
                for step, word in enumerate(phrase):
                    at = at[(found[at + step] == word) & (doc[at + step] == doc[at])]
                places.append(at)
                for d in set(doc[at].tolist()):
                    base[d].add(label)
                    scores[d] = 1.0
            at = np.sort(np.concatenate(places))
            first, last = np.searchsorted(doc[at], np.arange(n)), np.searchsorted(doc[at], np.arange(n), side="right")
            labels = [set(x) for x in base]
            # Texts are moved apart, so that no block reaches from one into the next.
            begins = words.first[:-1] + gap * np.arange(n)
            held = np.flatnonzero(found >= 0)
            for (label, _, _), (own, prefix, weight, length, needed, naming) in zip(templates, plans):
                mine = held[own[found[held]] >= 0]
                word, place = own[found[mine]], mine + gap * doc[mine]
                rare = place[word < prefix]
                near = np.searchsorted(rare, place - length, side="right") < np.searchsorted(rare, place + length)
                near &= np.searchsorted(place, place + length) - np.searchsorted(place, place - length, side="right") >= needed
                if not near.any():
                    continue
                starts, counts = block_counts(place[near], word[near], weight, length)
                hit = (counts % _NAMING >= needed) & (counts // _NAMING == naming)
                for d, n_words in zip((np.searchsorted(begins - length, starts[hit], side="right") - 1).tolist(), (counts[hit] % _NAMING).tolist()):
                    labels[d].add(label)
                    scores[d] = max(scores[d], n_words / len(weight))
            none = last == first
            start = words.first[:-1]
            edge = lambda i: pa.array((at[np.clip(i, 0, max(len(at) - 1, 0))] if len(at) else np.zeros(n, np.int64)) - start, pa.int64(), mask=none)
            joined = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.first)), pa.array(last - first), edge(first), edge(last - 1), joined(base), joined(labels), pa.array(scores)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kinds = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(match, kinds)


def license_digest(spark, tables_dir: str) -> DataFrame:
    """Licence notices of every row of ``documents``."""
    return license_notices(read_table(spark, tables_dir, "documents"))
