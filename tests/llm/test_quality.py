import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import quality


def plain(text):
    """The counts by their definitions, one text at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "longest_repeat": longest if longest >= 8 else 0,
    }


def texts():
    """Invented texts with repeats of many lengths, odd white space, symbols, and null and empty ones."""
    rng = np.random.default_rng(11)
    word = lambda n, k: " ".join(f"wé{i}" for i in rng.integers(0, k, n))
    out = [None, "", " \n ", "a", "a " * 100, "x y\nx y\n\n\nz #|<\nx y", "tail\n", "\nhead"]
    for _ in range(60):
        part = word(int(rng.integers(5, 40)), 50)
        out.append(f"{word(20, 500)} {part}\n{word(int(rng.integers(0, 9)), 500)} {part} {word(3, 9)}{rng.choice(['', chr(10) + part])}")
    return [*out, "ab ba " * 40 + "c", word(90, 2)]


def test_measures_equal_their_definitions():
    data = texts()
    got = quality.measure(pa.array(data, pa.string()))
    for i, text in enumerate(data):
        assert {k: int(v[i]) for k, v in got.items()} == plain(text), text


def test_verdicts_and_other_columns(spark):
    good, half = " ".join(f"w{i}" for i in range(400)), " ".join(f"v{i}" for i in range(120))
    rows = [(1, good, 5), (2, "too short", 6), (3, "same words again and again in this text " * 9, 7), (4, None, 8), (5, f"{good} {good[:0]}{half} {' '.join(f'u{i}' for i in range(500))} {half}", 9)]
    out = quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    got = {r.row.doc_id: r for r in out.collect()}
    assert {i: r.quality.kept for i, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert not got[5].quality.base_failed and got[5].quality.longest_repeat == 120
    assert [tuple(got[i].row) for i, *_ in rows] == rows


def test_empty_table(spark):
    assert quality.with_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
