from tessera.llm import licenses

# Invented texts around licence notices.
ROWS = [
    (1, "Some text.\nReleased under the MIT License.\nMIT-license again"),
    (2, "licensed, under CC BY-NC 4.0"),
    (3, "An Apache licence is not an apache\tLICENSE, nor mit general public license"),
    (4, None),
    (5, ""),
    (6, "released under the\nmit\n\nlicense"),
    (7, "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    (None, "under by nc"),
]


def test_labels_and_places(spark):
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_notices(spark.createDataFrame(ROWS, "doc_id long, text string")).collect()}
    assert got[1] == (10, 2, 5, 7, "mit", "mit", 1.0)
    assert got[2][:5] == (7, 0, None, None, "") and got[2][5:] == ("cc", 1.0)
    assert got[3][1:5] == (2, 6, 10, "apache,gpl")
    assert got[4] == got[5] == (0, 0, None, None, "", "", 0.0)
    assert got[6][1:5] == (1, 3, 3, "mit")
    assert got[7][4:6] == ("", "mit") and 0.8 <= got[7][6] < 1
    assert got[None][1:] == (0, None, None, "", "", 0.0)


# The usual beginnings of licence notices, wrapped as they are in source files.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
    "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "apache": """# Licensed under the Apache License, Version
# 2.0 (the "License"); you may not use this file except in compliance with the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License""",
    "": "Licensed under the Mozilla Public License, Version 2.0. If a copy of the MPL was not\ndistributed with this file, You can obtain one",
}


def test_wrapped_notices_get_their_own_label(spark):
    rows = [(i, f"{before}{text}{behind}", label) for label, text in NOTICES.items() for i, (before, behind) in enumerate([("", ""), ("Some words.\n\n", "\nand more " * 9)])]
    rows += [(9, "Released under the Apache License", "apache"), (9, "the license under which this is released by the mit, or the like", "")]
    docs = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_notices(docs).collect()} == {i: label for i, (*_, label) in enumerate(rows)}


def test_join_equals_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(6)
    pool = sorted({w for _, t, _ in licenses.TEMPLATES for w in licenses._words(t)} | {f"other{i}" for i in range(10)})
    lines = [" ".join(rng.choice(pool[: int(rng.integers(5, len(pool)))], int(rng.integers(1, 90)))) for _ in range(500)]
    lines += ["\n".join([*rng.permutation(licenses._words(licenses.TEMPLATES[int(rng.integers(9))][1])), *rng.choice(pool, 5)]) for _ in range(100)]
    for size in (600, 7):
        got = licenses.license_notices(spark.createDataFrame(list(enumerate(lines[-size:])), "doc_id long, text string"), threshold=0.6).collect()
        hits = 0
        for r in got:
            words, want, base = licenses._words(lines[-size:][r.doc_id]), {}, []
            for label, text, naming in licenses.TEMPLATES:
                template, length = set(licenses._words(text)), len(licenses._words(text))
                for i in range(max(1, len(words) - length + 1)):
                    common = template & set(words[i : i + length])
                    if len(common) >= 0.6 * len(template) - 1e-9 and common >= set(licenses._words(naming)):
                        want[label] = max(want.get(label, 0), len(common) / len(template))
            for phrase, label in licenses.PHRASES.items():
                base += [(i, label) for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
            assert set(filter(None, r.labels.split(","))) == want.keys() | {label for _, label in base}
            assert r.score == (1 if base else max(want.values(), default=0))
            assert (r.n_base, r.first_word, r.last_word) == (len(base), min(base, default=(None,))[0], max(base, default=(None,))[0])
            hits += bool(want)
        assert hits > 3


def test_empty_table(spark):
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
