import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_as_it_is(name):
    """Invented texts with the tokenizer's own special tokens in every position."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    parts = ["<|endoftext|>", "<|startoftext|>", "x", " y", "  ", "\n", "a.", "7", "<|", "|>", "é", " \t", "endoftext", "!?", "　"]
    rng = np.random.default_rng(5)
    texts = ["x <|endoftext|> y", "<|endoftext|>", None, ""] + ["".join(parts[i] for i in rng.integers(0, len(parts), 9)) for _ in range(2000)]
    ids, sizes = tokens.Encoder(path).encode(pa.array(texts), 1)
    plain = Tokenizer.from_file(path)
    ends = np.cumsum(sizes)
    for text, end, size in zip(texts, ends, sizes):
        assert ids[end - size : end].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1], text
