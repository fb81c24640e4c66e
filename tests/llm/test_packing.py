import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from spokewise.llm import packing


def gapless(pieces):
    at = 0
    for start, length in sorted(pieces):
        assert start == at
        at += length
    return at


def check(rows, size):
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    used = [gapless(v) for v in sequences.values()]
    assert max(used) <= size and all(gapless(v) == n for (_, n), v in docs.items())
    return 1 - sum(used) / (size * len(used))


def test_all_ids_are_packed_once_with_little_padding(sample):
    rows = packing.pack_documents(sample).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in sample.select("doc_id").collect()}
    assert check(rows, 2048) < 0.02


def test_ids_are_those_of_the_tokenizer():
    text = "Déjà vu: 1,234 tokens  \n\n<|endoftext|> don't 😀"
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.token_ids(text).tolist() == own.encode(text, add_special_tokens=False).ids + [1]
    assert packing.token_ids(None).tolist() == packing.token_ids("").tolist() == [1]


def test_null_texts_long_texts_and_empty_tables(documents):
    df = documents([(1, None), (2, ""), (3, "word " * 30_000), (4, "x")] + [(5 + i, "ab cd " * i) for i in range(40)])
    assert check(packing.pack_documents(df, length=512).collect(), 512) < 0.05
    assert packing.pack_documents(df.where("false")).count() == 0


def test_patterns_reach_the_lower_bound():
    # Halves and thirds fill sequences exactly: 5 * 0.5 + 9 / 3 = 5.5 sequences at least.
    lengths, counts = np.array([4, 6]), np.array([9.0, 5.0])
    patterns, use = packing.solve_patterns(lengths, counts, 12)
    assert np.allclose(patterns @ use, counts) and np.isclose(use.sum(), 5.5)


def test_long_runs_of_spaces_keep_their_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "one" + " " * 2_000_000 + "two\n\n three"
    assert packing.token_ids(text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
