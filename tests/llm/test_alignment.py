"""Token alignment, against a plain walk over both token lists. All texts are made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorlake.llm import alignment

SCHEMA = "doc_id long, text string, row string, a string, n_a string, pair string"
TEXTS = [
    None,
    "",
    " ",
    "word",
    "A <|endoftext|> and </s> <s> <unk> in plain text",
    "tabs\t\tand   gaps \n\n end  ",
    "ümläut 漢字 \U0001f600 zero\x00byte",
    "a mark that the pieces use for a space: ▁",
    "the cat sat on the mat",
    "the cat sat on the mat",
    "The Cat's 12,345 mats aren't antidisestablishmentarian. " * 40,
]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def _walk(ones, others, tables):
    """Links and groups of one text, token by token."""
    sizes = [[int(table[2][token]) for token in tokens] for tokens, table in zip((ones, others), tables)]
    links, groups, at, ends, open_groups = [], [], [0, 0], [sizes[0][0], sizes[1][0]], [[ones[0]], [others[0]]]
    while True:
        links.append((ones[at[0]], others[at[1]]))
        behind = [side for side in (0, 1) if ends[side] == min(ends)]
        if len(behind) == 2:
            groups.append("|".join(",".join(map(str, tokens)) for tokens in open_groups))
            open_groups = [[], []]
            if at[0] + 1 == len(ones):
                return links, groups
        for side in behind:
            at[side] += 1
            ends[side] += sizes[side][at[side]]
            open_groups[side].append((ones, others)[side][at[side]])


def _plain(texts):
    _, other, *tables = alignment.load_tokenizers(*_files())
    one = Tokenizer.from_file(_files()[0])
    one.encode_special_tokens = True
    found = []
    for text in texts:
        tokens = [one.encode(" " + (text or ""), add_special_tokens=False).ids, other.encode(text or "")]
        spelt = [
            b"".join(bytes(table[0][table[1][token] : table[1][token] + table[2][token]]) for token in side)
            for side, table in zip(tokens, tables)
        ]
        same = text and spelt == [(" " + text).encode()] * 2
        found.append((tokens, *_walk(*tokens, tables)) if same else None)
    count = Counter(pair for row in found if row for pair in set(row[1]))
    best = {}
    for (token, _), documents in count.items():
        best[token] = max(documents, best.get(token, 0))
    return [
        (
            *map(len, row[0]), len(row[2]), len(row[1]),
            sum(count[pair] == best[pair[0]] for pair in row[1]), sum(count[pair] for pair in row[1]),
            hashlib.sha256(";".join(row[2]).encode()).hexdigest(),
        )
        if row
        else (0, 0, 0, 0, 0, 0, "")
        for row in found
    ]


@pytest.mark.parametrize("most", [None, 50])
def test_alignment_equals_a_walk_over_the_tokens(spark, monkeypatch, most):
    if most:  # several passes over the pairs, sums in several steps, and texts in parts
        monkeypatch.setattr(alignment, "PASS_PAIRS", most)
        monkeypatch.setattr(alignment, "FAN", 2)
        monkeypatch.setattr(alignment, "PART_CHARS", 30)
    rows = [(key, text, "r", "a", "n", "p") for key, text in enumerate(TEXTS)]
    found = alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *_files()).collect()
    want = _plain(TEXTS)
    assert sorted(tuple(row) for row in found) == [(key, *row) for key, row in enumerate(want)]
    assert want[7] == (0, 0, 0, 0, 0, 0, "")


def test_an_empty_table_has_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *_files()).count() == 0


def test_the_hash_is_perfect_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 5000))
    levels, ordered = alignment.perfect_hash(keys)
    found = alignment.hash_of(keys, levels, ordered)
    assert sorted(found) == list(range(len(keys))) and (ordered[found] == keys).all()
    assert (alignment.hash_of(keys + (1 << 41), levels, ordered) == -1).all()
    assert alignment.hash_of(keys, *alignment.perfect_hash(keys[:0])).tolist() == [-1] * len(keys)
