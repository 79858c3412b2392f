"""Token groups and links against a plain walk over the byte offsets."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import ODD_ROWS
from tidewater.llm.token_alignment import align, token_alignment
from tidewater.llm.token_ids import read_ranks


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        return read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")), file.read()


def cut_groups(a, b):
    """Tokens as (id, length); the cut is wherever both sides have read as many bytes."""
    groups, left, right, behind = [], [], [], 0
    b = iter(b)
    for number, length in a:
        left.append(number)
        behind += length
        while behind > 0:
            other, other_length = next(b)
            right.append(other)
            behind -= other_length
        if behind == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_groups_equal_a_walk_over_the_offsets():
    pick = random.Random(3)
    for _ in range(300):
        total = pick.randint(1, 60)
        ends = [np.array(sorted(set(pick.choices(range(1, total + 1), k=pick.randint(0, total)) + [total]))) for _ in range(2)]
        both = np.intersect1d(*ends)
        for found, own in zip(align(*ends), ends):
            assert found.tolist() == np.searchsorted(both, own).tolist()


def test_links_equal_a_plain_count(spark, vocabularies, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    ranks, model = vocabularies
    # Made-up texts: words, accents, runs of one character, white space, and signs that stand for tokens.
    pick = random.Random(8)
    parts = ["the ", "running ", "größte ", "naïve", "aaaaaaa", "    ", "\n\n", "<|endoftext|>", "<s>", "12345", "😀", "漢字", "ﬁ", "."]
    texts = [None, "", " ", *("".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(120)), "na" * 3000]
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=model)
    length = {rank: len(token) for token, rank in ranks.items()}

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    groups, linked = {}, defaultdict(int)
    for i, text in enumerate(texts):
        b = second.encode(text or "")
        known = text and b"".join(map(piece_bytes, b)) == (" " + text).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if known else []
        groups[i] = cut_groups([(t, length[t]) for t in a], [(t, len(piece_bytes(t))) for t in b]) if known else []
        for pair in {(x, y) for left, right in groups[i] for x in left for y in right}:
            linked[pair] += 1
    top = Counter()
    for (x, _), n in linked.items():
        top[x] = max(top[x], n)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = token_alignment(rows, ranks, model).collect()
    assert len(found) == len(texts)
    for row in found:
        own = groups[row.doc_id]
        links = [(x, y) for left, right in own for x in left for y in right]
        assert row.groups == ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        assert (row.n_a, row.n_b) == (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own))
        assert (row.n_groups, row.n_links) == (len(own), len(links))
        assert row.n_best == sum(linked[p] == top[p[0]] for p in links)
        assert row.count_sum == sum(linked[p] for p in links)


def test_odd_rows_are_kept(odd_docs, no_docs, vocabularies):
    found = token_alignment(odd_docs, *vocabularies, digest=True).collect()
    assert len(found) == len(ODD_ROWS)
    assert all(r.groups == "" and r.n_links == 0 for r in found if r.doc_id in (3, 4))
    assert token_alignment(no_docs, *vocabularies).count() == 0
