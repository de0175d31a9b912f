"""Spelling variants, token alignment and near embeddings against plain Python; all inputs are made up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import embedding_dedup, spelling, token_alignment
from txnrisk.llm.tokenizers import BytePairs, Pieces

DOCS = "doc_id long, text string, word string, n long"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_match_all_pairs(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("ab\u00e9") for _ in range(rng.randint(2, 8))) for _ in range(400)} | {"a" * 3000, "a" * 3001})
    rows = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    counts = {w: i + 1 for i, w in enumerate(words)}
    want = {(a, b, counts[b]) for a in words for b in words if near(a, b)}
    for block in (spelling.BLOCK, 20):  # 20: every common half is dealt over several blocks
        got = [tuple(r) for r in spelling.near_words(rows, block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_forms_lead_to_the_most_frequent_spelling(spark):
    words = {"receive": 1000, "recieve": 3, "receve": 100, "receeve": 100, "recve": 10, "recv": 1, "other": 5}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert got["receve"].form == "receive" and got["receve"].form_n == 1000
    assert (got["recv"].form, got["recv"].root) == ("recve", "receive")
    assert (got["other"].form, got["other"].root, got["other"].n_near, got["other"].form_n) == (None, "other", 0, None)
    assert spelling.spelling_variants(rows.where("n < 0")).count() == 0


def test_words_of_null_and_empty_texts(spark):
    texts = [None, "", "Stra\u00dfen stra\u00dfen", "abcdefgh " * 40, "x" * 50_000 + " " + "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], DOCS)
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got.get("stra\u00dfen") == 2 and sum(got.values()) == 44 and max(map(len, got)) >= 49_999
    assert spelling.word_counts(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Aligner(*(kind(os.path.join(folder, name)) for kind, name in zip(
        (BytePairs, Pieces), token_alignment.VOCABULARIES)))


def plain_alignment(aligner, text):
    """Groups as text, and all overlapping pairs of token ids, from the spans of all tokens."""
    spans = []
    for side, ids in zip(aligner.sides, aligner.encode(text or "")):
        ends = np.cumsum([len(side.tokens()[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids.tolist())))
    pairs = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    return ";".join(groups), pairs


def test_alignment_matches_all_pairs_of_spans(spark, aligner):
    texts = ["internationalisation of tokenizers", "na\u00efve caf\u00e9 \U0001f600 12345", None, "", " ", "a", "\ttabs  and\nlines ",
             "<|endoftext|> is text", "\uff21\uff22", "word " * 300, "word " * 300]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in token_alignment.alignment_digests(docs, aligner).collect()}
    plain = {i: plain_alignment(aligner, t) for i, t in enumerate(texts)}
    counts = Counter(p for _, pairs in plain.values() for p in pairs)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (groups, pairs) in plain.items():
        r = got[i]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_links, r.n_groups) == (len(pairs), groups.count("|"))
        assert r.count_sum == sum(counts[p] for p in pairs)
        assert r.n_best == sum(counts[p] == most[p[1]] for p in pairs)
    assert (got[2].n_a, got[2].n_b) == (0, 0) and got[0].n_a > 0
    assert token_alignment.alignment_digests(docs.limit(0), aligner).count() == 0


def test_pieces_of_a_merge_find_the_same_overlaps():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.append(np.sort(rng.choice(60, rng.integers(1, 40), replace=False)), 60) for _ in range(2))
        whole = [x.tolist() for x in token_alignment.overlaps(a, b)]
        for piece in (1, 2, 7):
            cut = [x.tolist() for x in token_alignment.overlaps(a, b, piece)]
            assert sorted(zip(*cut[:2])) == sorted(zip(*whole[:2])) and cut[2:] == whole[2:]
            at_a, at_b = token_alignment.cuts(a, b, piece)
            assert set(np.diff(at_a + at_b)[:-1]) <= {piece}


def test_long_gaps_do_not_change_tokens():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.VOCABULARIES[0])
    mine, theirs = BytePairs(path), Tokenizer.from_file(path)
    theirs.encode_special_tokens = True
    for text in ("a" + " " * 4000 + "b", "\n" * 3000, "x \t" + " " * 2000 + "\n y", "<|endoftext|>"):
        assert mine.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert len(mine.encode(" " * 2_000_000 + "a")) > 0


def test_near_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    rows = [base[i % 40] * (1 + i % 3) + rng.normal(size=16) * 0.15 * (i % 4) for i in range(300)] + [base[0]] * 5
    vectors = [r.tolist() for r in rows] + [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16, [1.0, 0.0], [1e300, 0.0]]
    table = spark.createDataFrame([(i + 1, v, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, node string")
    got = {r.vec_id: r for r in embedding_dedup.near_embeddings(table).collect()}
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = units @ units.T >= embedding_dedup.COSINE
    first = np.arange(len(rows))
    while True:
        moved = np.where(linked, first, len(rows)).min(axis=1)
        if (moved == first).all():
            break
        first = moved
    found = sum(r.n_links for r in got.values() if r.vec_id <= len(rows))
    assert found >= 0.99 * (linked.sum() - len(rows))
    assert all(got[i + 1].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert sum(got[i + 1].component_id == first[i] + 1 for i in range(len(rows))) >= 0.99 * len(rows)
    odd = [got[i] for i in range(len(rows) + 1, len(vectors) - 1)]
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in odd)
    assert got[len(vectors)].n_links == got[len(vectors) - 1].n_links == 1
    assert embedding_dedup.near_embeddings(table.limit(0)).count() == 0
