"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from txnrisk.llm import (decontaminate, fingerprints, language, language_model, line_dedup, mixing,
                         near_dedup, personal_data, quality, quota_tree, shared_sums, token_counts)
from txnrisk.llm.text import whole

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ban", "den", "fis", "gor", "hul")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table_of(spark, texts, source="a", first=0):
    return spark.createDataFrame([(i + first, t, "xx", source, None) for i, t in enumerate(texts)], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def groups_by_hand(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 120)
    texts = [None, "", " \t", "Ka lo", "ka LO", "one", base, base.upper(), prose(2, 4000)]
    texts += [edited(base, i, i % 6) for i in range(60)] + [prose(100 + i, 60) for i in range(30)]
    texts += [edited(prose(2, 4000), 5, 20), "É x y z w", "é x y z w"]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(table_of(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == groups_by_hand(texts)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_a_near_copy_leaves_other_texts_of_its_id(spark):
    copy, other = prose(1, 120), prose(2, 120)
    docs = table_of(spark, [copy, copy]).union(table_of(spark, [other], first=1))
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, copy), (1, other)]
    assert kept.columns == docs.columns


def test_lines_that_three_documents_repeat_stay_in_the_last(spark):
    menu, short = "Home | About us | Contact", "too short"
    texts = [f"{menu}\nfirst\n{short}", f"a\n  {menu.upper()}\t\nb", f"{menu}\nlast\n{menu}", short, short, None, "",
             "x\n" * 3000 + menu]
    rows = {r.doc_id: r for r in line_dedup.count_repeated_lines(table_of(spark, texts)).collect()}
    assert rows[0].text == f"first\n{short}" and rows[1].text == "a\nb" and rows[2].text == "last"
    assert rows[7].text == texts[7] and rows[7].n_lines == 3001
    assert (rows[5].text, rows[5].n_lines, rows[5].n_dropped) == (None, 1, 0)
    assert rows[2].n_dropped == 2 and rows[3].text == short


def test_copies_that_lose_all_lines_go(spark):
    poem = "\n".join(prose(i, 8) for i in range(8))
    docs = table_of(spark, [poem] * 5 + [None, "", " \n"]).withColumn("n_lines", mixing.F.lit(7)).withColumn("lines", mixing.F.lit(8))
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in rows] == [(4, poem), (5, None), (6, ""), (7, " \n")]
    assert {(r.n_lines, r.lines) for r in rows} == {(7, 8)}


def test_clashing_columns_are_carried_along(spark):
    extra = ["stats", "_text", "_bins", "size", "block", "target", "draws", "row", "row_doc", "dropped", "source_size"]
    docs = table_of(spark, [prose(i, 30) for i in range(6)]).withColumns({c: mixing.F.lit(c) for c in extra})
    rules = quality.QualityRules(20.0, {})
    for out in (quality.keep_good(docs, rules), line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs),
                fingerprints.add_fingerprint(docs, "text", "f")):
        rows = out.collect()
        assert len(rows) == 6 and all(r[c] == c for r in rows for c in extra)


def test_the_pipeline_leaves_one_of_five_copies(spark, tmp_path):
    # Made-up tables: five copies of a text, a benchmark item inside another, and junk.
    poem = "\n".join(prose(i, 12) for i in range(8))
    texts = [poem] * 5 + [prose(100 + i, 80) for i in range(20)] + [prose(300, 40) + " " + prose(7, 30)] + ["@# 0 " * 30] * 10
    table_of(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(not t.startswith("@"))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {4, *range(5, 25)} and all(r.text for r in rows)
    assert [r.text for r in rows if r.doc_id == 4] == [poem]

def test_benchmark_items_are_found_inside_long_documents(spark):
    items = [prose(i, n) for i, n in enumerate((6, 15, 30, 60, 200))] + ["", None, "ka lo"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(50 + i, 3000)} {item} {prose(70 + i, 900)}" for i, item in enumerate(items[:5])]
    texts += [edited(items[4], 3, 4), prose(99, 500), None, ""]
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.75 * len(shingles(item))}
    docs = table_of(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, bench).collect()} == want
    kept = decontaminate.remove_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert kept.columns == docs.columns


def test_short_benchmark_items_and_items_without_id(spark):
    items = [(1, "Ka lo"), (None, prose(1, 30)), (3, "mi"), (4, "ka lo nu re"), (5, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{prose(5, 40)} ka LO {prose(6, 40)}", f"{prose(7, 90)} {items[1][1]}", "lo ka", "mi", "x ka lo nu re", "ka"]
    docs = table_of(spark, texts)
    found = [(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, bench).collect()]
    assert sorted(found, key=str) == [(0, 1), (1, None), (3, 3), (4, 1), (4, 4)]
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, bench).collect()} == {2, 5}


def test_labels_with_digits_lead_to_identifiers(spark):
    # Made-up addresses and a made-up identifier behind the same label.
    texts = [f"tel2: a.b{i}@mail.example.org now" for i in range(8)] + ["tel2: zz-41-qq"]
    rows = {r.doc_id: [(s.kind, s.start, s.end, s.learnt) for s in r.found]
            for r in personal_data.personal_data(table_of(spark, texts)).collect()}
    assert ("email", 6, 14, True) in rows[8]


def test_personal_data_formats_and_learnt_identifiers(spark):
    known = [f"call badge: a.b{i}@mail.example.org now" for i in range(8)]
    texts = known + ["badge: zz-41-qq and 7 of 9", None, "", "ip 10.0.0.256 or 10.0.0.25, +1 (017) 555-7713",
                     "4417 1234 5678 9113 x", "é" * 3 + " q@r.st", "9" * 20000, "a" * 20000]
    rows = {r.doc_id: [(s.kind, s.start, s.end, s.learnt) for s in r.found]
            for r in personal_data.personal_data(table_of(spark, texts)).collect()}
    assert rows[0] == [("email", 12, 33, False)]
    assert rows[8] == [("email", 7, 15, True)]
    assert rows[9] == rows[10] == rows[14] == rows[15] == []
    assert [s[0] for s in rows[11]] == ["ip", "phone"]
    assert rows[12] == [("card", 0, 19, False)] and rows[13] == [("email", 4, 10, False)]


def test_keys_teach_where_secrets_stand(spark):
    # Made-up secrets: random-looking keys behind two labels, then short ones behind the same labels.
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(17)) + "a1"
    texts = [f"{prose(i, 6)} password={key()} {prose(i + 50, 5)}" for i in range(8)]
    texts += [f'{prose(i, 6)} token = "{key()}" {prose(i + 70, 5)}' for i in range(8)]
    texts += ["ka lo password=hunter2 mi", 'so token = "open5" ti', "ka lo route66 mi", "mail a1b2c3d4e5f6g7h8@mail.example"]
    rows = personal_data.personal_data(table_of(spark, texts)).orderBy("doc_id").collect()
    spans = [[(f.kind, texts[r.doc_id][f.start:f.end], f.learnt) for f in r.found] for r in rows]
    assert all(len(s) == 1 and s[0][0] == "secret" and len(s[0][1]) == 19 and not s[0][2] for s in spans[:16])
    assert spans[16:] == [[("secret", "hunter2", True)], [("secret", "open5", True)], [], [("email", "a1b2c3d4e5f6g7h8@mail.example", False)]]


def plain_spans(text):
    """The four formats by Python's own patterns: kind, start and end, in order."""
    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in twice) % 10 == 0

    found = []
    for rank, (kind, pattern) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": max(map(int, m[0].split("."))) <= 255 if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_report_equals_plain_python_on_whole_tables(spark, odd, sf001):
    for folder in (odd, sf001):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = personal_data.personal_data_report(spark, folder).collect()
        assert len(rows) >= len(texts)
        for r in rows:
            assert r.base_sha256 == hashlib.sha256(plain_spans(texts[r.doc_id]).encode()).hexdigest()


def test_fingerprints_estimate_shared_shingles(spark):
    base = prose(3, 600)
    texts = [base, base.upper(), edited(base, 1, 12), prose(4, 600), None, "", "ka lo", "Ka LO"]
    docs = fingerprints.add_fingerprint(table_of(spark, texts), "text", "f").select("doc_id", "f")
    pairs = docs.toDF("a", "fa").crossJoin(docs.toDF("b", "fb")).withColumn("near", fingerprints.likeness("fa", "fb"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert near[0, 1] == near[4, 5] == near[6, 7] == 1.0 and near[0, 4] == 0.0
    for a, b in ((0, 2), (0, 3), (2, 3)):
        sets = shingles(texts[a]), shingles(texts[b])
        assert near[a, b] == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]), abs=0.13)


def katz_by_hand(texts, held):
    """Scores of texts under the back-off model in plain Python, and its probability of a word after a context."""
    order, low = language_model.ORDER, lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    streams = [["<s>", *re.findall(r"[^\x20\x09-\x0D]+", low(t)), "</s>"] for t in texts]
    n = [Counter(tuple(s[i - k + 1:i + 1]) for s, h in zip(streams, held) if not h for i in range(k - 1, len(s)))
         for k in range(1, order + 1)]
    n[0].pop(("<s>",), None)
    every = sum(n[0].values()) + len(n[0]) + 1
    kept = [language_model.discounts(Counter(c.values())) for c in n]
    after = {}
    for gram in (g for c in n[1:] for g in c):
        after.setdefault(gram[:-1], []).append(gram[-1])

    def left(gram):
        c = n[len(gram) - 1][gram]
        return c * kept[len(gram) - 1][c - 1] if c <= language_model.DISCOUNTED else c - language_model.RESERVE

    def p(context, word):
        if not context:
            return (n[0][word,] + 1) / every
        if context not in after:
            return p(context[1:], word)
        total = sum(n[len(context)][*context, w] for w in after[context])
        if word in after[context]:
            return left((*context, word)) / total
        lost = 1 - sum(left((*context, w)) for w in after[context]) / total
        return lost / (1 - sum(p(context[1:], w) for w in after[context])) * p(context[1:], word)

    scores = [sum(math.log10(p(tuple(s[max(0, i - order + 1):i]), s[i])) for i in range(1, len(s))) for s in streams]
    base = [sum(math.log10(p((), w)) for w in s[1:]) for s in streams]
    return scores, base, [sum(n[0][w,] > 0 for w in s[1:]) for s in streams], p, after, [w for w, in n[0]]


@pytest.mark.parametrize("part_keys", [50, 1_000_000])
def test_backoff_scores_match_plain_python(spark, monkeypatch, part_keys):
    monkeypatch.setattr(language_model, "PART_KEYS", part_keys)
    texts = [prose(i, 40 + i) for i in range(60)] + ["ka lo mi " * 30] * 3
    texts += [None, "", " \t\n", "Only once", "only ONCE", "never seen before", "kaban", "É é kaban"]
    held = [i % 4 == 1 for i in range(len(texts))]
    rows = [(i, t, h) for i, (t, h) in enumerate(zip(texts, held))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)
    scores, base, known, p, after, words = katz_by_hand(texts, held)
    for context in list(after)[::20]:
        # All words after a context, and one word that was never learnt, add up to one.
        assert sum(p(context, w) for w in [*words, "?"]) == pytest.approx(1)
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert len(found) == len(texts)
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known) == (held[i], len((texts[i] or "").split()) + 1, known[i])
        assert r.base_score == pytest.approx(base[i]) and r.score == pytest.approx(scores[i])


def test_backoff_scores_without_learnt_texts_and_with_repeated_ids(spark):
    schema = "doc_id long, text string, held_out boolean"
    rows = [(1, "ka lo", True), (1, "ka lo", True), (None, "mi", None)]
    assert language_model.score_texts(spark.createDataFrame([], schema)).count() == 0
    held = language_model.score_texts(spark.createDataFrame(rows[:2], schema)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in held] == [(3, 0, 0, 0.0)] * 2
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in language_model.score_texts(
        spark.createDataFrame(rows, schema)).collect()} == {(1, 3, 1), (None, 2, 2)}


def test_contexts_are_found_among_the_shorter_sequences():
    texts = [prose(i % 7, 30 + i) for i in range(20)] + [None, "", "ka", "ka lo mi " * 20]
    docs = pa.record_batch({"doc_id": pa.array([*range(23), 0]), "text": pa.array(texts),
                            "held_out": pa.array([i % 3 == 1 for i in range(24)])})
    encoded = next(language_model._encode(iter([docs])))
    blocks = pa.Table.from_batches([encoded]).append_column("block", pa.array([0]))
    asks = [pa.Table.from_batches(language_model._ask_counts(k, 1)(iter(blocks.to_batches()))) for k in (1, 2, 3)]
    sums = pa.concat_tables([shared_sums._sum_part(a, language_model._learnt_and_asked) for a in asks])
    block = language_model._Block(blocks)
    counted = language_model._Counted(block, sums, {2: [0.5] * 5, 3: [0.5] * 5}, 100.0)
    for k in (2, 3):
        for positions in (np.flatnonzero(block.place >= k - 1)[::2], counted.open(block, k), np.empty(0, np.int64)):
            keys, at = counted.contexts(k, positions)
            assert keys.tolist() == sorted(set(block.hashes[k - 1][positions - 1].tolist()))
            assert keys[at].tolist() == block.hashes[k - 1][positions - 1].tolist()


def test_texts_without_letters_have_no_language(spark):
    model = language.learn_languages(table_of(spark, [prose(i, 30) for i in range(20)]))
    texts = ["\u00bd \u00b2", "\u2460 \u2462", "\u2167", "12 _ !", None, "", "x \u00bd"]
    rows = language.identify_languages(table_of(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 6 + ["xx"]


def test_tokens_of_sections_add_up(spark, tmp_path):
    import base64
    vocabulary = tmp_path / "bytes.tiktoken"  # single bytes and one pair that crosses line ends
    tokens = [bytes([i]) for i in range(256)] + [b"\n\n", b"ab"]
    vocabulary.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    docs = token_counts.with_lines(table_of(spark, ["ab\n\n\nc", "é\nab", None, ""]))
    rows = token_counts.count_section_tokens(docs, token_counts.BytePairs(str(vocabulary))).collect()
    found = {d: [(r.n_chars, r.n_tokens) for r in rows if r.doc_id == d] for d in range(4)}
    assert found == {0: [(3, 2), (1, 0), (1, 1), (1, 1)], 1: [(2, 3), (2, 1)], 2: [(0, 0)], 3: [(0, 0)]}


def test_language_prefers_words_and_backs_off_to_letters(spark):
    texts = [(i, "der hund und die katze" if i % 2 else "the dog and the cat", "de" if i % 2 else "en")
             for i in range(60)]
    model = language.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    asked = ["the dog", "UND DIE", "katzen hunde", "123 !", None, ""]
    rows = language.identify_languages(table_of(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_languages_are_learnt_beside_frequent_ones(spark):
    # Made-up table: six documents of one language among 60,000 of another.
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", "if(id % 10000 = 20, 'der hund und die katze', 'the dog and the cat') as text",
        "if(id % 10000 = 20, 'de', 'en') as lang")
    model = language.learn_languages(docs)
    assert model.languages == ["de", "en"]
    rows = language.identify_languages(table_of(spark, ["und die katze", "the cat", "dogs"]), model).orderBy("doc_id")
    assert [r.lang_pred for r in rows.collect()] == ["de", "en", "en"]


def test_quality_rules_separate_junk(spark):
    texts = [("!!! " if i % 3 == 0 else "").join(prose(i, 50).split(" ")) if i % 3 == 0 else prose(i, 50)
             for i in range(150)]
    docs = table_of(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)], "doc_id long, quality int")
    rules = quality.learn_quality(docs, labels)
    kept = {r.doc_id for r in quality.keep_good(docs, rules).collect()}
    assert kept - {150, 151} == {i for i in range(150) if i % 3}
    scores = quality.statistics(docs).select(rules.score().alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert quality.learn_quality(docs, labels.where("false")).weights == {}


def test_mix_meets_targets(spark):
    docs = table_of(spark, [prose(i, 5 + i % 40) for i in range(900)], "b").union(
        table_of(spark, [prose(i, 20) for i in range(40)], "a", 1000)).union(
        table_of(spark, [None, "", "ka"], None, 2000))
    sized = mixing.with_sizes(docs)
    rows = mixing.mix_plan(sized.select("source", "block", "size")).select(
        "source", "source_size", "target").distinct().collect()
    size, target = {r.source: r.source_size for r in rows}, {r.source: r.target for r in rows}
    assert target["a"] == 3 * size["a"] and target[None] == 3 and sum(target.values()) == pytest.approx(sum(size.values()))
    mixed = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 1 for s in target)
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


def test_mix_meets_targets_beside_very_long_documents(spark):
    # Made-up block sizes: in each source one block holds a quarter or half of all words.
    sizes = [(f"s{i:02}", b, 1000 if b else 1000 * 399 // (3 - 2 * (i % 2))) for i in range(40) for b in range(400)]
    total = {s: sum(n for t, _, n in sizes if t == s) for s in {s for s, *_ in sizes}}
    rows = [(s, b, n, total[s], 0.37 * total[s]) for s, b, n in sizes]
    blocks = spark.createDataFrame(rows, "source string, block int, words long, source_size long, target double")
    taken, words = Counter(), {(s, b): n for s, b, n in sizes}
    draws = mixing._draws(blocks).collect()
    for r in draws:
        taken[r.source] += words[r.source, r.block]
    assert all(abs(taken[s] - 0.37 * total[s]) <= 1000 for s in total)
    # A block of a quarter is taken in some sources and left out in others.
    assert 0 < sum(r.block == 0 for r in draws) < 20


def test_dealing_never_ranks_all_draws_in_one_task(spark):
    draws = spark.range(3001).selectExpr("cast(id as string) as source", "cast(id % 9 as int) as block", "1 as pass")
    dealt = mixing._dealt(draws)
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    ranks = re.findall(r"row_number\(\) windowspecdefinition\(([^,]*),", plan)
    assert ranks and not any(first.endswith(("FIRST", "LAST")) for first in ranks)
    shards = Counter(r.shard for r in dealt.collect())
    assert len(shards) == 2 ** quota_tree.LEVELS and set(shards.values()) == {93, 94}


def test_quotas_follow_the_hypergeometric_distribution(spark):
    good, total, picks, n = 11, 30, 13, 20000
    found = spark.range(n).select(quota_tree.hypergeometric(
        *map(mixing.F.lit, (good, total, picks)), (mixing.F.col("id") + 0.5) / n).alias("k")).groupBy("k").count().collect()
    for r in found:
        p = math.comb(good, r.k) * math.comb(total - good, picks - r.k) / math.comb(total, picks)
        assert r["count"] / n == pytest.approx(p, abs=1.1 / n)


def test_quotas_add_up_for_every_source_and_shard(spark):
    counts = {None: 7, "": 1, "a": 3000, "b": 1024} | {f"s{i}": i % 5 + 1 for i in range(600)}
    table = spark.createDataFrame(list(counts.items()), "source string, n long")
    rows = quota_tree.shard_quotas(table).collect()
    by_source, by_shard = Counter(), Counter()
    for r in rows:
        by_source[r.source] += r.n
        by_shard[r.shard] += r.n
    assert by_source == counts and min(r.n for r in rows) > 0
    assert len(by_shard) == 32 and max(by_shard.values()) - min(by_shard.values()) <= 1
    # 3,000 blocks in 32 shards: a random share, near the mean but not the same everywhere.
    shares = [r.n for r in rows if r.source == "a"]
    assert len(set(shares)) > 3 and all(60 < n < 130 for n in shares)
    assert sorted(map(str, rows)) == sorted(map(str, quota_tree.shard_quotas(table.repartition(3)).collect()))
    assert quota_tree.shard_quotas(table.where("false")).count() == 0


def test_empty_tables_and_folds(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for out in (near_dedup.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs),
                decontaminate.find_items(docs, bench), decontaminate.remove_contaminated(docs, bench),
                personal_data.personal_data(docs), quality.keep_good(docs, quality.learn_quality(docs, labels)),
                language.identify_languages(docs, language.learn_languages(docs))):
        assert out.count() == 0
    folds = spark.range(50).select("id", quality.fold("id", 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in folds)
    assert spark.range(1).select(whole(mixing.F.lit(None).cast("string")).alias("t")).first().t == ""
