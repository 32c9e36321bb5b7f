"""The corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickscope.llm import (
    bpe, components, exact_dedup, jobs, language_id, licence_scan, line_dedup, mixing, simhash, sketches, suffix_tree, toxicity,
)
from clickscope.storage import cut_lineage


def _operators(spark, docs):
    """Every operator applied to ``docs``, by name."""
    yield "exact", exact_dedup.exact_duplicates(docs)
    yield "lines", line_dedup.shared_line_bitmaps(docs, min_docs=2)
    yield "mix", mixing.mix_sources(docs)
    yield "simhash", simhash.simhash_components(docs)
    yield "bpe", bpe.encode_documents(docs, jobs.default_tokenizer(), piece_chars=4096)
    yield "language", language_id.identify_languages(docs, language_id.train_tagger(docs, steps=2))
    yield "toxicity", toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.withColumn("toxic", F.lit(0))))
    yield "sketches", sketches.compare_with_edits(docs)
    yield "licences", licence_scan.scan_licences(docs, licence_scan.known_licences(spark))
    yield "scores", suffix_tree.score_documents(docs, F.col("doc_id") == 2)


def test_odd_rows_and_empty_tables(spark, documents, odd_rows):
    for name, result in _operators(spark, documents(odd_rows)):
        if name not in ("lines", "mix"):
            assert result.count() == len(odd_rows), name
        else:
            result.collect()
    for name, result in _operators(spark, documents([])):
        assert result.count() == 0, name


def test_exact_duplicates(spark, documents):
    rows = [(i, random.Random(i).choice(["Hot", "hot", "b", "C", "É", "é", f"own {i}"])) for i in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text.encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    for counters in (1, 1000):
        found = exact_dedup.exact_duplicates(documents(rows), counters).drop("digest").collect()
        assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_misra_gries_keeps_frequent_items():
    items = [random.Random(i).choice("aaaabbbcdefghijkl") for i in range(2000)]
    assert {"a", "b"} <= set(exact_dedup.misra_gries(items, 9))


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(spark, documents, keep_first):
    pick = random.Random(4)
    lines = ["Everywhere", " everywhere\t", "", "  ", *[f"line {i}" for i in range(30)]]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(1, 12)))) for i in range(120)]
    key = lambda line: line.strip().lower()
    counts = Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")})
    want, seen = {}, set()
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            shared = key(line) and counts[key(line)] >= 10
            if not shared or (keep_first and key(line) not in seen):
                kept.append(line)
            if shared:
                seen.add(key(line))
        want[i] = "\n".join(kept)
    docs = documents(rows)
    bitmaps = line_dedup.shared_line_bitmaps(docs, keep_first=keep_first)
    found = docs.join(bitmaps, "doc_id", "left").select("doc_id", line_dedup.keep_lines("text", "keep_bitmap")).collect()
    assert dict(map(tuple, found)) == want


def test_components_of_random_graphs(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(pick.randint(100, 400), pick.randint(100, 400)) for _ in range(150)] + [(500, i) for i in range(501, 700)]
    parent = list(range(701))
    find = lambda x: x if parent[x] == x else find(parent[x])
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: find(x) for link in links if link[0] != link[1] for x in link}


@pytest.mark.parametrize("bucket_limit", [10, 1024])
def test_no_link_within_the_radius_is_lost(spark, bucket_limit):
    pick = random.Random(1)
    centres = [pick.getrandbits(64) for _ in range(20)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(12)})
    parent = {x: x for x in prints}
    find = lambda of, x: x if of[x] == x else find(of, of[x])

    def union(of, pairs):
        for a, b in pairs:
            a, b = find(of, a), find(of, b)
            of[max(a, b)] = min(a, b)
        return {x: find(of, x) for x in of}

    want = union(dict(parent), [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    table = spark.createDataFrame([(simhash._signed(x),) for x in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(table, 4, bucket_limit).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert union(dict(parent), links) == want


def test_bucket_of_fingerprints_that_agree_under_a_mask_is_split(spark):
    free = [bit for bit in range(64) if not simhash.covering_masks(4)[0] >> bit & 1][:7]
    prints = [sum(1 << bit for i, bit in enumerate(free) if x >> i & 1) for x in range(128)]
    table = spark.createDataFrame([(simhash._signed(x),) for x in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, 4, bucket_limit=70)
    found = components.connected_components(links)
    assert found.count() == 128 and found.select("component").distinct().count() == 1


def test_no_task_gets_all_fingerprints_under_all_masks(spark):
    # However small the table is said to be, it grows with the number of masks.
    table = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.lit(0).cast("long").alias("mask"))
    plan = simhash._shared_buckets(table, simhash.covering_masks(4))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_build_no_table_in_the_driver(spark, documents, odd_rows, monkeypatch):
    plans = []

    def seen(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(table)

    for module in (simhash, components):
        monkeypatch.setattr(module, "cut_lineage", seen)
    seen(simhash.near_duplicates_removed(documents(odd_rows), words=4, radius=4))
    assert sum(plan.count("SortMergeJoin") for plan in plans) >= 8
    assert not any("Broadcast" in plan for plan in plans)


def test_encoding_equals_the_tokenizer(spark, documents, odd_rows):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    rows = [(i, t) for i, t in odd_rows if i not in (None, 7)] + [
        (20, "Don't STOP; it's (fine).\r\nJ̌ İI, <|endoftext|> <|ENDOFTEXT|>. 3.14!?"), (21, "x y z " * 3000)]
    found = {r.doc_id: r for r in bpe.encode_documents(documents(rows), jobs.default_tokenizer(), piece_chars=1000).collect()}
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids), i
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False), i


def test_poisson_counts_meet_the_target_shares(spark, documents):
    docs = documents([(i, "t") for i in range(6000)], source="big").union(documents([(i, "t") for i in range(6000, 8000)], source="small"))
    mixed = {r.source: r["count"] for r in mixing.mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect()}
    assert abs(mixed["big"] - 2000) < 5 * math.sqrt(2000) and abs(mixed["small"] - 6000) < 5 * math.sqrt(6000)
    copies = Counter(r["count"] for r in mixing.mix_sources(docs, {"small": 1}).groupBy("doc_id").count().collect())
    assert abs(copies[4] / 2000 - math.exp(-4) * 4**4 / 24) < 0.05  # mean 4


def test_merged_sketches_equal_the_sketch_of_all_shingles(spark):
    pick = random.Random(3)
    words = lambda: " ".join(f"w{pick.randint(0, 999)}" for _ in range(pick.choice([0, 1, 2, 3, 4, 30])))
    pairs = spark.createDataFrame([(words(), words()) for _ in range(200)], "a string, b string")
    # Shingles of one word, so that the joined text has no others than its parts.
    sketch = lambda text: sketches.shingle_sketch(text, words=1)
    both = pairs.select(sketches.merge_sketches(sketch(F.col("a")), sketch(F.col("b"))).alias("merged"), sketch(F.concat_ws(" ", "a", "b")).alias("whole"))
    assert all(r.merged == r.whole for r in both.collect())


def test_sketches_estimate_similarity(spark, documents):
    pick = random.Random(3)
    rows = [(i * 7, " ".join(pick.choice("abcdefgh") + str(pick.randint(0, 99)) for _ in range(600))) for i in range(40)]
    by_id, order = dict(rows), sorted((i for i, _ in rows), reverse=True)
    for r in sketches.compare_with_edits(documents(rows)).collect():
        text, following = by_id[r.doc_id], by_id[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - 0.5) < 0.2 and r.near_next < 0.05


def test_licences_are_found_however_typed(spark, documents):
    texts = {r.licence: r.text for r in licence_scan.known_licences(spark).collect()}
    rows = [(1, texts["MIT"].upper()), (2, texts["ISC"].replace("License", "Licence").replace(",", " ;")),
            (3, texts["Zlib"].replace("Copyright (c) <year> <copyright holders>", "(C) 1999 Somebody Made Up")), (4, texts["MIT"] + " More.")]
    found = licence_scan.scan_licences(documents(rows), licence_scan.known_licences(spark)).collect()
    assert {r.doc_id: r.licence for r in found} == {1: "MIT", 2: "ISC", 3: "Zlib", 4: None}


def test_licence_scan_reads_every_document_unchanged(spark, small_dir):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else None
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.find_licences(spark, small_dir).collect()
    assert {r.doc_id: r.canonical_sha256 for r in found} == {r.doc_id: digest(licence_scan.canonical_text(r.text)) for r in docs}


def test_common_licences_are_known(spark, documents):
    texts = {r.licence: r.text for r in licence_scan.known_licences(spark).collect()}
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    found = licence_scan.scan_licences(documents([(i, texts[n].upper()) for i, n in enumerate(names)]), licence_scan.known_licences(spark))
    assert {r.doc_id: r.licence for r in found.collect()} == dict(enumerate(names))


def test_base_scores_and_gain_of_contexts(spark, documents):
    pick = random.Random(5)
    phrase = "the quick brown fox jumps over"
    rows = [(i, " ".join([phrase if pick.random() < 0.5 else f"w{pick.randint(0, 50)}" for _ in range(40)])) for i in range(200)]
    found = {r.doc_id: r for r in suffix_tree.score_documents(documents(rows), F.col("doc_id") % 10 == 0).collect()}
    tokens = {i: [*t.split(), None] for i, t in rows}
    counts = Counter(w for i in tokens if i % 10 for w in tokens[i])
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].n_tokens == len(words)
        assert found[i].score > 0.7 * base  # words inside the phrase are foreseeable


def _suffix_tree_scores(texts: dict, held_out: set, min_gain: float, smoothing: float) -> dict:
    """Scores from a plain table of all sequences of up to four words."""
    tokens = {i: [*t.split(), None] for i, t in texts.items()}
    counts = Counter(tuple(t[n : n + k]) for i, t in tokens.items() if i not in held_out for k in range(1, 5) for n in range(len(t) - k + 1))
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    once = sum(n == 1 for gram, n in counts.items() if len(gram) == 1)
    new_word = (once + 0.5) / (total + 1)
    followers = defaultdict(dict)
    for gram, n in counts.items():
        if len(gram) > 1 and n >= 2:
            followers[gram[:-1]][gram[-1]] = n
    left = {}
    for context, listed in followers.items():
        all_after, before = counts[context], context[1:]
        usual = {w: counts[(*before, w)] / (counts[before] if before else total) for w in listed}
        rest = all_after - sum(listed.values())
        gain = sum(n * math.log(n / all_after / usual[w]) for w, n in listed.items())
        gain += rest and rest * math.log(rest / all_after / max(1 - sum(usual.values()), 1e-9))
        if gain >= min_gain:
            left[context] = rest
    scores = {}
    for i, words in tokens.items():
        scores[i] = 0.0
        for n, word in enumerate(words):
            chance = (1 - new_word) * counts[word,] / total if counts[word,] else new_word
            for k in range(1, min(n, 3) + 1):
                context = tuple(words[n - k : n])
                if context in left:
                    chance = ((left[context] + smoothing) * chance + followers[context].get(word, 0)) / (counts[context] + smoothing)
            scores[i] += math.log10(chance)
    return scores


def test_scores_equal_those_of_a_plain_suffix_tree(spark, documents):
    pick = random.Random(11)
    phrases = [" ".join(f"w{pick.randint(0, 40)}" for _ in range(6)) for _ in range(12)]
    texts = {i: " ".join(pick.choice(phrases) if pick.random() < 0.3 else f"w{int(pick.paretovariate(0.6))}" for _ in range(30)) for i in range(120)}
    docs = documents(list(texts.items())).repartition(3)
    for min_gain, smoothing in ((2.0, 4.0), (9.0, 1.0)):
        found = suffix_tree.score_documents(docs, F.col("doc_id") % 10 == 0, slab_bytes=3000, min_gain=min_gain, smoothing=smoothing)
        expected = _suffix_tree_scores(texts, {i for i in texts if i % 10 == 0}, min_gain, smoothing)
        assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(expected, rel=1e-9)


def test_contexts_found_a_few_times_count_in_a_large_corpus(spark, documents):
    phrase = "seldom quoted words keep their order wherever somebody repeats them"
    rows = [(i, "filler " * 100_000) for i in range(10, 32)] + [(i, phrase) for i in range(4)]
    found = {r.doc_id: r for r in suffix_tree.score_documents(documents(rows), F.col("doc_id") == 0).collect()}
    assert found[0].score > 0.5 * found[0].base_score


def test_scores_do_not_depend_on_partitions(spark, documents):
    docs = documents([(i, f"own{i} these words follow each other in every text") for i in range(6)])
    scores = [{r.doc_id: round(r.score, 6) for r in suffix_tree.score_documents(docs.repartition(n, "doc_id"), F.lit(False)).collect()} for n in (1, 6)]
    assert scores[0] == scores[1]


def test_network_gradient_and_held_out_accuracy(spark, small_dir):
    tagger = language_id.ByteTagger.new(["a", "b"], units=3, embedding=2)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    windows, labels = np.random.default_rng(0).integers(0, 9, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    loss = lambda: -np.log(tagger.label(windows)[:, labels, np.arange(4)]).mean()
    for name, grad in tagger.gradients(windows, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = tagger.weights[name][at]
        tagger.weights[name][at] = before + 1e-2
        up = loss()
        tagger.weights[name][at] = before - 1e-2
        assert math.isclose((up - loss()) / 2e-2, grad[at], rel_tol=0.02, abs_tol=1e-4), name
        tagger.weights[name][at] = before
    found = jobs.identify_languages(spark, small_dir).where("held_out")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.score_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    hits = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] >= 0.7 * (hits[1, 1] + hits.get((1, 0), 0)) and hits.get((0, 1), 0) <= 0.05 * hits[0, 0]


def test_scoring_a_labelled_corpus_by_brute_force(spark, documents, odd_rows):
    # Made-up texts; the extra column must not be taken for a label.
    rows = [(i, f"some {'vile' if i % 9 == 0 else 'calm'} words {i % 5}") for i in range(100, 1000)]
    docs = documents(rows + odd_rows).withColumn("toxic", F.lit(5))
    labels = spark.createDataFrame([(i, int("vile" in t), "x") for i, t in rows if i % 2] + [(None, 1, "x"), (1, None, "x"), (999_999, 1, "x")], "doc_id long, toxic int, text string")
    for most in (20, 3000):
        found = toxicity.score_labelled_corpus(docs, labels, docs_per_class=most).collect()
        assert len(found) == len(rows) + len(odd_rows)
        predicted = {r.doc_id: r.predicted for r in found}
        assert {i: predicted[i] for i, _ in rows} == {i: int("vile" in t) for i, t in rows}
        assert all((r.score >= 0.7) == r.predicted for r in found)
    assert {r.score for r in toxicity.score_labelled_corpus(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_labelled_corpus(docs.limit(0), labels).count() == 0


def test_toxicity_thresholds_follow_the_true_share_of_toxic_documents(spark, documents):
    # Made-up texts: "edgy" is in a tenth of the clean documents and in half of the toxic ones, which are few.
    word = lambda i: ("vile" if i % 2 else "edgy") if i < 200 else "edgy" if i % 10 == 0 else "calm"
    docs = documents([(i, f"some {word(i)} words") for i in range(4200)])
    labelled = docs.withColumn("toxic", (F.col("doc_id") < 200).cast("int"))
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled, docs_per_class=100)).collect()
    assert {word(r.doc_id) for r in found if r.predicted} == {"vile"}


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns, name
    assert corpus_pipeline.run(spark, small_dir).count() > 0


def test_pipeline_stages_take_odd_rows(spark, documents, odd_rows, small_dir):
    # Extra columns bear the names that the operators give their own.
    extra = {c: F.lit(7) for c in ("lang_pred", "n_dropped", "keep_bitmap", "fingerprint", "component_id", "copies", "rest")}
    for rows in (odd_rows, []):
        docs = documents(rows).withColumns(extra)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, small_dir)
            assert after.columns == docs.columns, name
            assert {r.lang_pred for r in after.collect()} <= {7}, name
    unlabelled = documents(odd_rows, lang=None)
    assert corpus_pipeline.keep_identified_languages(spark, unlabelled, small_dir).count() == len(odd_rows)


def test_one_copy_of_a_text_survives_the_pipeline_stages(spark, documents, small_dir):
    text = "A text made up for this test.\nIt was copied many times."
    docs = documents([(i, text) for i in range(12)] + [(20, "Another text, found once.")])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_near_duplicates):
        docs = stage(spark, docs, small_dir)
    assert sorted(r.text for r in docs.collect() if r.text) == [text, "Another text, found once."]
