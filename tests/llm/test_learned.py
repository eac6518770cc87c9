"""Operators that learn: accuracy on rows kept apart, and defined results for odd rows."""

import random

import numpy as np
from corpus_texts import prose
from pyspark.sql import functions as F

from tidemark.llm import host_rules, language_id, near_dedup, pii, quality_classifier as quality, repeats, sharding
from tidemark.llm.decontamination import measure_overlap
from tidemark.llm.tagger import Tagger


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    alphabets = {"aa": "aeiourstln", "bb": "aeoukmpbzd", "cc": "абвгдежзик"}
    rows = [(i, prose(rng, rng.randint(5, 60), alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", language_id.in_fold("doc_id", 3, 1))
    found = language_id.identify(docs.where("held_out"), language_id.learn_prototypes(docs.where("not held_out")))
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    rows = language_id.identify(odd_docs, language_id.learn_prototypes(odd_docs)).collect()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.lang_score <= 1
    assert {r.lang_pred for r in language_id.identify(odd_docs, language_id.learn_prototypes(no_docs)).collect()} == {"und"}


def test_only_texts_in_known_languages_stay(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(60, 90), "aeoukmpbzd" if i % 2 else "aeiourstln"), "bb" if i % 2 else "aa") for i in range(600)]
    rows += [(1000 + i, prose(rng, 80, "абвгдежзик" if i % 2 else "aeghwyvcfj"), None) for i in range(20)] + [(2000, "12 + 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.in_known_languages(docs).collect()} == set(range(600))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language_id.in_known_languages(unlabelled).collect()} == {r[0] for r in rows} - {2000}


def test_few_labelled_texts_of_any_size_set_a_floor(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 10 if i < 60 else 40 if i < 80 else 300), "aa") for i in range(90)] + [(100 + i, prose(rng, n, "абвгдежзик"), None) for i, n in enumerate((10, 40, 300, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.in_known_languages(docs).collect()} == set(range(90))


def test_floors_pool_neighbouring_sizes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FLOOR_TEXTS", 3)
    rows = [(2, 0.9), (5, 0.5), (5, 0.6), (16, 0.7), (17, 0.8), (18, 0.75), (40, 0.3)]
    floors = language_id.score_floors(spark.createDataFrame(rows, "n_trigrams long, lang_score double"))
    assert [(size, round(f / language_id.FLOOR_SLACK, 3)) for size, f in floors] == [(2, 0.5), (4, 0.3)]
    assert language_id.score_floors(spark.createDataFrame([(0, 0.0)], "n_trigrams long, lang_score double")) == []


def test_quality_is_learnt(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text = prose(rng, rng.randint(30, 120))
        rows.append((i, text if i % 4 else " ".join(w + rng.choice("#*$%") for w in text.split()), int(i % 4 > 0)))
    docs = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    scored = quality.score(docs.where("doc_id % 5 = 0"), quality.fit(docs.where("doc_id % 5 > 0"))).collect()
    assert np.mean([(r.quality_score >= quality.THRESHOLD) == (r.label == 1) for r in scored]) >= 0.95


def test_isotonic_rates_never_fall():
    rates = quality.isotonic(np.array([4, 0, 2, 2, 4]), np.array([1, 0, 2, 0, 4]))
    assert rates.tolist() == [0.25, 0.375, 0.5, 0.5, 1.0]


def test_without_labels_every_score_is_even(odd_docs, no_docs):
    none = quality.with_statistics(no_docs).withColumn("label", F.lit(1))
    assert {r.quality_score for r in quality.score(quality.with_statistics(odd_docs), quality.fit(none)).collect()} == {0.5}


def test_rule_counts():
    assert host_rules.count_text("a b c a b c\n\nx#y\nx#y ") == (8, 12, 2, 0, 6, 3)
    assert host_rules.count_text("same\nsame\n \n ") == (2, 8, 0, 1, 0, 2)


def test_a_host_s_record_decides_on_soft_faults(spark):
    rng = random.Random(8)
    faulty = " ".join(w + "#" for w in prose(rng, 80).split())
    rows = [(i, prose(rng, 80), "clean") for i in range(300)] + [(300, faulty, "clean")]
    rows += [(400 + i, faulty if i % 2 else prose(rng, 80), "mixed") for i in range(40)]
    rows += [(500 + i, faulty if i else prose(rng, 80), "bad") for i in range(60)] + [(600, None, None)]
    kept = {r.doc_id: r.kept for r in host_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(301))
    assert all(kept[400 + i] == (i % 2 == 0) for i in range(40))
    assert not any(kept[500 + i] for i in range(60)) and not kept[600]


def test_small_hosts_are_judged_by_the_record_of_all(spark):
    rng = random.Random(5)
    one_each = [(f"h{i}", rng.random() < 0.17) for i in range(1000)]
    even = [(f"h{i % 20}", i // 20 % 6 == 0) for i in range(6000)]
    apart = [(f"h{i % 20}", rng.random() < (0.9 if i % 20 < 4 else 0.05)) for i in range(6000)] + [("new", True)]
    for rows, spread in ((one_each, 0.02), (even, 0.02), (apart, None)):
        counted = spark.createDataFrame(rows, "source string, base_failed boolean").withColumn("soft_failed", F.lit(False))
        rates = {r.host: r.host_rate for r in host_rules.host_rates(counted, "source").collect()}
        if spread is not None:
            assert max(rates.values()) - min(rates.values()) <= spread
        else:
            assert rates["h1"] > 0.8 and rates["h9"] < 0.1 and 0.2 < rates["new"] < 0.9
    assert host_rules.host_rates(counted.limit(0), "source").count() == 0


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    tagger = Tagger(5, hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    x, y = rng.integers(0, 99, (3, 7)), rng.integers(0, 5, (3, 7))
    _, grads = tagger.gradients(x, y)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        weight, old, loss = tagger.weights[name], tagger.weights[name][at], []
        for step in (0.01, -0.01):
            weight[at] = old + step
            loss.append(tagger.gradients(x, y)[0])
        weight[at] = old
        assert abs((loss[0] - loss[1]) / 0.02 - g[at]) < 1e-2


def made_up(rng: random.Random) -> str:
    """A line with personal data; names and numbers are random."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    data = [f"{prose(rng, 1)}.{n(2)}@mail{n(1)}.example.com", f"{rng.randint(1, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(1, 255)}",
            "4" + n(15), f"+1 ({n(3)}) 555-{n(4)}", f"Version {n(1)}.{n(1)}."]
    return f"{prose(rng, 8)} {rng.choice(data)} {prose(rng, 8)}"


def test_tagger_finds_labelled_spans_in_new_texts():
    rng = random.Random(5)
    weights = pii.learn([made_up(rng) for _ in range(600)])
    new = [made_up(rng) for _ in range(200)]
    found = pii.tagged_spans(new, Tagger(9, weights=weights))
    want = [pii.pattern_spans(t, checked=False) for t in new]
    assert sum(len(set(a) & set(b)) for a, b in zip(found, want)) >= 0.85 * sum(map(len, want))
    for text, (base, every) in zip(new, pii.find_spans(new, Tagger(9, weights=weights))):
        assert base == pii.pattern_spans(text) and set(base) <= set(every)


def test_empty_tables_give_empty_results(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (repeats.remove_repeats(no_docs), measure_overlap(no_docs, items), near_dedup.near_duplicate_groups(no_docs),
                   pii.find_personal_data(no_docs), sharding.assign_shards(no_docs), host_rules.apply_rules(no_docs)):
        assert result.count() == 0


def test_odd_rows_all_come_back(odd_docs):
    n = odd_docs.count()
    for result in (near_dedup.near_duplicate_groups(odd_docs), pii.find_personal_data(odd_docs), sharding.assign_shards(odd_docs),
                   host_rules.apply_rules(odd_docs)):
        assert result.count() == n
