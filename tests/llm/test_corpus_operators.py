"""The corpus operators against plain versions of them, round trips and held-out labels, odd rows included.

All texts, credentials, card and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from tractscope.llm import credentials, curve_shards, fingerprints, licences, mixing, neighbours, personal_data, pieces, quality, simhash, trees

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, fp long"
ODD_TEXTS = [None, "", " ", "a", "A b", "one two three", "word " * 30000, "x" * 50000, "tab\tline\nend\r\n", "日本語 テスト ▁ 🎉", "é É ÀB"]


def documents(spark, texts, first_id=0):
    """Documents with columns whose names the operators use themselves."""
    rows = [(first_id + k, t, "en", f"src{k % 3}", len(t or ""), "x", None, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinorst") for _ in range(r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def near_copies(spark):
    r, texts = random.Random(5), []
    for k in range(12):
        words = prose(k, 120).split()
        texts += [" ".join(words)] * 2
        for _ in range(4):
            words[r.randrange(120)] = "changed"
            texts.append(" ".join(words))
    return texts + ODD_TEXTS


@pytest.mark.parametrize("max_bits", [1, 3, 6])
def test_near_duplicate_groups_equal_all_pairs(spark, near_copies, max_bits):
    docs = documents(spark, near_copies)
    expected = {k: brute.simhash(t) for k, t in enumerate(near_copies)}
    found = simhash.near_duplicate_groups(docs, max_bits=max_bits).collect()
    assert {r["id"]: r["fp"] % 2**64 for r in found} == expected
    assert {r["id"]: r["component_id"] for r in found} == brute.components(list(expected.items()), max_bits)


def test_one_document_of_each_group_stays(spark, near_copies):
    docs = documents(spark, near_copies)
    kept = simhash.keep_one_of_each_group(docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long"))))
    groups = brute.components([(k, brute.simhash(t)) for k, t in enumerate(near_copies)], 3)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == docs.columns
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def piece_model():
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_equals_the_merges_and_decodes_to_the_text(spark, piece_model):
    import sentencepiece

    r = random.Random(3)
    texts = ODD_TEXTS + ["".join(r.choice("abcdethin  \nOSéü=(){}_-01") for _ in range(r.randrange(60))) for _ in range(400)]
    rows = pieces.encode(documents(spark, texts), piece_model).orderBy("doc_id").collect()
    reference = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [r["token_ids"] for r in rows] == [reference.encode(t or "") for t in texts]
    assert [r["restored"] for r in rows] == ["▁" not in (t or "") for t in texts]
    back = pieces.decode(pieces.encode(documents(spark, texts), piece_model), piece_model).orderBy("doc_id").collect()
    assert [r["text"] for r in back] == [(t or "").replace("▁", " ") for t in texts]
    assert pieces.encode(documents(spark, []), piece_model).count() == 0


def test_sketches_estimate_resemblance_and_merge(spark):
    a, b = prose(1, 900), prose(2, 900)
    rows = [(a, a + " " + b, b), (None, "", "few words"), ("x " * 40, "x " * 80, "Y")]
    df = spark.createDataFrame(rows, "a string, ab string, b string").select(*[fingerprints.sketch(c).alias(c) for c in ("a", "ab", "b")])
    first, empty, repeated = df.select(
        fingerprints.containment(F.col("a"), F.col("ab")).alias("inside"), fingerprints.resemblance(F.col("a"), F.col("ab")).alias("alike"),
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("apart"), F.size("a").alias("n"), fingerprints.merge(F.col("a"), F.col("b")).alias("both"), "ab",
    ).collect()
    assert first["inside"] == 1 and abs(first["alike"] - 0.5) < 0.08 and first["apart"] == 0 and 150 < first["n"] < 300
    assert set(first["both"]) <= set(first["ab"]) and len(first["ab"]) - len(first["both"]) <= 4
    short, long = " ".join(prose(1, 300).split()[100:106]), prose(1, 300)
    parts = [" ".join(long.split()[k : k + 6]) for k in range(200)]
    inside = spark.createDataFrame([(part, long) for part in parts] + [(short, prose(2, 300))], "a string, b string")
    inside = [r[0] for r in inside.select(fingerprints.containment(fingerprints.sketch("a"), fingerprints.sketch("b"))).collect()]
    assert set(inside[:-1]) == {1.0, None} and inside[-1] in (0.0, None)
    assert (empty["inside"], empty["alike"], empty["apart"], empty["n"]) == (1, 1, 0, 0)
    assert (repeated["alike"], repeated["n"]) == (1, 1)


def test_licences_equal_a_search_for_every_phrase(spark):
    texts = ODD_TEXTS + [
        "Released under the MIT License. The MIT; License the mit license", "Apache License, Version 2.0 apache license version 3",
        "CC-BY-NC 4.0 and cc by sa", "under the mit licensé", "GNU General Public License", "mit license the", "under the the MIT license",
        "under under the mit license", "x " * 9000 + "Under the MIT License, under the MIT License",
    ]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for text, r in zip(texts, licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()):
        words, places = brute.licence_places(text, phrases)
        assert r["n_words"] == words
        assert sorted((m["start"], m["label"]) for m in r["matches"] if m["template"] < 3) == places
    assert all(0 < m["score"] <= 1 for m in r["matches"])


def test_licence_notices_are_compared_beyond_their_key_phrase(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [
        mit, mit.replace("associated documentation", "accompanying documentation"),
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
        "Permission is hereby granted, free of charge",
    ]
    rows = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[m["label"] for m in r["matches"]] for r in rows] == [["mit"], ["mit"], [], []]
    assert rows[0]["matches"][0]["score"] == 1 > rows[1]["matches"][0]["score"]


def test_personal_data_equals_the_patterns_and_adds_only_likely_spans(spark):
    texts = ODD_TEXTS + [
        "mail a.b@c.de._x@d.example.org or a@b@c.d", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.1", "card 4644348398010899, 4644348398010898",
        "5 4644348398010899", "call +1 (743) 555-3824 or +1 2", "+49 30 1234567-", "9" * 40000, "a" * 40000 + "@x", "1 " * 9000,
    ]
    docs = documents(spark, texts)
    model = personal_data.fit_spans(docs)
    found = docs.select("text", personal_data.find_spans("text", model).alias("s")).collect()
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["s"] if s["checked"]] == brute.personal_spans(r["text"])
    assert personal_data.redact("to a@b.cd now", [{"kind": "email", "start": 3, "end": 9}]) == "to [EMAIL] now"


def test_likely_spans_are_added_beside_frequent_ones(spark):
    texts = [f"{prose(k, 3)} call +1 (743) 555-{k:04d} now" for k in range(60)] + ["id 4644348398010898 of it"] * 900 + ["ip 300.1.1.1 and 10.0.0.1"] * 900
    model = personal_data.fit_spans(documents(spark, texts))
    assert np.isfinite(model.thresholds[3])
    assert [s["kind"] for s in model.select("so call (743) 555-3824 now")] == ["local_phone"]


def test_all_spans_are_learnt_from(spark, monkeypatch):
    fitted, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: fitted.append(rows.count()) or fit(self, rows))
    # Made-up addresses of more lengths and surroundings than a bounded choice would keep.
    texts = [f"{'1 ' * (k % 15)}{'x' * (k // 15 + 1)}@{'y' * (k % 7 + 1)}.example" for k in range(15_000)] + ["ip 300.1.1.1 and 10.0.0.1"]
    personal_data.fit_spans(documents(spark, texts))
    assert fitted[0] > 6_000


def test_card_numbers_side_by_side_are_reported(spark):
    texts = [f"{prose(k, 4)} {'4644348398010899' if k % 2 else '4644348398010898'} {prose(k, 4)}" for k in range(80)]
    model = personal_data.fit_spans(documents(spark, texts))
    for text in ("so 4644348398010899 4111111111111111 it", "so 4644 3483 9801 0899 4111-1111-1111-1111 it"):
        cards = [text[s["start"] : s["end"]] for s in model.select(text) if s["kind"] == "joined_card"]
        assert {text[3:-3][: len(text) // 2 - 3], text[3:-3][-(len(text) // 2 - 3) :]} <= set(cards)


def test_thresholds_keep_their_precision():
    scores, passed = np.array([0.9, 0.9, 0.8, 0.5]), np.array([1, 1, 1, 0])
    assert personal_data.threshold(scores, passed, 0.99) == 0.8
    assert personal_data.threshold(scores, 1 - passed, 0.99) == np.inf


def test_secrets_are_found_and_redacted(spark):
    r = random.Random(9)

    def value():
        return "".join(r.choice("0123456789abcdef") for _ in range(40))

    texts = [f'{prose(k, 9)} token = "{value()}" {prose(k + 1, 9)}' for k in range(40)]
    texts += [f"{prose(k, 9)} {r.randrange(10**15, 10**16)} {prose(k, 5)}" for k in range(40)] + ODD_TEXTS
    docs = documents(spark, texts)
    forest = credentials.fit_on_corpus(docs)
    new = [f'password: "{value()}" x {value()[:8]} token = "{value()}"', "order 1234567890123456", None, "", "no secret"]
    rows = credentials.scan_secrets(documents(spark, new), forest).select("row.doc_id", "secrets", credentials.redact(F.col("row.text"), F.col("secrets")).alias("text"))
    found = {x["doc_id"]: x for x in rows.collect()}
    assert [new[0][s["start"] : s["end"]] for s in found[0]["secrets"]] == [new[0][11:51], new[0][-41:-1]]
    assert found[0]["text"].count("[SECRET]") == 2 and "password: \"[SECRET]\"" in found[0]["text"]
    assert [found[k]["text"] for k in range(1, 5)] == new[1:]
    assert credentials.fit_on_corpus(docs.limit(0)) == [(1.0, 0.0)]


def test_credentials_without_quotes_are_found_without_their_names(spark):
    r = random.Random(4)

    def value(size):
        shape = "x9" * (size // 2) if r.random() < 0.5 else "x" * (size // 2) + "9" + "x" * (size // 3)
        return "".join(r.choice("bcdfghjk" if c == "x" else "23456789") for c in shape)

    forms = ["password: {}", "postgres://user:{}@host/db", "api_key={}", "aws_secret_access_key_1={} next", "GET /a?token={}&page=2"]
    texts = [f"{prose(k, 9)} {forms[k % 5].format(value(10 + k % 9))}" for k in range(100)]
    texts += [f"{prose(k, 9)} {r.randrange(10**15, 10**16)} {prose(k, 5)}" for k in range(100)]
    forest = credentials.fit_on_corpus(documents(spark, texts))
    secrets = ["hunter2pass", "S3cretPw99", "k3jd82hf7sk29dk4", "q8w7r6t5z4p3", "m4k8s2j6"]
    new = [form.format(secret) for form, secret in zip(forms, secrets)]
    found = credentials.scan_secrets(documents(spark, new), forest).select("row.doc_id", credentials.redact(F.col("row.text"), F.col("secrets")))
    assert dict(map(tuple, found.collect())) == {k: form.format("[SECRET]") for k, form in enumerate(forms)}


def test_secrets_in_forms_that_were_not_learnt(spark):
    r = random.Random(12)

    def drawn(size, letters="abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"):
        return "".join(r.choice(letters) for _ in range(size))

    hexa = "0123456789abcdef"
    secrets = [f"db_passwd: {drawn(11)}", f"X-Auth-Token: {drawn(24, hexa)}", f"mysql://root:{drawn(15)}@10.0.0.3/x", f"sk_live_{drawn(24)}", f'credential="{drawn(18)}"']
    harmless = [f"revision {drawn(40, hexa)}", f'checksum="{drawn(64, hexa)}"', f"guid: {drawn(8, hexa)}-{drawn(4, hexa)}-{drawn(12, hexa)}", "/blog/2023/how-to-bake-bread-at-home"]
    texts = [f"{prose(k, 12)} {x} {prose(k + 1, 12)}" for k in range(20) for x in secrets + harmless]
    forest = credentials.fit_on_corpus(documents(spark, [prose(k, 60) for k in range(100, 160)] + ODD_TEXTS))
    marked = credentials.scan_secrets(documents(spark, texts), forest).where(F.size("secrets") > 0).select("row.doc_id").collect()
    hits = [r["doc_id"] % 9 < 5 for r in marked]
    assert sum(hits) >= 0.9 * 100 and np.mean(hits) >= 0.9


def test_texts_with_many_candidates_take_linear_time(spark):
    text = " ".join(f"{k:016d}" for k in range(50_000))
    docs = documents(spark, [text, "n" * 90 + "1"])
    found = docs.select(credentials.find_candidates(F.col("text"), F.lit("")).alias("c")).select("c.start", "c.end").collect()
    assert found[0]["start"] == [17 * k for k in range(50_000)] and found[0]["end"][-1] == len(text)
    assert (found[1]["start"], found[1]["end"]) == ([0], [91])


def test_forest_learns_from_rare_findings_beside_frequent_ones(spark):
    kinds = [([float(k), 0.5], float(k >= 6)) for k in range(12)]
    findings = spark.createDataFrame([kind for kind in kinds for _ in range(400)] + [([20.0, 0.5], 0.0)] * 3, "features array<double>, label double")
    forest = credentials.fit_forest(findings, max_findings=40)
    rows = np.array([features for features, _ in kinds] + [[20.0, 0.5]])
    assert ((trees.evaluate(forest, rows) >= 0.5) == [label == 1 for _, label in kinds] + [False]).all()


def test_quality_on_held_out_labels(spark):
    good = [prose(k, 20 + k % 50) + "." for k in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(k, 25).split()) for k in range(75)] + ["spam " * (10 + k) for k in range(75)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300)] + [(None, 1), (7, None), (10**6, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels.where("doc_id is null or doc_id % 3 > 0"))
    scored = quality.score_quality(docs, model).select("row.doc_id", "score").collect()
    held = [(r["score"] >= 0.5) == (r["doc_id"] < 150) for r in scored if r["doc_id"] < 300 and r["doc_id"] % 3 == 0]
    assert np.mean(held) > 0.95
    assert len(scored) == 300 + len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_quality(docs, labels.where("quality = 1")) is None


def test_hilbert_index_visits_neighbours():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    order = np.argsort(curve_shards.hilbert_index(points, 3))
    assert sorted(curve_shards.hilbert_index(points, 3)) == list(range(512))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("rows", [0, 3, 16, 203])
def test_shards_are_even_and_gapless(spark, rows):
    docs = spark.range(rows).select("id", F.when(F.col("id") % 3 > 0, "hot").alias("source"))
    docs = curve_shards.with_name_steps(docs, {"step": "source"}, 4)
    cut = curve_shards.cut_into_shards(docs, [F.col("step"), F.col("id") % 5], 16, 4).collect()
    slots = {}
    for r in cut:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["id"] for r in cut) == list(range(rows))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values()), default=0) - min(len(slots.get(k, [])) for k in range(16)) <= 1


def test_filters_skip_shards_by_their_smallest_and_largest_values(spark):
    r = random.Random(3)
    rows = [(k, f"site{r.randrange(12):02d}", r.choice(["de", "en", "es", "fr", "ja"]), int(2 ** r.uniform(4, 14))) for k in range(3000)]
    docs = spark.createDataFrame(rows, "id long, source string, lang string, size long")
    steps = curve_shards.with_name_steps(docs, {"source_step": "source", "lang_step": "lang"}, 5)
    cut = curve_shards.cut_into_shards(steps, [F.col("source_step"), F.col("lang_step"), curve_shards.size_step(F.col("size"), 5)], 64).collect()

    def read(column, shard_of):
        """The share of shards that a filter on one value of the column has to read, over all values."""
        shards = {}
        for row in cut:
            shards.setdefault(shard_of(row), []).append(row[column])
        values = {row[column] for row in cut}
        return np.mean([min(s) <= v <= max(s) for s in shards.values() for v in values])

    for column in ("source", "lang", "size"):
        assert read(column, lambda row: row["shard"]) < 0.6 * read(column, lambda row: row["id"] % 64)


def test_mix_reaches_its_weights(spark):
    texts = [prose(k, 40) for k in range(900)] + [None, ""]
    sources = spark.createDataFrame(
        [(k, t, "big" if k < 600 else "small" if k < 880 else None if k < 900 else "empty") for k, t in enumerate(texts)], "doc_id long, text string, source string"
    )
    mixed = mixing.mix_sources(sources, max_repeats=2.5).groupBy("row.source").agg(F.sum("tokens").alias("t"), F.countDistinct("row.doc_id").alias("n")).collect()
    got = {r["source"]: (r["t"], r["n"]) for r in mixed}
    assert {k: n for k, (_, n) in got.items()} == {"big": 600, "small": 280, None: 20, "empty": 2}
    exponent = mixing.temperature([(24000, 1), (11200, 1), (800, 1)], max_repeats=2.5)
    assert got["big"][0] == 24000
    for source, tokens in (("small", 11200), (None, 800)):
        assert -1e-3 <= tokens * (24000 / tokens) ** (1 - exponent) - got[source][0] <= 80
    assert abs((24000 / 800) ** (1 - exponent) - 2.5) < 1e-6
    assert mixing.mix_sources(sources.limit(0)).count() == 0


def test_repeats_stand_apart_from_their_originals(spark):
    rows = [(k, prose(k, 40), "big") for k in range(900)] + [(1000 + k, prose(k, 40), "small") for k in range(300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.5)
    order = [(r["pass"], r["block"], r["row"]["doc_id"]) for r in mixed.collect()]
    second = sorted(b for p, b, i in order if p == 2)
    assert len(second) in range(140, 160) and second[-1] < 0.6 * mixing.BLOCKS  # the first blocks of the new order
    blocks = {(p, i): b for p, b, i in order}
    assert np.mean([blocks[1, i] == b for (p, i), b in blocks.items() if p == 2]) < 0.05
    same = {}
    for p, b, i in order:  # documents that share a block share one in every pass
        same.setdefault((p, blocks[1, i]), set()).add(b)
    assert all(len(b) == 1 for b in same.values())


def test_copies_of_a_text_repeat_as_far_as_the_budget_goes(spark):
    rows = [(k, prose(k, 40), "big") for k in range(600)] + [(1000 + k, "one text in many copies", "copies") for k in range(300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.5)
    assert mixed.where("row.source = 'copies'").count() in (449, 450)


def test_temperature_reaches_an_entropy():
    exponent = mixing.temperature([(900.0, 1), (50.0, 2)], max_entropy=1.2)
    weights = np.array([900.0, 50, 50]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log2(weights)).sum() - 1.2) < 1e-6


def test_exact_neighbours_equal_all_pairs_and_relaxed_ones_nearly(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(40, 12))[rng.integers(0, 40, 900)] + rng.normal(size=(900, 12)) * 0.2).round(3)
    vectors[5] = vectors[6] = vectors[7]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] + [1.0] * 11), (None, [1.0] * 12)]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    expected = {q: brute.nearest(list(range(900)), vectors, q, 5) for q in range(0, 900, 7)}

    def search(factor):
        got = {}
        for r in neighbours.nearest(df, F.col("vec_id") % 7 == 0, factor=factor, shard_rows=300, block_queries=50).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        return got

    assert search(1.0) == expected
    relaxed = search(0.7)
    assert np.mean([len(set(relaxed[q]) & set(e)) / 5 for q, e in expected.items()]) > 0.9
    twice = neighbours.nearest(df.where("vec_id < 2").union(df.where("vec_id = 0")), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in twice] == [0, 1]


def test_queries_skip_cells_out_of_reach():
    rng = np.random.default_rng(6)
    pivots = rng.normal(size=(20, 12))
    points = (pivots[:, None] + rng.normal(size=(20, 50, 12)) * 0.05).reshape(-1, 12)
    pivots, points = (x / np.linalg.norm(x, axis=1)[:, None] for x in (pivots, points))
    apart = np.linalg.norm(points[:, None] - pivots, axis=2)
    cell = apart.argmin(axis=1)
    near, far = (np.array([f(apart[cell == c, c]) for c in range(20)]) for f in (np.min, np.max))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    reach = np.sort(distances, axis=1)[:, 5]
    visited = neighbours.cells_in_reach(apart, near, far, reach)
    assert all(visited[q, cell[distances[q] <= reach[q]]].all() for q in range(len(points)))
    assert visited.mean() < 0.2


def test_neighbours_of_clusters_and_of_many_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(6, 8)), 100, axis=0) + rng.normal(size=(600, 8)) * 0.05
    vectors[200:400] = vectors[200]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 9 == 0, shard_rows=40, block_queries=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {q: brute.nearest(list(range(600)), vectors, q, 5) for q in range(0, 600, 9)}
