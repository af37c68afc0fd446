"""Corpus operators on small made-up tables, odd rows included: nulls, blanks, copies, empty tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import decontamination, mixing, near_duplicates, nearest_vectors, private_data, quality
from gridcast.llm import repeated_passages, sharding, token_store, toxicity

SCHEMA = "doc_id bigint, text string, lang string, size string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abdeilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(120)
    words = base.split()
    edited = " ".join([*words[:60], "changed", *words[61:]])
    rows = {1: base, 2: base, 3: edited, 4: prose(90), 5: None, 6: "", 7: " \n ", 8: "one two", 9: "One  TWO",
            10: prose(50) + " " + base[100:420] + " " + prose(40), 11: "a" * 5000, 12: "grün " * 300}
    return rows | {i: prose(60) for i in range(20, 40)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "size" is a column that an operator also produces or uses itself
    return spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates(docs, empty, texts):
    got = by_id(near_duplicates.near_duplicates(docs))
    assert len(got) == len(texts)
    assert {i for i, r in got.items() if not r["kept"]} == {2, 3, 9}
    assert got[3]["component_id"] == 1 and got[9]["component_id"] == 8
    assert got[5]["n_shingles"] == got[7]["n_shingles"] == 0 and got[5]["kept"]
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 900])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    # a block of 900 holds two or three of these classes
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = prose(60).split()
    rows = []
    for i in range(40):
        copy = list(base)
        for _ in range(i % 6):
            copy[RNG.randrange(60)] = RNG.choice(WORDS)
        rows.append((i, " ".join(copy), "en", "x"))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)))
    assert {i: r["component_id"] for i, r in got.items()} == {i: find(i) for i in sets}


def test_repeated_passages_match_brute_force(docs, empty, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for b in data.values():
        for k in range(len(b) - 199):
            seen[b[k:k + 200]] = seen.get(b[k:k + 200], 0) + 1
    got = by_id(repeated_passages.without_repeated_passages(docs))
    for i, b in data.items():
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(b), gone.sum())
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_shards(docs, empty, texts):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert {r["size"] for r in rows} == {"x"} and all(r["size_"] == len((texts[r["doc_id"]] or "").encode()) + 8
                                                      for r in rows)
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(empty, 4).count() == 0


def test_shards_are_even_and_copies_stay_together(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 3 == 0, "copy").otherwise(
                                        F.concat(F.lit("text "), F.col("id"))).alias("text"))
    sizes = sharding.shard_by_bytes(rows, 6).groupBy("shard").agg(F.sum("size").alias("b")).collect()
    mean = sum(r["b"] for r in sizes) / 6
    assert len(sizes) == 6 and max(abs(r["b"] - mean) for r in sizes) < 0.02 * mean


def test_benchmark_passages(spark, docs, empty, texts):
    passage = texts[4][40:260]
    changed = passage[:90] + "zzz" + passage[92:]
    items = spark.createDataFrame([(1, passage), (2, changed.upper().replace(" ", "\n ")), (3, None),
                                   (4, prose(40)), (5, "abc"), (6, "")], "item_id bigint, text string")
    rows = decontamination.benchmark_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] > 0 for r in rows} == {(4, 1): False, (4, 2): True}
    span = texts[4].encode()[rows[0]["start_byte"]:rows[0]["end_byte"]].decode()
    assert passage.strip() == span or abs(len(span) - len(passage)) < 8
    assert decontamination.benchmark_leaks(empty, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_edit_filter_agrees_with_alignment():
    rng, found = random.Random(1), 0
    for _ in range(2000):
        passage = bytes(rng.choices(b"abc", k=rng.randint(2, 90)))
        kept = bytes(x for x in passage if rng.random() > 0.15)
        region = bytes(rng.choices(b"abc", k=rng.randint(0, 20))) + kept + b"abc"
        budget = len(passage) // 5
        match = decontamination.align(np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8), budget, 0)
        assert decontamination.within(passage, region, budget) == (match is not None)
        found += match is not None
    assert 0 < found < 2000


def test_classifiers_on_held_out_rows(spark, empty):
    # made-up insults and junk marks, the kind of text that the labels point out
    rows, labels = [], []
    for i in range(600):
        toxic, junk = i % 4 == 0, i % 5 == 0
        text = prose(40) + (" you stupid clown" if toxic else "") + (" *** $$$ ###" * 12 if junk else "")
        rows.append((i, text, "en", "x"))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(1000, None, "en", "x"), (1001, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([*labels, (None, 1, 1), (3000, None, None)],
                                  "doc_id bigint, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels}
    for at, scores in enumerate((quality.quality_scores, toxicity.toxicity_scores)):
        got = by_id(scores(docs, known))
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
        held = [i for i in truth if got[i]["held_out"]]
        assert np.mean([got[i]["predicted"] == truth[i][at] for i in held]) > 0.97
        assert scores(empty, known).count() == 0
        assert scores(docs.limit(5), known.limit(0)).count() == 5


def test_toxic_stems_are_found_in_unseen_words(spark):
    # made-up insults: one stem with an ending that no two texts share
    endings = ["".join(p) for p in itertools.product("aeiou", "lmnr", "aeiou", "st")]
    rows = [(i, f"{prose(30)} {'gromblu' + endings[i // 8] if i % 8 == 0 else ''} {prose(30)}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = docs.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    got = by_id(toxicity.toxicity_scores(docs, known))
    held = [i for i, r in got.items() if r["held_out"]]
    assert np.mean([got[i]["predicted"] for i in held if i % 8 == 0]) > 0.8
    assert np.mean([got[i]["predicted"] for i in held if i % 8]) < 0.05


@pytest.mark.parametrize("toxic", [5, 7])
def test_toxic_texts_are_told_apart_when_most_labels_are_toxic(spark, toxic):
    # made-up insults in 5 or 7 of 10 texts
    rows = [(i, prose(40) + (" you stupid clown" if i % 10 < toxic else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id bigint, text string")
    known = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 10 < toxic).cast("int").alias("toxic"))
    kept = {r["doc_id"] for r in toxicity.without_toxic(docs, known).collect()}
    clean = {i for i, _ in rows if i % 10 >= toxic} | {600}
    assert len(kept & clean) > 0.95 * len(clean) and len(kept - clean) < 0.05 * len(rows)


def test_filters_judge_every_row_by_itself(spark):
    # made-up insults; doc_ids are null or shared by clean and rejected rows
    learned = [(i, prose(30) + (" you stupid clown" if i % 4 == 0 else "")) for i in range(300)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in learned], "doc_id bigint, toxic int")
    passage, clean, other, insult = prose(40), prose(50), prose(50), prose(30) + " you stupid clown"
    schema = "doc_id bigint, text string"

    def texts_of(df):
        return [r["text"] for r in df.where("doc_id IS NULL OR doc_id >= 1000").collect()]
    odd = [(None, insult), (1000, insult), (1000, clean), (None, other)]
    kept = texts_of(toxicity.without_toxic(spark.createDataFrame(learned + odd, schema), known))
    assert sorted(kept) == sorted([clean, other])
    odd = [(None, prose(9) + " " + passage), (1000, passage), (1000, clean), (None, other)]
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    kept = texts_of(decontamination.without_leaks(spark.createDataFrame(odd, schema), items))
    assert sorted(kept) == sorted([clean, other])
    odd = [(1001, clean), (1000, clean), (1000, clean), (1000, other), (None, other), (None, insult), (None, insult),
           (1002, None), (1002, None), (1003, None)]
    kept = near_duplicates.one_per_group(spark.createDataFrame(odd, schema)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (1000, clean), (1000, other), (None, insult), (1002, None), (1003, None)]))


def test_nearest_examples_match_brute_force():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.05, size=(1500, 3000))
    row, term = np.nonzero(counts)
    weight = rng.random(3000) ** 4
    index = toxicity.ExampleIndex.build(
        np.arange(3000, dtype=np.uint64), weight, np.arange(1500), rng.random(1500).round(),
        row.astype(np.int32), term.astype(np.int32), counts[row, term])
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    some = row < 40
    values = toxicity.unit_weights(40, row[some], term[some], counts[row[some], term[some]], weight)
    near, _ = index.cosines(40, row[some], term[some], values)
    want = np.sort(vectors[:40] @ vectors.T, axis=1)[:, -toxicity.NEIGHBOURS:]
    assert np.allclose(np.sort(near, axis=1)[:, -toxicity.NEIGHBOURS:], want, atol=1e-4)


def test_token_files_round_trip(spark, docs, empty, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    odd = spark.createDataFrame([(50, "two  spaces \n and\t tabs ", "", ""), (51, " lead", "", ""),
                                 (52, "don't <|endoftext|> end ", "", ""), (53, "x \n\n y", "", "")], SCHEMA)
    token_store.write_tokens(docs.union(odd), definition, 2, f"{tmp_path}/tokens")
    rows = sorted(token_store.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["doc_id"])
    plain = tokenizers.Tokenizer.from_str(definition)
    every = {**texts, **{r["doc_id"]: r["text"] for r in odd.collect()}}
    start = 0
    for r in rows:
        want = [*plain.encode(every[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert token_store.ids_of(r["ids"]).tolist() == want and r["start"] == start
        start += len(want)
    some = token_store.read_tokens(spark, f"{tmp_path}/tokens", [3, 51]).collect()
    assert {r["doc_id"]: (r["start"], r["ids"]) for r in some} == {
        r["doc_id"]: (r["start"], r["ids"]) for r in rows if r["doc_id"] in (3, 51)}
    token_store.write_tokens(empty, definition, 2, f"{tmp_path}/none")
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_private_data(spark, empty):
    # made-up contact data; "ticket" announces phone numbers, one of them without the plus sign
    rows = [(i, f"{prose(5)} ticket +1 202 555 01{i:02d} {prose(3)}") for i in range(10, 30)]
    rows += [(1, "write ticket 2025550199 now"), (2, "mail a.b@x.org, 10.0.0.256 10.0.0.1"), (3, None),
             (4, "ü 4111 1111 1111 1111"), (5, "4111 1111 1111 1112")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = by_id(private_data.private_spans(docs))
    spans = {i: {k: [(s["start"], s["end"]) for s in r[k]] for k in private_data.KINDS if r[k]}
             for i, r in got.items()}
    assert spans[2] == {"email": [(5, 14)], "ip": [(27, 35)]}
    assert spans[4] == {"card": [(2, 21)]} and spans[5] == spans[3] == {}
    assert [(s["start"], s["end"], s["kind"]) for s in got[1]["added"]] == [(13, 23, "phone")]
    assert private_data.private_spans(empty).count() == 0


def test_mixing_meets_equal_shares(spark, empty):
    rows = [(i, " ".join(["the thing with that"] * 20), "en") for i in range(90)]
    rows += [(100 + i, " ".join(["über schön grüßen zwölf"] * 20), "de") for i in range(10)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = docs.select("text", F.col("lang").alias("domain"))
    rated = mixing.mixed_rates(docs, known)
    totals = rated.where("lang IS NOT NULL").groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t"))
    sums = [r["t"] for r in totals.collect()]
    assert abs(sums[0] - sums[1]) < 0.02 * max(sums)
    kept = mixing.repeated(rated, docs.columns)
    assert kept.select("doc_id").distinct().count() == len(rows)
    none = empty.select("doc_id", "text", "lang")
    assert mixing.mixed_rates(none, known.limit(0)).count() == 0


def test_mixing_repeats_a_scarce_language_in_another_script(spark):
    # the large language alone uses more letters than the limit for one language
    latin = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß"
    rows = [(i, " ".join([latin, "some   words"] * 10), "en") for i in range(95)]
    rows += [(100 + i, " ".join(["η γάτα\n\nκάθισε"] * 10), "el") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    rated = mixing.mixed_rates(docs, docs.select("text", F.col("lang").alias("domain"))).collect()
    assert {r["tokens"] for r in rated} == {30.0}
    totals = {lang: sum(r["tokens"] * r["rate"] for r in rated if r["lang"] == lang) for lang in ("en", "el")}
    assert abs(totals["en"] - totals["el"]) < 0.02 * totals["en"]


def test_added_columns_leave_those_of_the_documents_alone(spark):
    names = ["size", "shard", "slot", "scale", "scores", "letters", "lowered", "raised", "posterior", "tokens", "rate",
             "domain_share", "copy", "row"]
    docs = spark.createDataFrame([(1, "the thing"), (2, "über schön")], "doc_id bigint, text string").select(
        "*", *[F.lit(n).alias(n) for n in names])
    rated = mixing.mixed_rates(docs, docs.select("text", F.col("doc_id").cast("string").alias("domain")))
    placed = sharding.shard_by_bytes(mixing.repeated(rated, docs.columns), 2)
    assert placed.columns == [*docs.columns, "size_", "shard_", "slot_"]
    rows = placed.collect()
    assert {r["doc_id"] for r in rows} == {1, 2} and all(r[n] == n for r in rows for n in names)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (400, None), (401, [0.0] * 16), (402, [float("nan")] * 16),
             (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest_vectors.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    matrix = np.array([np.float32(v) for i, v in rows[:302]], dtype=np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 301, 50):
        score = matrix @ matrix[q]
        score[q] = -2
        want = np.lexsort((np.arange(302), -np.round(score, 12)))[:5]
        found = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])]
        assert len(found) == 5
        hits, total = hits + len(set(want) & set(found)), total + 5
        if q == 0:
            assert found[:2] == [300, 301]
    assert hits / total >= 0.9
    assert nearest_vectors.nearest_vectors(table.limit(0), table).count() == 0
