"""The corpus operators on small made-up rows, against brute force, round trips and held-out texts."""

from __future__ import annotations

import os
import random
from functools import cache
from itertools import combinations
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from starbrew.llm import (
    context_tree,
    language,
    mixing,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
    vector_search,
    word_counts,
)
from starbrew.llm.texts import in_blocks

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " \n\t", "x", "Ünï 漢字 🙂", "a b c d", "same text " * 40, "same text " * 40]


def _docs(spark, texts, ids=None):
    """Documents with a null id, a repeated row and a column that clashes with inner names."""
    rows = [(i if ids is None else ids[i], t, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shingle string")


def _odd(spark):
    return _docs(spark, [*ODD, ODD[5]], [None, *range(1, len(ODD)), 5])


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_similarity_join_equals_brute_force(spark):
    rng, texts = random.Random(3), []
    words = [f"w{i}" for i in range(300)]
    for _ in range(12):
        base = _prose(rng, words, 60).split()
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), "a b", "A b", "a", "", None, " "]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join(_docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = ngram_join.keep(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "shingle"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    odd, empty = _odd(spark), _docs(spark, [])
    known = odd.withColumn("label", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0)).withColumn("lang", F.lit("en"))
    for fit_on in (known, known.limit(0)):
        models = (
            language.fit(fit_on, "lang"), quality_model.fit(fit_on, "label"), toxicity.fit(fit_on, "label"),
            mixing.fit(fit_on, "label"), context_tree.fit(in_blocks(fit_on)), word_counts.count(fit_on),
        )
        tongue, quality, toxic, domains, tree, vocabulary = models
        for docs, n in ((odd, len(ODD) + 1), (empty, 0)):
            results = [
                language.identify(docs, tongue), quality_model.score(docs, quality), toxicity.score(docs, toxic),
                mixing.mix(docs, domains, {"0": 1.0})[0], sharding.place(docs, ["a", "b"]), quality_rules.measure(docs),
                ngram_join.join(docs), word_counts.score(in_blocks(docs), vocabulary), context_tree.score(in_blocks(docs), tree),
            ]
            for result in results:
                rows = result.collect()
                assert len(rows) == n
                assert all(np.isfinite(r["score"]) for r in rows if "score" in result.columns)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    tongues = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["zwei", "drei", "vier"], "cc": ["été", "où", "ça"]}
    rows = [(i, _prose(rng, words, 8), lang) for i, (lang, words) in enumerate(list(tongues.items()) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 45"), "lang")
    got = language.identify(docs.where("doc_id >= 45"), model).join(docs, "doc_id")
    assert got.where("lang_pred <> lang").count() == 0
    assert language.identify(_docs(spark, ["123 !"]), model).first().lang_pred == "und"


def test_texts_in_no_learned_language_go(spark):
    rng = random.Random(11)
    tongues = {"en": "the weather and news of this day with some other words", "de": "das wetter und die nachrichten von diesem tag mit anderen worten"}
    rows = [(i, _prose(rng, words.split(), 12), lang) for i, (lang, words) in enumerate(list(tongues.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Made-up strays: a text in an unlearned language, one in another script and letter junk.
    strays = ["kahvia juodaan aamulla ja illalla", "погода и новости этого дня", "qzx vkjw xqpf zzkv jqxw"]
    more = docs.unionByName(spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(strays)], docs.schema))
    kept = language.keep(more, language.fit(docs.where("doc_id < 40"), "lang"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_labelled_models_rank_held_out_texts(spark):
    rng = random.Random(2)
    plain, bad = [f"word{i}" for i in range(80)], ["grumbly", "snarlish"]  # invented words stand for toxic ones
    rows = [(i, _prose(rng, plain, 30) + (" " + rng.choice(bad)) * (i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    train, held = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    for scored in (toxicity.score(held, toxicity.fit(train, "label")), quality_model.score(held, quality_model.fit(train, "label"))):
        wrong = scored.where((F.col("score") >= 0.5) != (F.col("doc_id") % 2 == 1)).count()
        assert wrong <= 5


def test_toxicity_of_a_stem_that_clean_texts_hold_once(spark):
    rng = random.Random(12)
    plain, ends = [f"word{i}" for i in range(80)], [a + b for a in "bdfgk" for b in "aeiou"]
    texts = []
    for i in range(600):
        # An invented stem: toxic texts hold four words on it, half of the others hold one.
        stems = [f"snarl{e}" for e in rng.sample(ends, 4 if i % 2 else i // 2 % 2)]
        texts.append((i, " ".join(rng.sample([*rng.choices(plain, k=30), *stems], 30 + len(stems))), i % 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    scored = toxicity.score(docs.where("doc_id >= 400"), toxicity.fit(docs.where("doc_id < 400"), "label"))
    assert scored.where((F.col("score") >= 0.5) != (F.col("doc_id") % 2 == 1)).count() <= 5


def test_factorised_pairs_equal_the_double_sum():
    rng = np.random.default_rng(4)
    model = quality_model.QualityModel(0.3, rng.normal(size=9), rng.normal(size=(9, 3)), np.zeros(0), np.ones(0))
    places, x = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(model.vectors[places[i]] @ model.vectors[places[j]] * x[i] * x[j] for i, j in combinations(range(4), 2))
    assert model.score(places, x) == pytest.approx(0.3 + model.linear[places] @ x + pairs)


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(6)
    kinds = {"a": ["one", "two"], "b": ["red", "blue"], "c": ["cat", "dog"]}
    rows = [(i, _prose(rng, kinds[k], 20), k) for i, k in enumerate("aaaaaabbbc" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit(docs, "domain")
    got, steps = mixing.mix(docs, model, {"a": 2, "b": 2, "c": 0})
    share = got.select(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[k]) for k in range(3))).first()
    assert np.array(share) / sum(share) == pytest.approx([0.5, 0.5, 0], abs=0.02)
    applied = mixing.apply(docs, model, steps)
    assert applied.columns == docs.columns and applied.count() == got.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("shards", [1, 7])
def test_lookup_table_is_even_and_stable(shards):
    names = [f"s{i}" for i in range(shards)]
    table = sharding.fill(names, 1009)
    assert np.ptp(np.bincount(table, minlength=shards)) <= 1
    more = sharding.fill([*names, "new"], 1009)
    assert ((table != more) & (more != shards)).mean() < 0.2


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [*ODD, *(_prose(rng, ["it's", " 12", "naïve", "x\n\n", "<|endoftext|>"], rng.randrange(1, 900)) for _ in range(60))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(_docs(spark, texts), TOKENIZER).collect()
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert sum(map(len, ids.values())) > 0.9 * 1024 * len(sequences)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = [rng.normal(size=6).round(1).tolist() for _ in range(300)] + [None, [float("nan")] * 6, [None] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = np.floor(np.array(vectors[:300], np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect())) == want


def _tree_by_hand(training, text):
    """Context-tree weighting with one dictionary of counts, a bit at a time."""
    depth, counts, longer = 5, {}, {}

    def choices(t):
        data = bytes(depth) + t.lower().encode() + b"\0"
        for i in range(depth, len(data)):
            for level in range(8):
                yield data[i - depth : i], (level, data[i] >> (8 - level)), data[i] >> (7 - level) & 1

    for t in training:
        for context, place, bit in choices(t):
            for d in range(depth + 1):
                counts.setdefault((context[depth - d :], place), [0, 0])[bit] += 1
                if d < depth:
                    longer.setdefault((context[depth - d :], place), set()).add((context[depth - d - 1 :], place))

    @cache
    def coded(node):
        zero, one = counts[node]
        own = lgamma(zero + 0.5) + lgamma(one + 0.5) - lgamma(zero + one + 1) - log(pi)
        if node not in longer:
            return own, 0.0, own
        below = sum(coded(n)[2] for n in longer[node])
        return own, below, np.logaddexp(own, below) - log(2)

    def chance(context, place, d):
        zero, one = counts[context[depth - d :], place]
        own = (one + 0.5) / (zero + one + 1)
        if d == depth or (context[depth - d - 1 :], place) not in counts:
            return own
        mine, below, _ = coded((context[depth - d :], place))
        weight = exp(mine - np.logaddexp(mine, below))
        return weight * own + (1 - weight) * chance(context, place, d + 1)

    total = 0.0
    for context, place, bit in choices(text):
        one = chance(context, place, 0) if (b"", place) in counts else 0.5
        total += log10(one if bit else 1 - one)
    return total


def test_context_tree_equals_one_built_by_hand(spark, monkeypatch):
    rng = random.Random(9)
    training = [_prose(rng, ["abc", "abd", "élan", "x"], 20) for _ in range(12)]
    texts = ["abc abd ABC", "cba dba cba", "", "élan zzz", training[0], "x" * 300]
    monkeypatch.setattr(context_tree, "PART", 40)  # many parts of the tree
    counts = context_tree.fit(in_blocks(_docs(spark, training), 100))
    docs = in_blocks(_docs(spark, texts), 16)
    got = {r.doc_id: r.score for r in context_tree.score(docs, counts).join(docs, "row").collect()}
    assert got == pytest.approx({i: _tree_by_hand(training, t) for i, t in enumerate(texts)})
    assert got[0] > got[1]


def test_quality_rules_reject_repetition_only(spark):
    clean = " ".join(f"w{i}" for i in range(120))
    block = " ".join(f"v{i}" for i in range(60))
    got = {r.doc_id: r for r in quality_rules.measure(_docs(spark, [clean, f"{block}\n{block}\n{block}", "few words"])).collect()}
    assert got[0].kept and not got[1].kept and not got[2].kept
    assert got[1].n_dup_lines == 2 and got[1].n_repeat_words == 180 and got[2].base_failed


def test_quality_rules_count_characters_and_take_any_id(spark):
    # Half of the characters repeat, but the repeated ones take more bytes.
    own, again = " ".join(f"w{i:04d}" for i in range(60)), " ".join(f"漢字{i:03d}" for i in range(20))
    docs = spark.createDataFrame([("a", f"{own}\n{again}\n{again}")], "doc_id string, text string")
    got = quality_rules.measure(docs).first()
    assert got.doc_id == "a"
    assert got.repeated_chars == pytest.approx(20 * 5 / (60 * 5 + 40 * 5))
    assert got.repeated_line_chars == pytest.approx(len(again) / len(f"{own}\n{again}\n{again}"))


def test_quality_fit_does_not_depend_on_partitions(spark):
    rng = random.Random(6)
    rows = [(i, _prose(rng, ["fine", "words", "here"] if i % 2 else ["buy", "now", "here"], 30), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = []
    for parts in (1, 7):
        model = quality_model.fit(docs.repartition(parts, "text"), "label")
        scores.append(dict(map(tuple, quality_model.score(docs, model).collect())))
    assert scores[0] == scores[1]


def test_stages_keep_columns_with_inner_names(spark):
    names = ["row_key", "draw", "DRAW_", "slot", "shard", "label", "domains", "n_tokens", "set_id", "shingle", "component_id", "root", "node", "ids", "first"]
    rng = random.Random(12)
    rows = [(i, _prose(rng, [f"w{k}" for k in range(900)], 80), "en", *[f"{n}-{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    labelled = docs.select("doc_id", "text", "lang", F.lit("all").alias("domain"))
    model = mixing.fit(labelled, "domain")
    kept = language.keep(docs, language.fit(labelled, "lang"))
    for stage in (quality_rules.keep, ngram_join.keep, lambda d: mixing.apply(d, model, mixing.mix(d, model, {"all": 1.0})[1])):
        kept = stage(kept)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
    placed = sharding.place(docs, ["a", "b"])
    assert set(placed.columns) == set(docs.columns) and placed.drop("slot", "shard").count() == 12
    if os.path.exists(TOKENIZER):
        assert {r.doc_id for r in packing.pack(kept, TOKENIZER).collect()} == set(range(12))


def test_missed_targets_are_reported(spark):
    rows = [(i, _prose(random.Random(i), ["a", "b"] if i % 2 else ["c", "d"], 40), str(i % 2)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit(docs, "domain")
    with pytest.warns(UserWarning, match="misses its share"):
        mixing.mix(docs.where("domain = '1'"), model, {"0": 0.9, "1": 0.1})
