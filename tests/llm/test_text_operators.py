"""Operators on documents against brute-force versions, with odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontaminate, jaccard_join, mixing, packing, substrings
from tessera.llm.textcodes import shingle_set, word_codes

DOCS = "doc_id long, text string, source string, component_id string, place int"


def _texts(seed: int = 1) -> list[str | None]:
    """Random word sequences with exact copies, near copies, a shared passage and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 120))] for _ in range(40)]
    shared = [rng.choice(words) for _ in range(30)]
    out = [" ".join(t) for t in base]
    for t in base[:15]:
        near = list(t)
        near[rng.randrange(len(near))] = "CHANGED"
        out += [" ".join(near), "\t".join(t).upper(), " ".join(t + shared)]
    return out + [None, "", " \n\t ", "one", "ONE", "a b c d", "a b c d", " ".join(["again"] * 3000), "é " * 20, "x" * 200_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 5}" if i % 7 else None, "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "without an id", "s1", None, None)], DOCS).repartition(5).cache()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _shingles(text: str | None) -> set:
    words = [w.lower() for w in _words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_word_codes_do_not_depend_on_position_or_pieces():
    data = b"alpha beta  alpha\n" + b"gamma " * 300_000 + b"beta"
    codes = word_codes(data)
    assert len(codes) == len(data.split())
    assert codes[0] == codes[2] and codes[1] == codes[-1] != codes[0]
    assert len(shingle_set(b"a b c d e f")) == 2 and len(shingle_set(b"a b")) == 1 and not len(shingle_set(b" "))


def test_jaccard_components_equal_brute_force(docs):
    rows = docs.collect()
    sets = [_shingles(r.text) for r in rows]
    component = {r.doc_id: r.doc_id for r in rows}
    for _ in range(4):
        for i, a in enumerate(rows):
            for j, b in enumerate(rows[:i]):
                if a.doc_id is not None and b.doc_id is not None and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    component[a.doc_id] = component[b.doc_id] = min(component[a.doc_id], component[b.doc_id])
    found = jaccard_join.jaccard_components(docs).collect()
    assert sorted(found, key=str) == sorted(((r.doc_id, len(s), component[r.doc_id]) for r, s in zip(rows, sets)), key=str)


def test_jaccard_blocks_find_the_same_components(docs):
    whole = jaccard_join.jaccard_components(docs).collect()
    cut = jaccard_join.jaccard_components(docs, block_shingles=100).collect()
    assert sorted(whole, key=str) == sorted(cut, key=str)


def test_one_document_of_each_group_stays_with_all_columns(docs):
    kept = jaccard_join.first_of_each_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in jaccard_join.jaccard_components(docs).collect()}
    assert kept.columns == docs.columns and Counter(ids) == Counter(groups)


def test_link_sets_connects_all_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**60, 100, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.random(100) < 0.9], rng.integers(0, 2**60, 5, dtype=np.uint64)]) for _ in range(120)]
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(np.intersect1d(a, sets[j])) >= 75 * len(np.union1d(a, sets[j])):
                root[find(i)] = find(j)
    wanted = {frozenset(k for k in range(len(sets)) if find(k) == find(i)) for i in range(len(sets))}
    root = list(range(len(sets)))
    for i, j in jaccard_join.link_sets(sets):
        assert find(i) != find(j)  # no link is superfluous
        root[find(i)] = find(j)
    assert {frozenset(k for k in range(len(sets)) if find(k) == find(i)) for i in range(len(sets))} == wanted


def test_repeats_are_removed_as_by_brute_force(docs):
    rows, first = docs.collect(), {}
    for r in rows:
        words = _words(r.text)
        for i in range(len(words) - 12) if r.doc_id is not None else ():
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    wanted = []
    for r in rows:
        words = _words(r.text)
        gone = {i + k for i in range(len(words) - 12) if r.doc_id is not None and first[tuple(words[i : i + 13])] < r.doc_id for k in range(13)}
        wanted.append((r.doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted(substrings.remove_repeats(docs).collect(), key=str) == sorted(wanted, key=str)
    assert any(0 < w[2] < w[1] for w in wanted)


def test_leaks_equal_brute_force(spark, docs):
    texts = [t for t in _texts() if t]
    items = [(0, texts[0]), (1, " ".join(texts[5].split()[:40])), (2, "a b c d"), (3, None), (None, texts[1]), (5, texts[0])]
    items = spark.createDataFrame(items, "item_id long, text string")
    wanted = [(r.doc_id, i.item_id, len(_shingles(i.text) & _shingles(r.text))) for r in docs.collect() for i in items.collect()
              if len(_words(i.text)) >= 5 and 100 * len(_shingles(i.text) & _shingles(r.text)) >= 75 * len(_shingles(i.text))]
    for index_bytes in (0, 1 << 20):  # by joins, by an index in every task
        found = decontaminate.find_leaks(docs, items, index_bytes).select("doc_id", "item_id", "n_shared").collect()
        assert sorted(found, key=str) == sorted(wanted, key=str)
        kept = decontaminate.drop_leaks(docs, items, index_bytes)
        assert kept.columns == docs.columns
        assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(
            str(r.doc_id) for r in docs.collect() if r.doc_id not in {w[0] for w in wanted})


def test_mix_reaches_targets(docs):
    mix = mixing.mix_documents(docs, shard_words=500, block_words=8).toPandas()
    assert len(mix) == docs.count() and (mix.taken <= 2 * mix["size"]).all()
    sizes, weights = mix.groupby("source", dropna=False)["size"].sum(), {}
    for i, s in enumerate([*sorted(x for x in sizes.index if isinstance(x, str)), None]):
        weights[s] = (5, 2, 1)[i % 3]
    size = {s if isinstance(s, str) else None: n for s, n in sizes.items()}
    full: set = set()
    while True:
        level = (1.5 * sum(size.values()) - 2 * sum(size[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in size if s not in full and level * weights[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    for source, rows in mix.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        target = 2 * size[source] if source in full else level * weights[source]
        assert abs(rows.target.iloc[0] - target) < 1e-6 * target and abs(rows.taken.sum() - target) <= 8 * (1 + size[source] // 500)


def test_short_items_are_found_by_their_word_sequence(spark, tmp_path):
    texts = ["What is\tPi ?", "so what is pi ? he said and left", "what is a pi ?", "pi", "", None]
    items = [(0, "what is pi ?"), (1, "PI"), (2, "is pi"), (3, " "), (4, None), (5, "he said and left"), (6, "so what is pi ? he said and left")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert found == {(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (1, 5), (1, 6), (2, 1), (3, 1)}
    docs, benchmark = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "benchmark"))
    joined = decontaminate.find_leaks(docs, benchmark, index_bytes=0, short_items=True).collect()
    assert len(joined) == len(found) and {(r.doc_id, r.item_id) for r in joined} == found


@pytest.mark.parametrize("sizes, targets", [
    ([500, 200], [750, 300]),
    ([500, 200, 100], [750, 300, 150]),
    ([1000] * 6, [2000, 1666 + 2 / 3, 833 + 1 / 3] * 2),
])
def test_targets_of_sources_with_equal_size_per_weight(spark, sizes, targets):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx({f"s{i}": t for i, t in enumerate(targets)})


def test_mix_takes_words_of_every_small_source(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(30, 90), f"s{i:03}") for i in range(300)] + [(300 + i, "w " * 500, "large") for i in range(20)]
    mix = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), slack=0)
    sources = mix.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).toPandas()
    assert len(sources) == 301 and (abs(sources.taken - sources.target) <= 0.02 * sources.target + 1).all()
    assert abs(sources.taken.sum() - sources.target.sum()) <= 1


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 40), f"s{rng.randrange(90)}") for i in range(900)]
    mixes = []
    for tasks in (1, 7, 13):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(tasks)
        mixes.append(sorted((r.doc_id, r.taken, r.target) for r in mixing.mix_documents(docs, shard_words=100).collect()))
    assert mixes[0] == mixes[1] == mixes[2]


def test_apportionment_takes_the_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.4}
    for seats in (1, 7, 100):
        parties = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes double, seats long")
        quotients = sorted(((-v / (s - 0.5), p) for p, v in votes.items() for s in range(1, seats + 2)))[:seats]
        found = {r.party: r.quota for r in mixing.apportion(parties).collect()}
        assert found == {p: sum(q == p for _, q in quotients) for p in votes}


def test_mixed_rows_hold_the_words_taken(docs):
    mixed = mixing.mixed_documents(docs)
    taken = mixing.mix_documents(docs).agg(F.sum("taken")).first()[0]
    assert mixed.columns == docs.columns and sum(len(_words(r.text)) for r in mixed.collect()) == taken


def test_mix_ends_with_whole_documents_or_keeps_white_space(spark):
    texts = ["\n".join(f"  d{i}\tw{j}" for j in range(20)) for i in range(301)]
    rows = [(i, t, "many") for i, t in enumerate(texts[:300])] + [(300, texts[300], "single")]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.text for r in mixed.collect() if r.source == "many"} <= set(texts)
    few = spark.createDataFrame([(0, texts[0], "a"), (1, texts[1], "b"), (2, texts[2][2:], "c")], "doc_id long, text string, source string")
    cut = [r for r in mixing.mixed_documents(few).collect() if r.text not in (*texts, texts[2][2:])]
    assert cut and all((texts[r.doc_id] if r.doc_id < 2 else texts[2][2:]).startswith(r.text) and not r.text[-1].isspace() for r in cut)


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encoding, parts = packing.load_encoding(path), {}
    rows = packing.pack_documents(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), path, 64, 5000).collect()
    for r in rows:
        ids, places = (np.frombuffer(x, "<u2") for x in (r.input_ids, r.position_ids))
        assert len(ids) == len(places) == 64 and r.cu_lengths[-1] == r.n_tokens
        for doc, offset, start, end in zip(r.doc_ids, r.offsets, r.cu_lengths, r.cu_lengths[1:]):
            assert places[start:end].tolist() == list(range(end - start))
            parts.setdefault(doc, {})[offset] = ids[start:end]
    texts = {d: encoding.decode(np.concatenate([p[o] for o in sorted(p)])[:-1].tolist()) for d, p in parts.items()}
    assert texts == {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_very_long_white_space_comes_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["a" + space * 2_000_000 + "b" for space in (" ", "\n", "\t")] + [" \n" * 150_000, "x " * 100_000, " " * 99_999 + "y"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    encoding, parts = packing.load_encoding(path), {}
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        for doc, offset, start, end in zip(r.doc_ids, r.offsets, r.cu_lengths, r.cu_lengths[1:]):
            parts.setdefault(doc, {})[offset] = ids[start:end]
    for i, text in enumerate(texts):
        assert encoding.decode(np.concatenate([parts[i][o] for o in sorted(parts[i])])[:-1].tolist()) == text


def test_best_fit_takes_the_tightest_row():
    sizes = [6, 5, 4, 3, 2]
    assert [sorted(sizes[i] for i in row) for row in packing.best_fit(sizes, 10)] == [[4, 6], [2, 3, 5]]
    assert packing.best_fit([], 10) == []


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    assert jaccard_join.jaccard_components(none).count() == 0 == jaccard_join.first_of_each_group(none).count()
    assert substrings.remove_repeats(none).count() == 0 == packing.pack_documents(none, path).count()
    assert decontaminate.find_leaks(docs, items).count() == 0 == decontaminate.find_leaks(none, items).count()
    assert decontaminate.drop_leaks(docs, items).count() == docs.count()
    assert mixing.mix_documents(none).count() == 0 == mixing.mixed_documents(none).count()
