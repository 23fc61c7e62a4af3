"""URL rules, chat formatting, top-k search and the two classifiers (all rows are made up)."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.llm import chat, quality, topk, toxicity, url_rules
from tessera.llm.labelled import fold, labelled_sample


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([*url_rules.SITE_RULES, ("deep.example.com", "/", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {
        "https://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/EN/": ("a.www.example.com", "/EN/", "com/", "allow"),
        "http://x.deep.example.com/en/": ("x.deep.example.com", "/en/", "deep.example.com/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "ftp://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "http://com-x.org/fr/": ("com-x.org", "/fr/", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] * 2, "page_id long, url string, verdict string").repartition(4)
    found = [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()]
    assert sorted(found, key=str) == sorted([(i, *v) for i, v in enumerate(cases.values())] * 2, key=str)
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow' and rule is null").count() == 2 * len(cases)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_snapshots_collapse_to_the_longest_conversation(spark):
    turns = [  # made-up chat turns
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 5, "assistant", "hello"), (2, 9, "user", "<|im_end|>"),
        (3, 0, "user", "hi"), (4, 0, None, None), (5, 0, "user", "hi"), (5, 1, "assistant", "other"), (6, 0, "user", "hi"), (6, 1, "assistant", "other"),
        (6, 1, "assistant", "other"), (None, 0, "user", "lost"), (7, None, "user", "late"), (7, 1, "user", "early"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in chat.format_chats(rows).collect()}
    assert set(found) == {2, 4, 5, 7} and found[2][0] == 3
    assert found[2][1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert found[4] == (1, "<|im_start|>user\n<|im_end|>\n") and found[7][1].index("early") < found[7][1].index("late")
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 8)) * rng.uniform(0.1, 3, (300, 1))).round(2)
    vectors[50:80] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [None] * 8), (1020, [float("nan")] * 8), (None, [9.0] * 8), (1030, [float("inf")] * 8), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(np.int64)
    wanted = []
    for i in range(0, 300, 10):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(300) if j != i)[:5]
        wanted += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    for block in (64, 10_000):
        assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 10 == 0, candidate_block=block).collect())) == wanted
    assert topk.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_queries_search_a_block_together(monkeypatch):
    """Over made-up vectors: more queries and candidates than one step takes, ties, repeated ids, and sums beyond exact floats."""
    rng = np.random.default_rng(5)
    base = (rng.normal(size=(2500, 20)) * 90 * rng.lognormal(0, 0.3, (2500, 1))).astype(np.int64)
    base[40:70] = base[7]
    ids = np.arange(2500)
    ids[100:103] = 100
    best = topk.best_per_query
    for vectors in (base, base * 2 ** 20 + 1):
        rows = pd.DataFrame({"vec_id": ids, "v": list(vectors)}).sample(frac=1, random_state=1)
        steps = []
        monkeypatch.setattr(topk, "best_per_query", lambda *a, best=best: steps.append(1) or best(*a))
        found = topk.search_block(rows[rows.vec_id % 5 == 0], rows, 5, None)
        wanted = []
        for i in np.flatnonzero(ids % 5 == 0):
            scores, others = vectors @ vectors[i], np.flatnonzero(ids != ids[i])
            wanted += [(ids[i], ids[j], scores[j]) for j in others[np.lexsort((ids[others], -scores[others]))][:5]]
        assert sorted(found.itertuples(index=False, name=None)) == sorted(wanted)
        assert len(steps) < 20


def test_rotation_sample_is_drawn_before_rows_are_compared(spark, monkeypatch):
    rows = [(i, [float(i), 1.0]) for i in range(400)] + [(7, [7.0, 1.0])] * 100
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    seen = []
    monkeypatch.setattr(topk, "SAMPLE", 20)
    monkeypatch.setattr(topk, "rotation", lambda vectors, turn=topk.rotation: seen.append(vectors.count()) or turn(vectors))
    found = topk.top_k(table, F.col("vec_id") == 3, 2).collect()
    assert [tuple(r) for r in found] == [(3, 1, 399, 256 * 256 * (3 * 399 + 1)), (3, 2, 398, 256 * 256 * (3 * 398 + 1))]
    assert 0 < seen[0] < 60


def _labelled(spark):
    """Made-up texts: label 1 has an insult of an invented language, or repeats signs."""
    rng = np.random.default_rng(8)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = list(rng.choice(plain, 60))
        bad = i % 4 == 0
        if bad:
            words[10:10] = ["Zorgblat!", "zorgblat", "vilefrump"]
        rows.append((i, " ".join(words) if i % 3 else " ".join(w + "&&&" for w in words), int(bad), int(i % 3 > 0)))
    odd = [(1000, None, 0, 1), (1001, "", 0, 1), (None, "x", 0, 1), (1002, "clean " * 50_000, None, None)]
    return spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxic int, quality int").repartition(3).cache()


def _accuracy(scored, truth: str, threshold: float = 0.3) -> float:
    rows = scored.filter(f"{truth} is not null and doc_id is not null and doc_id < 1000").select("score", truth).collect()
    return sum((r[0] >= threshold) == r[1] for r in rows) / len(rows)


def test_toxicity_on_held_out_rows(spark):
    rows = _labelled(spark)
    model = toxicity.train_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rows, model)
    held_out = scored.join(rows.select("doc_id", "toxic"), "doc_id").filter(fold(4) == 2)
    assert _accuracy(held_out, "toxic") > 0.95 and scored.count() == rows.count()
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.drop_toxic(rows, model).columns == rows.columns
    assert toxicity.drop_toxic(rows, model).count() == scored.filter("score < 0.3").count()


def test_passages_are_the_maximal_segments():
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    found = model.passages(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert [(a, n, round(s, 6)) for a, n, s in found] == [(0, 1, 4), (2, 1, 3), (4, 7, 7)]
    assert model.passages(np.array([-1.0])) == []


def _best_segments(scores: np.ndarray, start: int = 0) -> list[tuple[int, int]]:
    """The best segment, then the same to its left and to its right."""
    best = max(((scores[i:j].sum(), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, i, j = best
    return [*_best_segments(scores[:i], start), (start + i, j - i), *_best_segments(scores[j:], start + j)]


def test_passages_equal_a_search_of_all_segments():
    model, rng = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0)), np.random.default_rng(3)
    for size in (0, 1, 2, 5, 20, 40, 60) * 6:
        scores = rng.normal(-0.2, 1, size)
        assert [p[:2] for p in model.passages(scores)] == _best_segments(scores)


def test_passages_of_a_long_text_take_linear_time():
    # Each passage starts lower than all before it, so a search of every earlier passage would take hours.
    scores = np.tile([1.0, -2.0], 400_000)
    start = time.monotonic()
    assert len(toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0)).passages(scores)) == 400_000
    assert time.monotonic() - start < 30


def test_toxicity_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(none.select("doc_id", "text"), none.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(none, model).count() == 0 == toxicity.drop_toxic(none, model).count()


def test_quality_on_held_out_rows(spark):
    rows = _labelled(spark)
    sample = labelled_sample(rows.select("doc_id", "text"), rows.select("doc_id", "quality"), "quality", fold(5) != 0, 400)
    assert sample.count() <= 400
    scored = quality.score_quality(rows, quality.fit_quality(sample))
    held_out = scored.join(rows.select("doc_id", "quality"), "doc_id").filter(fold(5) == 0)
    assert _accuracy(held_out, "quality") > 0.95 and scored.count() == rows.count()


def test_classifiers_without_labels(spark):
    rows = _labelled(spark).select("doc_id", "text")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(rows, toxicity.train_toxicity(rows, labels)).count() == rows.count()
    model = quality.fit_quality(labelled_sample(rows, labels, "quality", fold(5) != 0, 10))
    assert quality.score_quality(rows, model).filter("score between 0 and 1").count() == rows.count()
