"""Line rules, toxic spans, quality scores and language-model scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitelens.llm import chain, line_rules, ppm, quality_pu, queries, toxic_spans

ODD = [None, "", " ", "\n\n", "a", "é" * 5000, "word " * 3000, "x\x00y", "Zeile eins.\nZeile eins.\n"]
EXTRA = "doc_id long, text string, score double, v string"  # columns that clash with those of results


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, x, 0.5, "v") for i, x in enumerate(ODD)] + [(None, "a", None, None), (1, "", None, None)]
    return spark.createDataFrame(rows, EXTRA)


def test_chain_agrees_with_all_paths():
    model = chain.Chain(np.zeros(1), np.array([[0.3, -0.5], [-0.2, 0.9]]))
    scores = [0.4, -1.2, 2.0, 0.1]
    paths = {}
    for n in range(16):
        path = tuple(n >> i & 1 for i in range(4))
        total = sum(s for s, y in zip(scores, path) if y) + sum(model.links[a, b] for a, b in zip(path, path[1:]))
        paths[path] = total
    weight = sum(map(math.exp, paths.values()))
    want = [sum(math.exp(v) for p, v in paths.items() if p[i]) / weight for i in range(4)]
    assert model.marginals(scores) == pytest.approx(want)
    assert tuple(model.best_path(scores)) == max(paths, key=paths.get)
    assert model.marginals([]) == model.best_path([]) == []


@pytest.mark.parametrize("text", ["a b c a b c a", "x x x x", "a b", "", "a b c d e f a b c q a b c"])
def test_repeated_words_by_brute_force(text):
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    assert line_rules.repeated_words(words) == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_line_rules_on_odd_rows(spark, odd):
    model = line_rules.train(pd.DataFrame({"text": [], "label": []}))
    rows = odd.select("text", line_rules.score_lines(F.col("text"), model).alias("v")).select("text", "v.*").collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert r["n_words"] == len(line_rules.WORD.findall(r["text"] or ""))
        assert r["base_failed"] and not r["kept"]
    assert {r["n_dup_lines"] for r in rows if r["text"] and r["text"].startswith("Zeile")} == {1}


def test_labelled_documents_held_out(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = pd.read_parquet(f"{root}/labels.parquet")
    rules = queries.document_quality_rules(spark, root).toPandas().merge(labels, on="doc_id")
    long = rules[~rules["base_failed"]]
    assert (long["kept"] == (long["quality"] == 1)).mean() > 0.97
    toxic = queries.document_toxicity(spark, root).toPandas().merge(labels, on="doc_id")
    toxic = toxic[toxic["held_out"]]
    assert (toxic["predicted"] == toxic["toxic"]).mean() > 0.95
    good = queries.document_quality(spark, root).toPandas().merge(labels, on="doc_id")
    good = good[good["held_out"]]
    assert (good["predicted"] == good["quality"]).mean() > 0.85


def test_toxic_spans_by_stem(spark, odd):
    # made-up words: the toxic documents share the beginning "grolz" with different endings
    clean = [f"the {a} river and the {b} hill was here and left calm" for a in "abcdefghij" for b in "klmn"]
    bad = [f"the {a} grolz{b} was here and left" for a in ("old", "new", "red", "big") for b in ("ak", "em", "ir", "ok")]
    tagger = toxic_spans.train(pd.DataFrame({"text": clean + bad, "label": [0] * len(clean) + [1] * len(bad)}))
    score, _, spans = tagger.judge("Then a GROLZut came by")
    assert score > 0.5 > tagger.judge("Then a river came by")[0]
    assert spans == [(7, 14)]
    found = odd.select(toxic_spans.score_toxicity(F.col("text"), tagger).alias("v")).select("v.*").collect()
    assert len(found) == len(ODD) + 2 and all(0 <= r["score"] < 0.5 for r in found)


def test_words_scored_together_are_scored_as_each_alone(monkeypatch):
    rng = np.random.default_rng(1)
    weights = rng.normal(size=1 << toxic_spans.BITS).astype(np.float32)
    tagger = toxic_spans.Tagger(chain.Chain(weights, np.array([[0.3, -0.5], [-0.2, 0.9]])), np.ones(3))

    def plain(word):
        total = sum(weights[zlib.crc32(x.encode()) % ((1 << toxic_spans.BITS) - 1) + 1] for x in toxic_spans.forms(word))
        return float(weights[0] + total)

    text = "Élan a ab abc abcd abcde abcdef abcdefgh ab ça_1 日本語 a"
    want = tagger.chain.marginals([plain(w) for w in toxic_spans.WORD.findall(text.lower())])
    monkeypatch.setattr(toxic_spans, "KNOWN_WORDS", 5)  # the memory starts anew between these texts
    assert tagger.marginals(text) == tagger.marginals(text) == want
    assert len(tagger.marginals("new words")) == 2 and len(tagger.known) == 2
    assert tagger.marginals(text) == want and tagger.marginals("") == []


def test_no_labels_give_a_constant_score():
    tagger = toxic_spans.train(pd.DataFrame({"text": [], "label": []}))
    assert tagger.judge(None)[0] == pytest.approx(0.05)
    width = len(quality_pu.features(""))
    net = quality_pu.train(np.zeros((0, width)), np.zeros((0, width)), 0.8)
    assert net.score(quality_pu.features("any text")[None]) == pytest.approx([0.8])


def test_trie_probabilities_sum_to_one():
    words = [b"abra", b"abba", b"cab", b"a"]
    parts = []
    data, places, back = ppm.byte_places(words)
    for k in range(4):
        gram, n = np.unique(ppm.grams(data, places[back >= k], k), return_counts=True)
        parts.append(pd.DataFrame({"k": k, "gram": gram, "n": n}))
    trie = ppm.Trie(pd.concat(parts), 3)
    for before in (b" ", b" ab", b" zz", b" cab"):
        total = 0.0
        for byte in range(256):
            text = np.frombuffer(before + bytes([byte]), np.uint8)
            total += 10 ** trie.log10(text, np.array([len(before)]), np.array([len(before)]))[0]
        assert total == pytest.approx(1, abs=0.01)  # one symbol is left for what no byte stands for


def test_price_table_finds_every_sequence():
    rng = np.random.default_rng(5)
    gram = np.unique(rng.integers(0, 1 << 56, 50_000))
    bits = -rng.random(len(gram))
    table = ppm.PriceTable(gram[::2], bits[::2])
    assert len(table.tables) > 1  # some sequences met in one slot
    found = table.bits(gram)
    assert (found[::2] == bits[::2]).all() and np.isnan(found[1::2]).all()
    assert np.isnan(ppm.PriceTable(gram[:0], bits[:0]).bits(gram[:3])).all()


def test_grams_are_the_bytes_up_to_each_place():
    texts = [ppm.words_of(x) for x in ("Ab c", None, "é")]
    codes, sizes = ppm.text_grams(texts, 6)
    whole = [bytes([ppm.END]) * 5 + b" " + x + bytes([ppm.END]) for x in (b"ab c ", b"", "é ".encode())]
    assert sizes.tolist() == [len(x) - 6 for x in whole]
    assert codes.tolist() == [int.from_bytes(x[i - 6 : i + 1]) for x in whole for i in range(6, len(x))]


def test_words_of_columns_are_those_of_texts():
    texts = [*ODD, " Ab\tC\x0b", "a\x1cb\x85c\xa0d", "É a A", None]
    batch = pa.record_batch({"text": pa.array(texts, pa.string()), "row": range(len(texts))})
    parts = list(ppm.pieces(batch, 1000))
    assert len(parts) > 2 and pa.Table.from_batches(parts).column("row").to_pylist() == list(range(len(texts)))
    assert [w or [] for part in parts for w in ppm.word_column(part["text"]).to_pylist()] == [ppm.words_of(x) for x in texts]
    assert list(ppm.pieces(batch.slice(0, 0), 1000)) == []


def test_counts_of_a_task_are_added_up():
    parts = [(np.array([1, 5, 9]), np.array([2, 0, 1])), (np.array([5, 9, 1 << 50]), np.array([4, 0, 3])), (np.array([0]), np.array([7]))]
    found = ppm.added_up(parts)
    assert list(zip(found["gram"], found["n"])) == [(0, 7), (1, 2), (5, 4), (9, 1), (1 << 50, 3)]


def test_language_model_learns_the_order_of_words(spark):
    # made-up texts: the held-out ones have the same words, in the learned order and shuffled
    line = "the old river runs down to the sea and the ships sail out"
    shuffled = " ".join(sorted(line.split()))
    rows = [(i, line) for i in range(30)] + [(100, line), (101, shuffled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in ppm.score(docs, F.col("doc_id") < 100).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 3
    assert found[100]["score"] == pytest.approx(found[0]["score"])


def test_language_model_base_scores(spark, odd):
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    got = ppm.score(odd, ~held_out).toPandas()
    counts: Counter[bytes] = Counter()
    rows = [(i, x) for i, x in enumerate(ODD)] + [("", "a"), (1, "")]
    for i, x in rows:
        if zlib.crc32(str(i).encode()) % 10:
            counts.update([*ppm.words_of(x), b" end"])
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for _, x in rows:
        tokens = [*ppm.words_of(x), b" end"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        want.append((len(tokens), sum(counts[t] > 0 for t in tokens), base))
    assert np.allclose(sorted(map(tuple, got[["n_tokens", "n_known", "base_score"]].to_numpy())), sorted(want))
    assert (got["train_tokens"] == total).all() and (got["score"] < 0).all()
    assert ppm.score(odd.limit(0), F.lit(True)).count() == 0
