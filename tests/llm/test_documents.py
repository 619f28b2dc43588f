"""Near-duplicates, contamination, token ids, archives and pages, each against a plain version."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sitelens.llm import byte_bpe, contamination, html_text, simhash, token_files, warc
from sitelens.llm.components import components

ODD = [None, "", " ", "\n \n  x", "a" * 3000, "I'll don't  stop\t\n now 123 ¿qué? 日本語", "<|endoftext|>", "\x1c á  b"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_edges_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long").mapInPandas(counted, "a long, b long")
    assert components(edges).count() == 5
    assert seen.value == 3


def test_a_fingerprint_has_one_leaf_per_tree_shared_with_equal_blocks():
    prints = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    trees = simhash.Trees(prints, 4, 6)
    leaves = trees.leaves(prints)
    assert leaves.shape == (5, 5000)
    for k, mask in enumerate(trees.masks):
        assert (trees.leaves(prints ^ ~mask)[k] == leaves[k]).all()
    assert max(np.bincount(leaves[0])) < 1000


def test_close_fingerprints_are_linked(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(1500)]
    for base in prints[:300]:  # made-up neighbours at one to six bits
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            base ^= 1 << bit
        prints.append(base)
    values = np.unique(np.array(prints, np.uint64))
    frame = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fp long")
    edges = simhash.links(frame, 4, leaf_size=16, largest=40).toPandas()
    label = {int(x): int(x) for x in values.view(np.int64)}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in zip(edges["a"], edges["b"]):
        assert (int(a) ^ int(b)).bit_count() <= 64 and root(int(a)) is not None
        label[root(int(a))] = root(int(b))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    signed = values.view(np.int64).tolist()
    assert all(root(signed[a]) == root(signed[b]) for a, b in near)
    far = {root(x) for x in signed}
    plain = list(range(len(values)))
    for a, b in near:
        low, high = sorted((plain[a], plain[b]))
        if low != high:
            plain = [low if p == high else p for p in plain]
    assert len(far) == len(set(plain))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text, "x"), (1, text, "y"), (1, text, "y"), (2, None, "z"), (5, "", None), (6, text.upper(), "u"),
            (None, "other words stand here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["fp"] or "") for r in kept.collect()) == [(0, ""), (1, "y"), (2, "z")]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_unrelated_texts_stay_under_null_and_repeated_ids(spark):
    texts = [" ".join(f"{a}{i}" for i in range(100)) for a in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]),
            (None, texts[5]), (8, texts[5])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == list(zip(texts, [None, None, None, 7, 7, 8]))


def test_contamination_by_brute_force(spark):
    rng = random.Random(2)
    words = [rng.choice("abcde") for _ in range(400)]
    items = [("i1", " ".join(words[5:12])), ("i2", "A, b-C"), ("i3", " ".join(words[90:96])), ("i3", None), (None, "zz")]
    texts = [" ".join(words), None, "", "b c", "x a b c y a B c", "zz", ". ".join(words[:50])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    phrases = {}
    for name, t in items:
        w = (t or "").lower().replace(",", "").replace("-", " ").split()
        for i in range(max(1, len(w) - 4) if w else 0):
            phrases.setdefault(tuple(w[i : i + 5]), set()).add(name or "")
    for block in (10**9, 15):  # in one pass and in several
        got = contamination.mark_contamination(docs, benchmark, "found", width=5, block_chars=block)
        for r in got.collect():
            w = (r["text"] or "").lower().replace(".", "").split()
            hits = [(i, p) for p in phrases for i in range(len(w)) if tuple(w[i : i + len(p)]) == p]
            assert r["found"]["n_hit"] == len({i + k for i, p in hits for k in range(len(p))})
            assert r["found"]["items"] == sorted(set().union(*(phrases[p] for _, p in hits)))
    assert contamination.mark_contamination(docs, benchmark.limit(0), "found").where("found.n_hit > 0").count() == 0


def test_bpe_matches_the_tokenizer_library(spark, monkeypatch):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.load_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "TEXTS_AT_ONCE", 3)
    docs = spark.createDataFrame([*enumerate(ODD), (None, "x")], "doc_id long, text string")
    found = byte_bpe.encode_documents(docs, path).collect()
    assert len(found) == len(ODD) + 1
    for r in found:
        text = "x" if r["doc_id"] is None else ODD[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text


@pytest.mark.parametrize("width", [1, 7, 16, 17])
def test_packing_round_trip(width):
    ids = np.random.default_rng(0).integers(0, 1 << width, 1000)
    packed = token_files.pack(ids, width)
    assert (token_files.unpack(packed, width, 0, 1000) == ids).all()
    assert (token_files.unpack(packed, width, 333, 701) == ids[333:701]).all()


def test_words_are_encoded_together_as_each_alone():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    known = token_files.Words(content)
    texts = ["", " \n", "a\x1cb c\x1f", "Die <|endoftext|> it's\x85x\u3000y", "e\u0301 \u0301a \u200b \ufffd \x00 x", "it's 12 a,b"]
    want = [np.array(library.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    assert known.encode(texts) == known.encode(texts) == want
    words = [w for x in texts for w in token_files.WORD.findall(x)]
    assert [w for x in texts for w in token_files.words_of(x)] == words
    assert known.encode_lines(words) == [known.known[w] for w in words]
    assert all(token_files.words_of(f"a{chr(c)}b") == token_files.WORD.findall(f"a{chr(c)}b") for c in range(0x3100))


def test_token_files_round_trip(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(len(ODD) - i, x) for i, x in enumerate(ODD)] + [(None, "x")], "doc_id long, text string")
    got = token_files.read_documents(token_files.write_tokens(docs, path, end_id=2)).orderBy("start").collect()
    start = 0
    for r, text in zip(got, ["x", *reversed(ODD)]):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want)
        start += len(want)
    assert len(got) == len(ODD) + 1


def test_last_stage_returns_the_tokenized_corpus(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    ranks = byte_bpe.load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == plain.encode_ordinary(ODD[r["doc_id"]] or "") and len(ids) == r["n_tokens"]
        assert hashlib.sha256(r["ids"]).hexdigest() == r["ids_sha256"]


def test_archives_with_records_inside_payloads(spark, tmp_path):
    magic = warc.MAGIC
    pages = [(1, "u", "a"), (2, "u\r\n", "a"), (3, "ü", f"x {magic}Content-Length: 5\r\n\r\nabc{magic * 3}"), (4, None, None),
             (5, "u", ""), (6, "u", magic), (7, "u", "é\r\n\r\n"), (None, "u", "z"),
             (8, "u", f"{magic}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{magic}")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(2), f"{tmp_path}/archives")
    found = {r["page_id"]: r for r in warc.read_records(spark, f"{tmp_path}/archives").collect()}
    assert len(found) == len(pages) and all(r["verified"] for r in found.values())
    for page, _, html in pages:
        assert found[page]["payload_bytes"] == len((html or "").encode())
    assert {p: r["refers_to"] for p, r in found.items() if r["type"] == "revisit"} == {2: 1, 5: 4}


def test_pointer_jumping_keeps_the_chain():
    offsets = np.array([0, 5, 9, 20, 31])
    assert warc.reached(offsets, np.array([9, 20, 31, 31, 40])).tolist() == [True, False, True, False, True]
    assert warc.reached(offsets[:0], offsets[:0]).tolist() == []


def test_main_text(spark):
    # a made-up page
    page = """<html><head><title>No</title><script>"</p>"</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <article><h1>A &amp; B</h1><p>One <b>bold</b><br>line.<p>Two.<div class="comments"><p>First!</p></div></article>
    <aside>Else</aside><form>Name</form><footer>&copy; us</footer></body>"""
    frame = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("<!-- open",)], "html string")
    got = [r["text"] for r in frame.select(html_text.extract(F.col("html")).alias("text")).collect()]
    assert got == ["A & B\nOne bold line.\nTwo.", "", "", "", ""]


def test_words_and_links_decide_on_main_text():
    # made-up pages
    tree = html_text.Tree(*html_text.examples())

    def text(n):
        return " ".join(["word"] * n)

    links = "".join(f"<li><a href=x>Link {i}</a></li>" for i in range(6))
    for n in (15, 22, 23, 29, 60, 200):  # no article; long paragraphs before a heading and at the end
        page = f"<ul>{links}</ul><h2>Title</h2><p>{text(n)}</p><h2>Next</h2><p>{text(n)}</p>"
        assert html_text.main_text(page, tree) == f"Title\n{text(n)}\nNext\n{text(n)}"
        page = f"<article><h1>A</h1><p>{text(40)}</p><ul>{links}</ul></article><div class=ad>{text(n)}</div><p>Bye</p>"
        assert html_text.main_text(page, tree) == f"A\n{text(40)}"


@pytest.mark.parametrize("page", [  # made-up pages
    "<body class='has-sidebar no-comments'><article>{}</article></body>",
    "<article class='post no-comments sidebar'>{}</article>",
    "<div class='layout with-sidebar'><article id=content-widget>{}</article></div>",
    "<div class='sidebar-left'><main>{}</main></div>",
    "<html><head><meta charset=utf-8><title>T</title><body><article>{}</article></body>",
    "<html><head><title>T</title><script>'<p>'</script><article>{}</article>",
    "<article><svg/><svg class='a' />{}<iframe src='x'/></article>",
    "<div class='ad'/><a name='top'/><article>{}</article>",
    "<body class='single-post'><ul><li><a href=/x/>Home</a></ul><article>{}</article></body>",
])
def test_markup_hides_no_article(page):
    tree = html_text.Tree(*html_text.examples())
    text = "Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> stands in a formula."
    assert html_text.main_text(page.format(f"<p>{text}</p>"), tree) == "Here x=2 stands in a formula."


def test_fingerprint_counts_bits_of_shingles():
    from xxhash import xxh64_intdigest

    text = "One two\tthree  four five ONE two three four"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint("One two", 4) == xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_digest_of_base32(spark):
    import base64

    digest = hashlib.sha1(b"x").digest()
    row = spark.range(1).select(warc.base32(F.lit(digest.hex())).alias("d")).first()
    assert row["d"] == base64.b32encode(digest).decode()


def test_filtering_stages_keep_clashing_columns(spark, data_dir):
    text = " ".join(f"word{i}" for i in range(80)) + "."
    names = ["_rules", "_toxic", "found", "found_", "text_hash", "_text", "fp", "score", "kept"]
    rows = [(1, text, *names), (1, text, *names), (None, "Other. " + text[::-1], *names), (2, None, *names), (3, "", *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", *names]
    kept = docs.collect()
    assert {r["doc_id"] for r in kept} == {1, None} and all(list(r)[2:] == names for r in kept) and len(kept) == 2
