"""Operators on single texts, conversations, pages and URLs, on rows made up here."""

import base64
import os
import random
import re
import sys
import time

import numpy as np
import pytest
import tiktoken

from kilim.llm import byte_bpe, conversations, decontaminate, html_text, importance, next_rows, piecewise_hash, url_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_equal_brute_force(spark, block_bytes):
    rng = random.Random(1)
    words = ["the", "of", "é1", "Zu", "漢", "a"]
    some = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([15, 20, 30, 13, 12, 3])] + [(6, None), (7, " !"), (None, some(14)), (0, some(16))]
    docs = [some(rng.randint(0, 40)) + " " + rng.choice(items)[1].__str__()[: rng.randint(0, 200)] + "-" + some(5) for _ in range(150)] + [None, "", items[0][1]]
    found = decontaminate.find_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes
    )
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for i, text in enumerate(docs):
        own, hit, met = plain_words(text), set(), set()
        for item, passage in items:
            w = plain_words(passage)
            for j in range(max(1, len(w) - 12) if w else 0):
                window = w[j : j + 13]
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        met |= {str(item)} if item is not None else set()
        assert got[i] == (len(own), len(hit), sorted(met))


def test_only_conversations_that_none_continues_are_rendered(spark):
    """Made-up chats: 2 continues 1, 4 equals 2, 3 differs in its second turn, 5 spans two stretches."""
    talk = ["hi", "hello", "bye", "see you"]
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, n in ((1, 2), (2, 4), (4, 4)) for i, t in enumerate(talk[:n])]
    rows += [(3, 0, "user", "hi"), (3, 1, "assistant", "<|im_end|>no"), (3, 1, "assistant", "<|im_end|>no"), (6, None, None, None)]
    rows += [(5, i, "user", f"n{i}") for i in range(70)] + [(7, i, "user", f"n{i}") for i in range(64)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in conversations.render_chats(turns).collect()}
    assert out.keys() == {2, 3, 5, 6}
    assert out[2].n_copies == 2 and out[2].n_turns == 4
    assert out[3].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert out[5].n_turns == 70 and re.findall(r"n(\d+)<", out[5].text) == [str(i) for i in range(70)]
    assert conversations.render_chats(turns.limit(0)).count() == 0
    parts = {(r.conv_id, r.part): r.text for r in conversations.render_chats(turns, turns_per_part=30).collect()}
    assert parts.keys() == {(2, 0), (3, 0), (5, 0), (5, 1), (5, 2), (6, 2**62 // 30)}
    assert parts[5, 0] + parts[5, 1] + parts[5, 2] == out[5].text


def test_kept_conversations_equal_brute_force(spark):
    """Made-up chats of few different turns, so that many continue others, some over 64 turns long."""
    rng = random.Random(5)
    long = [("user", rng.choice("ab")) for _ in range(150)]
    chats = {c: [(rng.choice(["user", None]), rng.choice(["a", "", None])) for _ in range(rng.randint(1, 5))] for c in range(150)}
    chats |= {200 + i: long[:n] for i, n in enumerate([1, 63, 64, 65, 128, 129, 150, 150])}
    rows = [(c, i, *turn) for c, chat in chats.items() for i, turn in enumerate(chat)]
    rows += rng.sample(rows, 50)  # logged twice
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    want = {}
    for c, chat in chats.items():
        if not any(len(o) > len(chat) and o[: len(chat)] == chat for o in chats.values()):
            same = [o for o in chats if chats[o] == chat]
            text = "".join(f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in chat)
            want[min(same)] = (len(chat), len(same), text)
    got = conversations.render_chats(turns).collect()
    assert len(got) == len(want) and {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in got} == want


def test_token_ids_equal_the_public_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(1)
    bits = ["a", "th", "the ", "  ", "\n", "é", "漢", "1", "'s", "!!", "<|endoftext|>", "\u0085", "\U0001f600"]
    texts = [None, "", "thingedea" * 500] + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    out = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), path)
    for r in out.collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id] or "") and bytes(r.content).decode() == (texts[r.doc_id] or "")


def test_pages_are_laid_out_as_text(spark):
    cases = {
        "x<ul><li>a<li>b<ol><li>c<li>d</ol></ul>": "x\n\n- a\n- b\n  1. c\n  2. d",
        "<table><tr><td>xx<td>y<tr><td>1<td>22</table>t<p>q<p hidden>no": "xx  y\n1   22\n\nt\n\nq",
        "<head><title>no</title></head><script>if (a</p>b)</script>A &amp; b<br>c<!-- no -->": "A & b\nc",
        "<div style='display: none'>no<div>no</div></div><pre> a\n  b</pre>z": " a\n  b\n\nz",
        "a < b </nothing> c": "a < b c",
        "<li>a</td></table></ul><td>b": "- a\n  b",
        "": "",
        "<div>" * 5000 + "deep": "deep",
    }
    for html, text in cases.items():
        assert html_text.render(html_text.parse(html)) == text
    pages = spark.createDataFrame([(1, "<b>x"), (2, None)], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.with_visible_text(pages).collect()} == {1: "x", 2: None}


def test_fingerprints_stay_alike_after_an_edit():
    rng = random.Random(4)
    alike, apart = [], []
    for _ in range(60):
        a, b = (np.array([rng.randrange(97, 123) for _ in range(rng.randint(300, 5000))], np.uint8) for _ in range(2))
        edited = np.concatenate([a[: len(a) * 3 // 4], b[: len(a) // 4]])
        alike.append(piecewise_hash.likeness(piecewise_hash.fingerprint(a), piecewise_hash.fingerprint(edited)))
        apart.append(piecewise_hash.likeness(piecewise_hash.fingerprint(a), piecewise_hash.fingerprint(b)))
    assert min(alike) > 0.4 and max(apart) < 0.2
    assert piecewise_hash.fingerprint(np.empty(0, np.uint8)) == "0::" and piecewise_hash.common("kitten", "sitting") == 4


def test_every_row_meets_the_next(spark):
    ids = random.Random(5).sample(range(10_000), 500)
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string").repartition(5)
    got = {r.id: r.next_text for r in next_rows.with_next(df, "id", ["text"], next_rows.cut_points(df, "id")).collect()}
    ids.sort()
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert next_rows.with_next(df.limit(0), "id", ["text"], next_rows.cut_points(df.limit(0), "id")).count() == 0


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(6)
    hosts = ["net", "example.net", "a.example.net", "xexample.net", "b.a.example.net", "org", "", "example.net."]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/en', '/en/x', '/EN/'])}{rng.choice(['', '?q://z', '#f'])}" for _ in range(300)]
    urls += [None, "", "no-scheme.net/en/", "://net/en/"]
    rules = [("net", None, "block"), ("example.net", "/en", "allow"), ("a.Example.net", "/en/", "block"), ("example.net", "/", "block"), ("org", "", "block"), (None, "/", "block")]
    out = url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")
    )
    rows = {r.page_id: r for r in out.collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        whole = re.split(r"[?#]", rest)[0]
        host, slash, path = whole.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h), len(p or ""), v) for h, p, v in rules if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
        assert (rows[i].host, rows[i].path, rows[i].verdict) == (host, path, max(fits)[2] if fits else "allow"), url


def test_clean_texts_are_selected_and_poor_ones_are_not(spark):
    """Held-out accuracy on texts made of two vocabularies and shouting."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    def text(kind):
        own = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        if kind:
            own[5:5] = rng.choices(["ugh", "bah", "pfui"], k=4) if kind == 1 else ["same"] * 40
        return " ".join(own)
    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(1600)]
    docs = spark.createDataFrame([(i, text(k), k) for i, k in enumerate(kinds)], "doc_id long, text string, class long")
    labelled = docs.where("doc_id % 2 = 0").withColumnRenamed("doc_id", "id")
    chosen = {r.doc_id for r in importance.select_documents(docs.where("doc_id % 2 = 1"), labelled).collect()}
    clean = {i for i, k in enumerate(kinds) if i % 2 and not k}
    assert len(clean - chosen) <= 0.02 * len(clean) and len(chosen - clean) <= 0.02 * len(clean)
    drawn = importance.select_documents(docs, labelled, k=100, temperature=1.0)
    assert drawn.count() == 100 and importance.select_documents(docs.limit(0), labelled).count() == 0


def test_text_of_a_kind_without_labels_is_not_taken_for_the_target(spark):
    """Made-up texts: another language and encoded data that no labelled document has."""
    rng = random.Random(9)
    words, foreign = [f"w{i}" for i in range(400)], [f"ż{i}" for i in range(400)]
    def text(i):
        if i % 10 == 8:
            return " ".join(rng.choices(foreign, k=100))
        if i % 10 == 9:
            return base64.b64encode(rng.randbytes(3000)).decode()
        return " ".join(rng.choices(words, k=100) + ["ugh", "bah"] * 2 * (i % 10 == 7))
    docs = spark.createDataFrame([(i, text(i)) for i in range(4000)], "doc_id long, text string")
    labelled = docs.where("doc_id % 10 < 8 and doc_id % 3 = 0").selectExpr("doc_id id", "text", "int(doc_id % 10 = 7) class")
    chosen = {r.doc_id % 10 for r in importance.select_documents(docs, labelled).collect()}
    assert chosen == set(range(7))


@pytest.mark.parametrize("part", ["<a ", "<a", "<!", "</b>", '<a ">"', "<a '\"", "<p><button><div>", "<script></script ", "<!--", "<td>"])
def test_broken_pages_take_linear_time(part):
    page = "<div>" * 50_000 + part * (500_000 // len(part)) + "end"
    begin = time.process_time()
    html_text.parse(page)
    assert time.process_time() - begin < 10


def test_markup_without_an_end_and_wide_cells():
    cases = {
        'x <a title="1>y <b>z</b>': "x y z",
        "x <b>y</b> <a z": "x y <a z",
        "<script>a</script b>c</script d": "c</script d",
        "<p>a</section></article>b</p>c": "ab\n\nc",
        "<table><tr><td>" + "w" * 50 + "<td>x<tr><td>y<td>z</table>": "w" * 50 + "  x\ny  z",
    }
    for html, text in cases.items():
        assert html_text.render(html_text.parse(html)) == text
    assert html_text.render(html_text.parse(html), widest=60) == "w" * 50 + "  x\ny" + " " * 51 + "z"


def test_a_column_named_like_the_result_is_replaced(spark):
    pages = spark.createDataFrame([(1, "old", "<b>x")], "page_id long, text string, html string")
    assert html_text.with_visible_text(pages).columns == ["page_id", "text"] and html_text.with_visible_text(pages).first().text == "x"


def test_remembered_token_ids_take_little_memory():
    """A worker remembers hundreds of thousands of words."""
    ranks = {bytes([i]): i for i in range(256)} | {b"th": 256, b"the": 257}
    ids = byte_bpe.part_encoder("made up for this test", ranks)("then a")
    assert np.frombuffer(ids, np.int32).tolist() == [257, 110, 32, 97]
    assert sys.getsizeof(ids) < 64
