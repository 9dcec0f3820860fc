"""Token counts, packing, secrets, licences, pages, archives, quality and decontamination.

All texts, pages and credentials are made up for the tests.
"""

import hashlib
import os
import re
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourfold.llm import decontamination, licenses, page_text, quality, secrets, warc
from hourfold.llm.packing import pack
from hourfold.llm.tables import read_table
from hourfold.llm.token_counts import token_counts

ODD = ["", None, " ", "it's we'll 'template'  x\n\n y \x1c\x85z", "a<|endoftext|>b", "中文 ٣ ² 😀 é", "\t\t\r\n", "Größe²x's  ½\xa0\x85\x1c ¿qué?'ll 7é\xad", "word " * 3_000, "word " * 3_000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark, tables_root):
    rows = [(r.doc_id, r.text) for r in read_table(spark, tables_root("odd"), "documents").select("doc_id", "text").distinct().limit(300).collect()]
    rows = [(i, text) for i, (_, text) in enumerate(rows)] + [(1_000 + i, text) for i, text in enumerate(ODD)]
    return dict(rows), spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_tokens int")


def library_ids(tokenizer, texts):
    encode = Tokenizer.from_file(tokenizer).encode
    return {i: encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_token_counts_equal_the_library(texts, tokenizer):
    rows, frame = texts
    expected = {(i, len((rows[i] or "").encode()), len(ids), len(ids) > 1_024) for i, ids in library_ids(tokenizer, rows).items()}
    assert {tuple(r) for r in token_counts(frame, tokenizer).collect()} == expected
    assert token_counts(frame.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("window", [1_024, 50])
def test_packing_loses_no_id_and_leaves_few_gaps(texts, tokenizer, window):
    rows, frame = texts
    found = pack(frame.coalesce(2), tokenizer, window).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in library_ids(tokenizer, rows).items():
        ids, at = np.array([*ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    fills = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) <= window and sum(fill < window for fill in fills) <= 2


def test_secret_patterns_and_inferred_formats(spark):
    rng = np.random.default_rng(2)
    key = lambda size: "".join(rng.choice(list("0123456789abcdef"), size))
    rows = [(i, f'é password = "{key(18)}" end') for i in range(60)]
    rows += [(100, f"plain {key(17)}9 here"), (101, None), (102, ""), (103, "token=short secret: " + "A1" * 5), (104, "AKIAABCD"),
             (105, f"AKIA{'Q7' * 8} {'ab' * 16} Token='{'0f' * 20}'"), (106, "toKen=abcdefgh"), (107, "an ordinary-looking-compound-word 2024-01-01")]
    found = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert found[0].spans == "assign:2:32" and found[0].base_sha256 == hashlib.sha256(b"assign:2:32").hexdigest()
    assert found[100].spans == "format:6:24" and found[100].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [found[i].spans for i in (101, 102, 104, 106, 107)] == ["", "", "", "assign:0:14", ""]
    assert found[103].spans == "assign:12:30"
    assert (found[105].n_assign, found[105].n_access, found[105].n_hex) == (1, 1, 2)
    clean = {r.doc_id: r.text for r in secrets.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == 'é password = "[secret]" end' and clean[101] is None and clean[107] == rows[-1][1]


def test_masking_without_a_doc_id(spark):
    """The credentials are made up for the test."""
    rows = [(None, "password=abcd1234", 1.5), (None, None, None), (7, "token: abcd1234 abcd1234", 2.5), (7, "plain", 3.5)]
    masked = secrets.redacted(spark.createDataFrame(rows, "doc_id long, text string, other double")).collect()
    assert {tuple(r) for r in masked} == {(None, "password=[secret]", 1.5), (None, None, None), (7, "token: [secret] [secret]", 2.5), (7, "plain", 3.5)}


@pytest.mark.parametrize("letters, sizes, labelled", [("abcdefghijklmnopqrstuvwxyz", (10, 12), 40), ("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", (8, 11), 40),
                                                      ("abcdefghijklmnopqrstuvwxyz0123456789.", (14, 14), 40), ("abcdefghijklmnopqrstuvwxyz0123456789", (9, 9), 5)])
def test_short_and_plain_credentials_without_their_keyword(spark, letters, sizes, labelled):
    """The passwords are random strings made up for the test."""
    rng = np.random.default_rng(3)
    password = lambda: "x" + "".join(rng.choice(list(letters), rng.integers(sizes[0], sizes[1] + 1) - 2)) + "q"
    prose = "Disgusting backgrounds everywhere. Understand government statistics, quality-controlled: international development version1.2 of 2024-01-01."
    rows = [(i, f"password: {password()} {prose}") for i in range(labelled)]
    alone = {100 + i: password() for i in range(20)}
    rows += [(i, f"{prose} {x}. {prose}") for i, x in alone.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.credential for s in r.found if s.kind == "format"] for r in secrets.secret_spans(frame).collect()}
    assert not any(found[i] for i in range(labelled)) and all(found[i] in ([x], []) for i, x in alone.items())
    assert sum(found[i] == [x] for i, x in alone.items()) >= 10  # few examples tell a format only roughly
    masked = {r.doc_id: r.text for r in secrets.redacted(frame).collect()}
    assert all(masked[i] == f"{prose} {'[secret]' if found[i] else x}. {prose}" for i, x in alone.items())


def test_credentials_longer_than_every_example():
    """The keys are random strings made up for the test."""
    rng = np.random.default_rng(5)
    key = lambda size: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), size))
    formats = secrets.Formats([[key(20) for _ in range(100)]], ["government", "understanding", "international"])
    for size in (20, 21, 30, 64):
        assert sum(formats.parts(key(size)) == [(0, size)] for _ in range(100)) >= 90
    assert not formats.parts("extraordinary-arrangements") and not formats.parts("responsibilities")


def test_licences(spark):
    mit = next(text for name, text in ((r.license_id, r.text) for r in licenses.known_texts(spark).collect()) if name == "MIT" and len(text) > 200)
    wrapped = "Copyright (c) 2024 Someone\n\n" + re.sub("(.{60}) ", r"\1\n", mit.upper()).replace('"', "'")
    rows = [(1, wrapped), (2, "Some text.\nreleased under the MIT licence\nmore"), (3, None), (4, " .. "), (5, mit + " and more"), (5, "x")]
    found = sorted((r.doc_id, r.license_id, tuple(r.notices), r.text_digest is None) for r in licenses.license_scan(
        spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark)).collect())
    assert [f for f in found if f[0] < 5] == [(1, "MIT", (), False), (2, None, ("MIT",), False), (3, None, (), True), (4, None, (), True)]
    assert [f[1] for f in found if f[0] == 5] == [None, None]


def test_full_licence_texts(spark):
    """Copies as they circulate: filled in, without appendix, rewrapped or with other addresses."""
    folder = Path(licenses.__file__).parent / "license_texts"
    text = {f.stem: f.read_text("utf-8") for f in folder.glob("*.txt")}
    named = {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"}
    apache, bsd, gpl = text["Apache-2.0"], text["BSD-3-Clause"], text["GPL-3.0-only"]
    copies = [*text.items(),
              ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2024 Someone")),
              ("Apache-2.0", apache[:apache.index("APPENDIX")].replace("http:", "https:")),
              ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2024, Someone\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
              ("GPL-3.0-only", "\n\n".join(" ".join(x.split()) for x in gpl.split("\n\n"))),
              (None, gpl[:len(gpl) // 2])]
    rows = spark.createDataFrame([(i, copy) for i, (_, copy) in enumerate(copies)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.license_scan(rows, licenses.known_texts(spark)).collect()}
    assert named <= set(text) and [found[i] for i in range(len(copies))] == [name for name, _ in copies]


def test_page_text():
    words = lambda n: " ".join(f"word{i}" for i in range(n))
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies {words(30)}</div><div id=main><article><h1>A &amp; B</h1><p>{words(40)}<p>one<br>two\n  three &copy
      <form>mail <input></form><aside>{words(50)}</aside><ul><li>x<li>y</ul><div class="comments"><p>{words(60)}</p></div></article></div><footer>end</footer>"""
    assert page_text.main_text(page) == "\n\n".join(["A & B", words(40), "one two three ©", "x", "y"])
    plain = f"<div><div class=menu>{words(9)}</div><div><p>{words(50)}</p><p>{words(60)}</p></div><div><a href=a>{words(5)}</a></div></div>"
    assert page_text.main_text(plain) == words(50) + "\n\n" + words(60)
    assert [page_text.main_text(x) for x in (None, "", "<", "<p", "</p></div>", "<nav>a</nav>", "just text")] == ["", "", "<", "", "", "", "just text"]


def test_page_text_inside_wrappers_named_like_furniture():
    words = lambda n: " ".join(f"word{i}" for i in range(n))
    story = f"<p>{words(40)}</p><p>{words(50)}</p>"
    text = words(40) + "\n\n" + words(50)
    around = f"<div class=sidebar><p>{words(30)}</p></div><div class=related><a href=x>{words(300)}</a></div>"
    for wrapper in ('div class="content-sidebar-wrap"', "div class=no-sidebar", "div id=has-nav", "form action=x"):
        end = f"</{wrapper.split()[0]}>"
        for tag in ("article", "main"):
            assert page_text.main_text(f"<body><{wrapper}><{tag}>{story}</{tag}>{around}{end}") == text
            assert page_text.main_text(f"<body>{around}<{wrapper}><{tag}>{story}</{tag}>{end}") == text
        assert page_text.main_text(f"<body><{wrapper}><div>{story}</div><div class=sidebar>{words(30)}</div>{end}<p>end") == text
    teasers = f"<div class=related><article><p>{words(20)}</article></div>"
    comments = f"<div id=comments class=comments-area><article><p>{words(200)}</article><p>{words(300)}</div>"
    assert page_text.main_text(f"<main><article>{story}{teasers}{comments}</article></main>") == text
    assert page_text.main_text(f"<main><article>{story}</article>{teasers}{comments}</main>") == text
    assert page_text.main_text(f"<body><div>{story}</div>{comments}") == text


def test_page_text_after_stray_quotes():
    """Deliberately broken tags: each ends at its >, and quoted values may hold one."""
    texts = [f"paragraph {i} with some words" for i in range(6)]
    for tag in ('<p class="x"">', "<p class='x''>", '<p ">', "<p it's>", '<p title=a"b>', '<p title=?a="b>', '<p title="a > b" class = \'>\'>', '<p title="a">', "<p title= >"):
        assert page_text.main_text("<article>" + "".join(f"{tag}{text}</p>" for text in texts) + "</article>") == "\n\n".join(texts)
    assert page_text.main_text('<article><p>one</p><p class="x>two</p><p>three</p></article>') == "one\n\ntwo\n\nthree"


def test_page_text_ignores_a_slash_that_closes_nothing():
    """Only void and drawing elements end at "/>"; a value without quotes may end in a slash."""
    story = "<p>first part of the story</p><p>second part of the story</p>"
    text = "first part of the story\n\nsecond part of the story"
    for opening, end in (("<nav class=top/>", "</nav>"), ("<nav data-x=/a/>", "</nav>"), ('<div class="related"/>', "</div>"), ("<script src=x />", "</script>"),
                         ("<svg/>", ""), ("<svg><title/><path d=x /></svg>", ""), ("<br/><img src=x/>", "")):
        inside = "menu entry" if end else ""
        assert page_text.main_text(f"<body><article>{opening}{inside}{end}{story}</article>") == text
        assert page_text.main_text(f"<body>{opening}{inside}{end}<article>{story}</article>") == text


def test_deeply_nested_pages_take_time_in_proportion():
    """Deliberately broken markup: thousands of open tags, and closing ones that match none of them."""
    def seconds(depth):
        page = "<b>" * depth + "</i></p><p>text" * depth
        start = time.process_time()
        assert page_text.main_text(page).count("text") == depth
        return time.process_time() - start
    seconds(100)
    assert seconds(16_000) < 12 * seconds(4_000)


def test_pages_table(spark):
    rows = [(1, "u", "<p>é 😀</p>"), (None, None, "<p>a</p>"), (1, "v", None), (2, "w", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_text.extract_text(pages).collect()), key=str) == [(1, "u", "é 😀", 3), (1, "v", "", 0), (2, "w", "", 0), (None, None, "a", 1)]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_by_density_alone():
    """Without article and main elements the densest subtree is the text."""
    words = lambda n: " ".join(f"word{i}" for i in range(n))
    links = "".join(f"<li><a href=x>link {i}</a></li>" for i in range(40))
    story = [words(n) for n in (60, 45, 70, 30)]
    page = f"<body><div><ul>{links}</ul></div><div><div><p>{words(4)}</p></div><div>{''.join(f'<p>{x}</p>' for x in story)}</div></div><div><p>{words(5)}</p></div>"
    assert page_text.main_text(page) == "\n\n".join(story)


def test_archives_round_trip(spark, tmp_path):
    long, short = b"<p>" + b"x" * 1_200, b"<p>short"
    rows = [(1, "http://a/ b", long), (2, None, short), (3, "http://c/\r\nX: y", long), (4, "u", None), (5, "u", short), (6, "u", long), (7, "u", "é\r\n\r\n".encode() * 400)]
    pages = spark.createDataFrame([bytearray(r[2]) and (r[0], r[1], bytearray(r[2])) if r[2] else r for r in rows], "page_id long, url string, payload binary").repartition(3)
    index = warc.write_archives(pages, f"file://{tmp_path}")
    found = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 6), 3: ("revisit", 6), **{i: ("response", None) for i in (2, 4, 5, 6, 7)}}
    for page_id, _, payload in rows:
        payload = payload or b""
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[page_id].payload is None if found[page_id].record_type == "revisit" else bytes(found[page_id].payload) == payload
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7"), f"file://{tmp_path}").collect()] == [7]


def test_archives_of_pages_that_share_an_id(spark, tmp_path):
    a, b = b"a" * 1_500, b"b" * 1_500
    pages = spark.createDataFrame([(1, "u", bytearray(a)), (1, "v", bytearray(b)), (2, "w", bytearray(a)), (None, "x", bytearray(a))], "page_id long, url string, payload binary")
    found = warc.read_records(warc.write_archives(pages, f"file://{tmp_path}"), f"file://{tmp_path}").collect()
    stored = lambda payload: hashlib.sha1(payload).hexdigest()
    assert sorted((r.url, r.page_id, r.refers_to, r.payload_digest) for r in found) == [("u", 1, 2, stored(a)), ("v", 1, None, stored(b)), ("w", 2, None, stored(a))]
    assert warc.read_records(warc.write_archives(pages.limit(0), f"file://{tmp_path}"), f"file://{tmp_path}").count() == 0


def test_quality_on_labels_never_seen(spark, tables_root):
    folder = tables_root("sf0.1")
    labels = read_table(spark, folder, "labels")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    good, bad = ([r for r in rows if r.quality == label] for label in (1, 0))
    assert np.mean([[g.score > b.score for b in bad] for g in good]) > 0.98
    assert np.mean([r.predicted for r in good]) > 0.99 and np.mean([r.predicted for r in bad]) < 0.3
    odd = quality.score_with(spark.createDataFrame([(1, None), (None, ""), (1, "x")], "doc_id long, text string"), labels.limit(0)).collect()
    assert [(r.score, r.predicted) for r in odd] == [(1.0, 1)] * 3


def test_decontamination_against_every_window(spark):
    """Whole, edited and torn passages in longer texts, against a comparison of all windows."""
    rng = np.random.default_rng(4)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 5_000, n)]
    items = {i: words(n) for i, n in enumerate((60, 25, 12, 5, 3))} | {5: [], 6: ["same"] * 12}
    documents = {}
    for i in range(40):
        passage = list(items[i % 5])
        for _ in range(i // 10):
            passage[rng.integers(len(passage))] = "edited"
        documents[i] = words(rng.integers(80)) + passage + words(rng.integers(80))
    documents |= {40: ["same"] * 11, 41: [], 42: items[0][:30], 43: items[0] + items[1] + items[0]}

    def bag(tokens, size):
        found = defaultdict(int)
        for i in range(len(tokens) - size + 1):
            found[tuple(tokens[i:i + size])] += 1
        return found

    expected = {}
    for doc_id, text in documents.items():
        for item_id, item in items.items():
            size = min(5, len(item))
            for start in range(len(text) if item else 0):
                a, b = bag(text[start:start + len(item)], size), bag(item, size)
                both = sum(min(a[x], b[x]) for x in b)
                score = both / max(1, sum(a.values()) + sum(b.values()) - both)
                if score >= 0.8 and score > expected.get((doc_id, item_id), (0, 0))[1]:
                    expected[doc_id, item_id] = (start, score)
    frame = lambda rows, key: spark.createDataFrame([(i, ", ".join(text).upper() or None, 1.0) for i, text in rows.items()], f"{key} long, text string, length double")
    found = decontamination.leaked_passages(frame(documents, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == {k: round(v[1], 6) for k, v in expected.items()}
    assert decontamination.leaked_passages(frame(documents, "doc_id"), frame(items, "item_id").limit(0)).count() == 0


def test_passages_cut_off_by_the_end_of_a_text(spark):
    """Four of an item's five shingles are a similarity of exactly 0.8."""
    items = [(i, " ".join(f"w{i}x{j}" for j in range(9))) for i in range(4_000)]
    texts = [(i, f"{text.rsplit(' ', 1)[0]}") for i, text in items]
    found = decontamination.leaked_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.similarity, 6)) for r in found.collect()} == {(i, i, 0.8) for i, _ in items}
