"""Packing, passage search and the trained models on small built inputs."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagflow.llm.decontamination import decontaminate, find_passages
from tagflow.llm.html_text import BlockLabeller, extract_text, leaf_blocks
from tagflow.llm.packing import PackingPlan, pack_documents
from tagflow.llm.toxicity import drop_toxic, toxicity, train_toxicity


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_sequences(sizes, capacity):
    """Exact bin packing by search, for a handful of pieces."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + sizes[i] <= capacity and bins[k] not in bins[:k]:
                place(i + 1, bins[:k] + [bins[k] + sizes[i]] + bins[k + 1 :])
        place(i + 1, bins + [sizes[i]])

    place(0, [])
    return best


def test_plan_fills_sequences_without_gaps_and_near_the_optimum():
    rng = random.Random(3)
    extra = 0
    for _ in range(150):
        capacity = rng.choice([10, 24, 60])
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        histogram = {s: sizes.count(s) for s in sizes}
        plan = PackingPlan(histogram, capacity)
        filled = defaultdict(list)
        for length, count in histogram.items():
            runs = sorted(r[1:] for r in plan.runs if r[0] == length)
            for (first, sequence, offset), end in zip(runs, [r[0] for r in runs[1:]] + [count]):
                for k in range(end - first):
                    filled[sequence + k].append((offset, length))
        assert sorted(filled) == list(range(plan.sequences))
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        extra += plan.sequences - fewest_sequences(sizes, capacity)
    assert extra <= 3


def test_packed_pieces_rebuild_every_document(spark, tokenizer_file):
    texts = [None, "", "a", "Héllo wörld,  it's 12 o'clock!\n\n end ", "<|endoftext|> inside", "word " * 700, "x y\t" * 333, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id bigint, text string, length int")
    found = pack_documents(docs.repartition(3), tokenizer_file, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, r in enumerate(sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert n == 0 or r.length == 64
            at += r.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]


def test_a_million_blanks_are_packed(spark, tokenizer_file):
    text = "a" + " " * 1_200_000 + "b"
    ids = np.array([*Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids, 0], "<u4")
    found = pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), tokenizer_file).collect()
    assert sum(r.length for r in found) == len(ids)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in found)


def test_passages_are_found_with_edits_and_clean_texts_stay(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passages = [(i, text(25)) for i in range(6)] + [(6, "short"), (7, None), (None, text(25))]
    edited = list(passages[2][1])
    for k in range(10, 100, 15):
        edited[k] = "#q"[k % 2]
    texts = [
        text(300), text(50) + "\n" + passages[0][1].upper() + " " + text(50), passages[1][1].replace(" ", ",\n"), "é" + "".join(edited) + text(9),
        passages[3][1][:70], None, "", "short", text(4000) + passages[4][1] + passages[0][1], passages[5][1] + " end",
    ]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(passages, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(docs, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (8, 4), (8, 0), (9, 5)}
    assert texts[1][found[1, 0].start : found[1, 0].end].lower() == passages[0][1]
    clean = decontaminate(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 4, 5, 6, 7}
    assert find_passages(docs, bench.filter(F.lit(False))).count() == 0
    assert find_passages(docs.filter(F.lit(False)), bench).count() == 0


def least_edits(passage, text):
    """Edits between a passage and the part of a text that fits it best."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_edited_passages_of_every_length_are_found(spark):
    """Passages from eight letters on, with as many edits as allowed or one more, against a search of all places."""
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    passages = {m: letters(m) for m in range(8, 64)}
    texts = []
    for m, passage in passages.items():
        for extra in (0, 1):
            edited = list(passage)
            # Spread evenly, so that as few unchanged stretches as possible are left.
            for k in range(m // 10 + extra):
                at = min((k + 1) * m // (m // 10 + extra + 1), len(edited) - 1)
                edited[at] = rng.choice(["", "1", edited[at] + "2"])
            texts.append(letters(30) + "".join(edited) + letters(30))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(passages.items()), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_passages(docs, bench).collect()}
    every = {(d, m): least_edits(p, t) for d, t in enumerate(texts) for m, p in passages.items() if abs(m - 8 - d // 2) < 3 or m < 14}
    assert {k: e for k, e in found.items() if k in every} == {(d, m): e for (d, m), e in every.items() if e <= m // 10}


def test_clipped_passages_are_found_whatever_text_is_next(spark):
    """The texts before and after hold just the letters that were clipped."""
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("aeioulnrst") for _ in range(n))
    passage = text(100)
    texts = [text(200) + passage[:-4], passage[-4:] + text(200), text(200) + passage[:4], passage[4:] + text(200), passage[3:-3], passage[:-12], passage[-12:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    bench = spark.createDataFrame([(0, passage)], "item_id bigint, text string")
    found = {r.doc_id: (r.edits, r.start, r.end) for r in find_passages(docs, bench).collect()}
    assert found == {0: (4, 200, 296), 3: (4, 0, 96), 4: (6, 0, 94)}
    assert {r.doc_id for r in decontaminate(docs, bench).collect()} == {1, 2, 5, 6}


def test_toxicity_on_unseen_documents(spark):
    """Insults are made up; half of the unseen ones carry endings that training lacks."""
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    insults = ["grobzak", "plimdorf", "wugglesnot"]

    def text(toxic, ending=""):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults) + ending
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(400)]
    unseen = [(1000 + i, text(i % 2, "" if i % 4 == 1 else "ish")) for i in range(100)]
    docs = spark.createDataFrame([*rows, *unseen, (5000, None), (5001, ""), (None, "null id")], "doc_id bigint, text string").withColumn("toxicity", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()}
    assert len(scores) == 503 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == bool(i % 2) for i, _ in unseen)
    assert right >= 95
    assert scores[5000] == scores[5001] < 0.3
    left = drop_toxic(docs, model)
    assert left.columns == docs.columns and left.filter("doc_id < 400").count() in range(315, 326)
    one_class = train_toxicity(docs, labels.filter("toxic = 0"))
    assert docs.select(toxicity(F.col("text"), one_class)).distinct().count() == 1


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><{0}><h1>Title {1}</h1><p>First &amp; <b>bold</b>&nbsp; text,
over lines.<br>Still first.<p>Second paragraph {1}.</p><ul><li>item one<li>item two</ul>
<div class="comments"><p>Nice page</p></div></{2}><aside><p>See also</p></aside><form><p>Mail</p></form><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    pages = [leaf_blocks(PAGE.format("article", i, "article")) for i in range(60)]
    labeller = BlockLabeller(pages)
    rows = [(0, PAGE.format("article", 0, "article")), (1, PAGE.format("main", 1, "main")), (2, PAGE.format("div class='post'", 2, "div")), (3, None), (4, ""), (5, "<p <b> broken")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id bigint, html string").withColumn("text", F.lit(1)), labeller).collect()}
    for i in range(3):
        assert found[i].text == f"Title {i}\nFirst & bold text, over lines. Still first.\nSecond paragraph {i}.\nitem one\nitem two"
        assert found[i].n_chars == len(found[i].text)
    assert found[3].text == found[4].text == "" and len(found) == 6


HEADLINE = "<h1>A headline here</h1>"
ARTICLE = "".join(f"<p>Some words that fill paragraph {k} of the main text of this page.</p>" for k in range(4))
NAV = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
# Made-up pages whose classes and attributes mislead, or tell nothing at all.
MISLEADING = {
    "class of the page": f"<body class='has-sidebar search'>{NAV}<article>{HEADLINE}{ARTICLE}</article><footer>Bye</footer>",
    "wrapper": f"{NAV}<div class='wrap-share'><article>{HEADLINE}{ARTICLE}</article></div><footer>Bye</footer>",
    "header of the article": f"{NAV}<article><header>{HEADLINE}</header>{ARTICLE}</article><footer>Bye</footer>",
    "quote in an attribute": f"{NAV}<article>{HEADLINE}{ARTICLE.replace('<p>', '<p title=it' + chr(39) + 's>', 1)}</article>",
    "article in the comments": f"<main class='with-sidebar'>{HEADLINE}{ARTICLE}<div class='comments'><article><p>Nice one!</p></article></div></main>",
    "id that tells nothing": f"{NAV}<div id='text'>{HEADLINE}{ARTICLE}</div><footer>Bye</footer>",
    "no container": f"<header>Site</header>{NAV}{HEADLINE}{ARTICLE}<div class='sidebar'><p>More to see</p></div>",
}


@pytest.fixture(scope="module")
def labeller():
    """Trained on pages of different lengths whose markup does tell the main text."""
    rng = random.Random(1)
    page = lambda i: PAGE.format("article", i, "article").replace("<ul><li>item", "".join(f"<p>{'More words. ' * rng.randint(1, 30)}" for _ in range(i % 9)) + "<ul><li>item")
    return BlockLabeller([leaf_blocks(page(i)) for i in range(120)])


@pytest.mark.parametrize("kind", MISLEADING)
def test_misleading_markup_loses_no_text(labeller, kind):
    want = ["A headline here", *[f"Some words that fill paragraph {k} of the main text of this page." for k in range(4)]]
    assert labeller.main_text([leaf_blocks(MISLEADING[kind])])[0].split("\n") == want
