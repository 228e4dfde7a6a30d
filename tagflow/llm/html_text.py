"""Main text of web pages, chosen block by block by a recurrent network.

A page is read as its sequence of leaf blocks: runs of text between block-level
tags.  Each block enters as its tag path (element names and the words of their
class, id and role, from the nearest element that states its purpose), hashed words and a few sizes.  A bidirectional LSTM reads
the whole sequence, so the label of a block depends on everything around it.

The network is trained in numpy on a bounded sample of the pages themselves.
Markup that states its purpose (``article``, ``nav``, a class named ``comments``
and the like) gives the training labels.  Sample pages are also rebuilt with
other containers, telling ones and others, and with more page furniture, so that layouts which the sample
lacks are known as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.shingles import U64, word_hashes

STATES = 12  # per direction
WORD_FEATURES = 16
SAMPLE_PAGES = 300
PAGES_AT_ONCE = 256
PAGES_PER_STEP = 64

Block = tuple[tuple[str, ...], str, float]  # path words, text, share of link text

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed frame hr input link meta param source track".split())
# Elements that end when a sibling of the same kind begins.
SIBLINGS = frozenset("li dt dd tr td th option p".split())

CONTENT = ("article", "main", "content", "post", "entry", "story")
# Paths of writing other than paragraphs.
WRITING = (("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("table", "tr", "td"), ("dl", "dd"), ("section", "p"), ("pre",), ("figure", "figcaption"))
FURNITURE = (
    "ad", "ads", "advert", "advertisement", "alert", "aside", "banner", "breadcrumb", "button", "comment", "comments", "cookie",
    "disqus", "footer", "form", "header", "login", "menu", "modal", "nav", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "search", "select", "share", "sidebar", "social", "sponsored", "subscribe", "title", "toolbar", "widget",
)

# Stand at the head of the main text as well as of the page.
HEADINGS = frozenset(("header", "title"))
# The main text never begins inside these.
ASIDE = frozenset("comment comments disqus replies related sponsored".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"""
    r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
# Names such as has-sidebar describe what stands around, not what is inside.
_LAYOUT = re.compile(r"\b(?:has|with|without|no|wrap|wrapper)[-_][\w-]+")


def _purpose(tag: str, words: tuple[str, ...], around: str) -> str:
    """'main', 'furniture' or 'aside' if an element states what it holds, else ''; ``around`` is what the elements around it state."""
    if around == "aside" or tag in ("html", "body"):
        return ""
    content = any(w in CONTENT for w in words)
    furniture = {w for w in words if w in FURNITURE} - (HEADINGS if content or around == "main" else frozenset())
    return "aside" if furniture & ASIDE else "furniture" if furniture else "main" if content else ""


def leaf_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded.

    A block's path begins at the nearest element that states its purpose.  So neither a class of the whole page nor
    a wrapper around the main text says anything about the text itself.
    """
    blocks: list[Block] = []
    # Element, its path and the purpose that holds inside it.
    stack: list[tuple[str, tuple[str, ...], str]] = []
    parts: list[str] = []
    at, linked, link_from = 0, 0, None

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1] if stack else (), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * (link_from is not None)
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "a":
                link_from = None if m[2] else at
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        flush()
        names = [name for name, _, _ in stack]
        if m[2]:
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
        elif tag not in VOID:
            # A paragraph ends at any block; list items and cells end at the next one.
            if names and (names[-1] == "p" or (names[-1] == tag and tag in SIBLINGS)):
                stack.pop()
            given = _LAYOUT.sub(" ", " ".join(_NAMES.findall(m[4])).lower()) if m[4] else ""
            _, path, around = stack[-1] if stack else ("", (), "")
            words = (tag, *_WORD.findall(given))
            purpose = _purpose(tag, words, around)
            if (purpose or around) == "main":
                words = tuple(w for w in words if w not in HEADINGS)
            if purpose or tag in ("html", "body"):
                path = ()
            stack.append((tag, () if tag in ("html", "body") else tuple(dict.fromkeys((*path, *words))), purpose or around))
    parts.append(html[at:])
    flush()
    return blocks


def stated_label(path: tuple[str, ...]) -> int:
    """1 if the markup itself says that a block is main text."""
    return int(any(w in CONTENT for w in path) and not any(w in FURNITURE for w in path))


def page_labels(pages: list[list[Block]]) -> list[tuple[list[Block], list[int]]]:
    """Pages that state their main text, with a label for each block.

    If none does, all that isn't furniture or mostly links counts as main text.
    """
    clear = [(p, [stated_label(path) for path, _, _ in p]) for p in pages]
    clear = [(p, labels) for p, labels in clear if any(labels)]
    return clear or [(p, [int(links < 0.5 and not any(w in FURNITURE for w in path)) for path, _, links in p]) for p in pages]


def rebuilt(blocks: list[Block], labels: list[int], spare: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A labelled page with another container for its main text, telling or not, and more furniture."""
    containers = CONTENT if rng.random() < 0.5 else ("div", "section", "")
    container = containers[rng.integers(len(containers))]
    page, marks = [], []
    stretched = rng.random() < 0.5
    for (path, text, links), main in zip(blocks, labels):
        # Main texts of other lengths: some blocks several times, some not at all.
        times = int(rng.integers(4)) if main and stretched else 1
        if main:
            path = tuple(w for w in (container, *path) if w and w not in CONTENT or w == container != "")
            path = path if container in ("article", "main", "") else tuple(dict.fromkeys((*path, "div")))
            if rng.random() < 0.2:
                path = tuple(dict.fromkeys((*(w for w in path if w != "p"), *WRITING[rng.integers(len(WRITING))])))
        page += [(path, text, links)] * times
        marks += [main] * times
    for _ in range(rng.integers(1, 4)):
        # Furniture stands anywhere, inside the main text's container too.
        at = int(rng.integers(len(page) + 1))
        kind = FURNITURE[rng.integers(len(FURNITURE))]
        extra = [(tuple(dict.fromkeys(("div", kind, "p"))), spare[rng.integers(len(spare))], 0.0) for _ in range(rng.integers(1, 5))]
        page[at:at], marks[at:at] = extra, [0] * len(extra)
    return page, marks


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """Bidirectional LSTM over the blocks of a page, one label per block."""

    def __init__(self, pages: list[list[Block]], steps: int = 300, copies: int = 3, seed: int = 0):
        rng = np.random.default_rng(seed)
        pages = [p for p in pages if p]
        spare = [text for p in pages for _, text, _ in p] or [""]
        labelled = page_labels(pages)
        labelled += [rebuilt(p, marks, spare, rng) for p, marks in labelled for _ in range(copies)]
        sample = [p for p, _ in labelled]
        words = sorted({w for p in sample for path, _, _ in p for w in path} | {*CONTENT, *FURNITURE})
        self.vocabulary = {w: i for i, w in enumerate(words)}
        inputs = len(words) + WORD_FEATURES + 3
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": draw(2 * STATES), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"w{d}": draw(inputs, 4 * STATES) * 2, f"u{d}": draw(STATES, 4 * STATES), f"c{d}": np.zeros(4 * STATES, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0
        labels = [np.array(marks, np.float32) for _, marks in labelled]
        features = [self.features(p) for p in sample]
        # A small sample is read more often, so that it teaches as much.
        rounds = -(-steps // -(-len(sample) // PAGES_PER_STEP)) if sample else 0
        for turn in range(rounds):
            order = rng.permutation(len(sample))
            for a in range(0, len(order), PAGES_PER_STEP):
                some = order[a : a + PAGES_PER_STEP]
                self._learn([features[i] for i in some], [labels[i] for i in some], 0.01 if turn < 0.75 * rounds else 0.003)

    def features(self, blocks: list[Block]) -> np.ndarray:
        """One row per block: its path's words, its hashed words, length, links and place."""
        n, v = len(blocks), len(self.vocabulary)
        x = np.zeros((n, v + WORD_FEATURES + 3), np.float32)
        texts = [text.encode("utf-8", "replace") for _, text, _ in blocks]
        sizes = np.array([len(t) for t in texts])
        hashes, bounds = word_hashes(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
        counts = np.diff(bounds)
        slots = np.repeat(np.arange(n), counts) * WORD_FEATURES + (hashes >> U64(60)).astype(np.int64)
        x[:, v : v + WORD_FEATURES] = 0.3 * np.bincount(slots, minlength=n * WORD_FEATURES).reshape(n, -1) / np.maximum(counts, 1)[:, None]
        x[:, -3], x[:, -2], x[:, -1] = np.log1p(sizes) / 8, [links for _, _, links in blocks], np.arange(n) / n
        for i, (path, _, _) in enumerate(blocks):
            x[i, [self.vocabulary[w] for w in path if w in self.vocabulary]] = 1
        return x

    def _read(self, x: list[np.ndarray], keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States of padded pages (steps, pages, both directions) and which steps are real."""
        longest, s = max(map(len, x)), STATES
        real = (np.arange(longest)[:, None] < np.array([len(p) for p in x])[None, :]).astype(np.float32)
        flat, states = np.concatenate(x), np.zeros((longest, len(x), 2 * s), np.float32)
        for part, d in enumerate("fb"):
            padded = np.zeros((longest, len(x), 4 * s), np.float32)
            padded.transpose(1, 0, 2)[real.T > 0] = flat @ self.p[f"w{d}"] + self.p[f"c{d}"]
            h, c = np.zeros((len(x), s), np.float32), np.zeros((len(x), s), np.float32)
            for t in range(longest) if d == "f" else range(longest - 1, -1, -1):
                g = padded[t] + h @ self.p[f"u{d}"]
                gates, new = _sigmoid(g[:, : 3 * s]), np.tanh(g[:, 3 * s :])
                take, hold, show = gates[:, :s], gates[:, s : 2 * s], gates[:, 2 * s :]
                mask = real[t][:, None]
                c_next = mask * (hold * c + take * new) + (1 - mask) * c
                seen = np.tanh(c_next)
                if keep is not None:
                    keep.append((d, t, h, c, take, hold, show, new, seen))
                h, c = mask * (show * seen) + (1 - mask) * h, c_next
                states[t, :, part * s : (part + 1) * s] = h
        return states, real

    def _learn(self, x: list[np.ndarray], labels: list[np.ndarray], rate: float) -> None:
        keep: list = []
        states, real = self._read(x, keep)
        s, p = STATES, self.p
        wanted = np.zeros(real.shape, np.float32)
        wanted.T[real.T > 0] = np.concatenate(labels)
        inputs = np.zeros((*real.shape, x[0].shape[1]), np.float32)
        inputs.transpose(1, 0, 2)[real.T > 0] = np.concatenate(x)
        error = (_sigmoid(states @ p["out"] + p["bias"]) - wanted) * real / real.sum()
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["out"], grads["bias"] = np.einsum("tn,tnh->h", error, states), error.sum(keepdims=True).reshape(1)
        carried = {d: [np.zeros((len(x), s), np.float32), np.zeros((len(x), s), np.float32)] for d in "fb"}
        for d, t, h, c, take, hold, show, new, seen in reversed(keep):
            part = slice(0, s) if d == "f" else slice(s, 2 * s)
            mask = real[t][:, None]
            dh = carried[d][0] + error[t][:, None] * p["out"][part]
            dc = carried[d][1] + dh * mask * show * (1 - seen * seen)
            live = dc * mask
            dg = np.concatenate(
                [live * new * take * (1 - take), live * c * hold * (1 - hold), dh * mask * seen * show * (1 - show), live * take * (1 - new * new)], axis=1
            )
            grads[f"u{d}"] += h.T @ dg
            grads[f"w{d}"] += inputs[t].T @ dg
            grads[f"c{d}"] += dg.sum(0)
            carried[d] = [dh * (1 - mask) + dg @ p[f"u{d}"].T, live * hold + dc * (1 - mask)]
        self.steps += 1
        for k, g in grads.items():  # Adam
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p[k] -= rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)

    def main_text(self, pages: list[list[Block]]) -> list[str]:
        """The blocks labelled as main text, joined by line breaks, for each page."""
        texts = [""] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        for a in range(0, len(order), PAGES_AT_ONCE):
            some = order[a : a + PAGES_AT_ONCE]
            states, _ = self._read([self.features(pages[i]) for i in some])
            main = states @ self.p["out"] + self.p["bias"] > 0
            for column, i in enumerate(some):
                texts[i] = "\n".join(text for t, (_, text, _) in enumerate(pages[i]) if main[t, column])
        return texts


def train_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Train on at most ``sample`` whole pages, chosen by their ids.

    The ids are chosen first, so that no other page's text leaves its task.
    """
    ids = pages.filter("html is not null and page_id is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    chosen = [r["page_id"] for r in ids.collect()]
    rows = pages.filter(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html")).collect()
    return BlockLabeller([leaf_blocks(r["html"]) for r in sorted(rows, key=lambda r: r["page_id"])])


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """All rows of ``pages`` with the ``text`` of their ``html`` and its length ``n_chars``.

    Scripts, styles and comments never count as text.  White space inside a
    block becomes one space.  A null or empty page, or one without main text,
    has an empty text.  Columns named ``text`` or ``n_chars`` are replaced.
    """

    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in columns:
            yield pa.array(labeller.main_text([leaf_blocks(h.as_py() or "") for h in html]), pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")("html")).withColumn("n_chars", F.length("text").cast("long"))
