"""The article text of web pages, by a recurrent labeller of their text blocks."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincanopy.llm import wordhash
from raincanopy.llm.blocks import Block, leaf_blocks
from raincanopy.llm.lstm import BiLstm

#: Pages used for training, the units of each reader, and the rounds over the training pages.
TRAINING_PAGES = 300
UNITS = 16
ROUNDS = 4
#: Hashed places for path words and for text words, and measures of a block's form.
PATH_PLACES, WORD_PLACES, MEASURES = 192, 16, 4
FEATURES = PATH_PLACES + WORD_PLACES + MEASURES
#: Pages labelled together, their places for blocks (padding included), and blocks of a training page.
TOGETHER = 64
TOGETHER_BLOCKS = 16_384
TRAINING_BLOCKS = 60

#: Usual surroundings of an article, and of everything else on a page: elements with class words.
ARTICLE_HOMES = (
    "article|main|main article|div.content|div.post article|div.entry.content|div.article.body|section.story|div.main.text|div.post.body|section"
    "|article.post|div.page div.content|main div.text"
).split("|")
OTHER_HOMES = (
    "nav ul li|header|header.site|div.header|div.menu ul li|div.nav|ul.menu li|aside|aside.sidebar|div.sidebar|div.sidebar ul li|div.widget"
    "|div.related|div.related ul li|div.ad|div.ads|div.advert|div.banner|div.promo|div.sponsored|div.cookie|div.cookie.notice|div.notice|div.consent"
    "|form|form.search|form.newsletter|div.newsletter|div.subscribe|div.login form|div.share|div.social|div.breadcrumb|div.tags|div.author.bio"
    "|footer|footer.site|div.footer|div.copyright|div.legal"
).split("|")
#: What an article's text stands in; all but the first few hold short pieces as well as sentences.
ARTICLE_PARTS = "p|p|h1|h2|h3|blockquote|blockquote p|pre|ul li|ol li|ul li p|table tr td|table tbody tr td|table thead tr th|dl dt|dl dd|figure figcaption|table caption".split("|")
COMMENT_HOMES = "div.comments div.comment|section.comments|section.comments article.comment|div.replies|ul.comments li|ol.commentlist li|div.discussion".split("|")


def _path_places(path: tuple[str, ...]) -> list[int]:
    own = next((word for word in reversed(path) if word[0] != "."), "")
    return sorted({zlib.crc32(word.encode()) % PATH_PLACES for word in (*path, "=" + own)})


def block_features(pages: list[list[Block]]) -> np.ndarray:
    """One row of features for each block of all pages, in order."""
    blocks = [block for page in pages for block in page]
    x = np.zeros((len(blocks), FEATURES), np.float32)
    if not blocks:
        return x
    known: dict[tuple[str, ...], int] = {}
    paths = [known.setdefault(block.path, len(known)) for block in blocks]
    table = np.zeros((len(known), PATH_PLACES), np.float32)
    for path, row in known.items():
        table[row, _path_places(path)] = 1
    x[:, :PATH_PLACES] = table[paths]
    words = wordhash.find_words(pa.array([block.text for block in blocks], pa.large_string()))
    place = words.text * WORD_PLACES + (words.hashes() >> np.uint64(60)).astype(np.int64)
    counts = np.bincount(place, minlength=len(blocks) * WORD_PLACES).reshape(-1, WORD_PLACES)
    x[:, PATH_PLACES:-MEASURES] = counts / np.maximum(1, np.linalg.norm(counts, axis=1, keepdims=True))
    length = np.array([len(block.text) for block in blocks], np.float32)
    x[:, -4] = np.log1p(length) / 6
    x[:, -3] = np.minimum(1, np.array([block.linked for block in blocks]) / length)
    x[:, -2] = [block.text[-1] in ".!?…" for block in blocks]
    x[:, -1] = np.minimum(1, words.counts / 40)
    return x


def _padded(features: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(lengths), len(lengths), features.shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    at = 0
    for number, length in enumerate(lengths):
        x[:length, number] = features[at : at + length]
        mask[:length, number] = 1
        at += length
    return x, mask


def _home(words: str) -> tuple[str, ...]:
    """``"div.a.b p"`` as path words."""
    return tuple(word for element in words.split() for word in (element.split(".")[0], *("." + name for name in element.split(".")[1:])))


#: Elements and class words of everything that isn't the article.
SIDES = frozenset("nav header footer aside form .ad .ads .comments .comment .sidebar .menu .footer .header .cookie".split())


def _first_labels(pages: list[list[Block]]) -> list[tuple[list[Block], list[bool]]]:
    """Pages that name their article, with a label for each block.

    The article is what stands in an article or main element and in no side
    part of it.  If no page has such an element, long texts outside side parts
    and links are taken for it on all pages.
    """

    def label(named: bool) -> list[tuple[list[Block], list[bool]]]:
        def ours(block: Block) -> bool:
            path = set(block.path)
            return not SIDES & path and (bool({"article", "main"} & path) if named else len(block.text) > 60 and block.linked * 4 < len(block.text))

        return [(page, labels) for page in pages if any(labels := [ours(block) for block in page])]

    return label(True) or label(False)


def _some_blocks(blocks: list, pick: random.Random) -> list:
    """At most ``TRAINING_BLOCKS`` of the blocks, picked from all of them and in their order."""
    return [blocks[at] for at in sorted(pick.sample(range(len(blocks)), min(len(blocks), TRAINING_BLOCKS)))]


def _article_parts(blocks: list[Block], pick: random.Random) -> Iterator[Block]:
    """An article's blocks, some runs of them put into lists, tables, captions and the like.

    Items and cells are often short, so half of those runs are cut to a few words.
    """
    at = 0
    while at < len(blocks):
        run = blocks[at : at + pick.randint(1, 6)]
        at += len(run)
        part = _home(pick.choice(ARTICLE_PARTS)) if pick.random() < 0.5 else None
        short = part is not None and part[0] not in ("p", "blockquote", "pre") and pick.random() < 0.5
        for block in run:
            own = part or (block.path[-1] if block.path and block.path[-1] in ("p", "h1", "h2", "h3", "li", "blockquote", "td", "pre") else "p",)
            words = block.text.split()
            first = pick.randrange(len(words))
            text = " ".join(words[first : first + pick.randint(1, 5)]) if short else block.text
            yield Block(own, text, min(block.linked, len(text)))


def _redressed(page: list[Block], labels: list[bool], strangers: list[str], pick: random.Random) -> tuple[list[Block], list[bool]]:
    """A page with the same article and side texts in other, equally usual surroundings."""
    article = [block for block, label in zip(page, labels, strict=True) if label]
    sides = [block.text for block, label in zip(page, labels, strict=True) if not label] or ["Home"]
    new: list[tuple[Block, bool]] = []
    around = ("html", "body", *pick.choice(((), ("div",), ("div", ".page"), ("div", ".wrapper", "div"))))

    def side(homes: list[str], texts: list[str], inside: tuple[str, ...] = ()) -> None:
        home = _home(pick.choice(homes))
        tail = () if home[-1] == "li" else pick.choice(((), ("p",), ("div",), ("h3",), ("ul", "li")))
        for text in texts:
            new.append((Block((*around, *inside, *home, *tail), text, len(text) if pick.random() < 0.4 else 0), False))

    for _ in range(pick.randint(1, 3)):
        side(OTHER_HOMES, pick.choices(sides, k=pick.randint(1, 6)))
    home = _home(pick.choice(ARTICLE_HOMES))
    for block in _article_parts(_some_blocks(article, pick), pick):
        new.append((block._replace(path=(*around, *home, *block.path)), True))
        if pick.random() < 0.06:
            side(OTHER_HOMES, pick.choices(sides, k=1), home)
    if pick.random() < 0.5:
        side(COMMENT_HOMES, pick.choices(strangers, k=pick.randint(1, 5)))
    for _ in range(pick.randint(1, 3)):
        side(OTHER_HOMES, pick.choices(sides, k=pick.randint(1, 4)))
    return [block for block, _ in new], [label for _, label in new]


def train_labeller(pages: list[str]) -> BiLstm:
    """Fit the labeller on pages, each as it is and three times in other surroundings.

    Nobody has labelled the pages: the elements that name their content
    (article, navigation, footer ...) give the labels, and the redressed
    copies teach the labeller pages that use other elements or only classes.
    """
    pick = random.Random(11)
    labelled = _first_labels([leaf_blocks(page) for page in pages])
    strangers = [block.text for blocks, labels in labelled for block, label in zip(blocks, labels, strict=True) if label] or ["Thanks for sharing this."]
    shown = [tuple(zip(*_some_blocks(list(zip(*page, strict=True)), pick), strict=True)) for page in labelled]
    shown += [_redressed(*page, strangers, pick) for page in labelled for _ in range(3)]
    pick.shuffle(shown)
    shown.sort(key=lambda page: len(page[0]) // 8)
    batches = []
    for at in range(0, len(shown), 32):
        some = shown[at : at + 32]
        x, mask = _padded(block_features([blocks for blocks, _ in some]), [len(blocks) for blocks, _ in some])
        labels = np.zeros(mask.shape, np.float32)
        for number, (_, known) in enumerate(some):
            labels[: len(known), number] = known
        batches.append((x, mask, labels))
    pick.shuffle(batches)
    labeller = BiLstm.fresh(FEATURES, UNITS)
    labeller.fit(batches, max(ROUNDS, 60 // max(1, len(batches))))
    return labeller


def article_texts(labeller: BiLstm, pages: list[str | None]) -> list[str]:
    """The blocks of each page that the labeller takes for the article, one a line."""
    read = [leaf_blocks(page) if page else [] for page in pages]
    order = sorted((number for number, blocks in enumerate(read) if blocks), key=lambda number: len(read[number]))
    texts = [""] * len(pages)
    while order:
        # The longest page of a group sets the padding of all.
        size = max(1, sum(len(read[number]) * place <= TOGETHER_BLOCKS for place, number in enumerate(order[:TOGETHER], 1)))
        some, order = order[:size], order[size:]
        chances = labeller.chances(*_padded(block_features([read[number] for number in some]), [len(read[number]) for number in some]))
        for column, number in enumerate(some):
            texts[number] = "\n".join(block.text for block, chance in zip(read[number], chances[:, column], strict=False) if chance >= 0.5)
    return texts


def _training_pages(pages: DataFrame, rows: int, id_col: str, html_col: str) -> list[str]:
    """At most ``rows`` pages, picked by a hash of their ids."""
    ids = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_picked")).distinct()
    ids = ids.orderBy(F.xxhash64("_picked"), "_picked").limit(rows)  # a few hundred numbers
    picked = pages.select(F.col(id_col).alias("_id"), F.col(html_col).alias("_html")).join(F.broadcast(ids), F.col("_id") == F.col("_picked"))
    found = picked.where(F.length("_html") > 0).orderBy(F.xxhash64("_id"), "_html").limit(rows).select("_html")
    return [row["_html"] for row in found.collect()]


def extract_main_text(pages: DataFrame, rows: int = TRAINING_PAGES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    A page is read as the sequence of its text blocks.  A bidirectional LSTM
    sees each block's tag path and hashed words, and labels it knowing all
    blocks before and after it; it is trained on at most ``rows`` of the pages
    first.  The blocks of the article are joined in page order.

    Returns ``page_id, url, text, n_chars``, one row for each row of
    ``pages``.  A null or empty page, like one without an article, has an
    empty text.
    """
    labeller = train_labeller(_training_pages(pages, rows, id_col, html_col))

    @F.arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts: list[str] = []
            for some in wordhash.blocks(batch, 4 * wordhash.BLOCK_BYTES):
                texts += article_texts(labeller, some.to_pylist())
            yield pa.array(texts, pa.string())

    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), main_text(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
