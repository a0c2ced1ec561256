"""Token alignment against plain encoding of whole texts, with both libraries."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from raincanopy.llm import alignment

# Made-up texts with odd blanks, control characters, special strings and scripts.
TEXTS = [
    None, "", " ", "  two  blanks ", "the rain fell, the rain didn't stop.", "x▁y", "<s> <|endoftext|> </s> z", "\x00 a\r\n b\t c ",
    "é́ ü  … – we'll 123 4567", "日本語 のテキスト 🙂 x", "a" * 700 + " " * 70 + "b", "the rain fell, the rain didn't stop.", "\x85 b \x1c c",
]


@pytest.fixture(scope="module")
def files(tokenizer_dir) -> tuple[str, str]:
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def plainly(texts, files) -> list[tuple]:
    """Groups and links from the token strings of each library, one text at a time."""
    a_library = Tokenizer.from_file(files[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=files[1])
    found = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False) if text else None
        b = b_library.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_library.id_to_piece(i)]]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            found.append((0, 0, "", []))
            continue
        a_sizes = [len(a_library.id_to_token(i)) for i in a.ids]  # one character for each byte
        a_ends = {sum(a_sizes[: at + 1]): at + 1 for at in range(len(a_sizes))}
        b_ends = {sum(map(len, b_bytes[: at + 1])): at + 1 for at in range(len(b))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append(",".join(map(str, a.ids[i : a_ends[end]])) + "|" + ",".join(map(str, b[j : b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            links.append((a.ids[i - 1], b[j - 1]))
        found.append((len(a.ids), len(b), ";".join(groups), links))
    return found


def test_groups_and_counts_match_plain_encoding(documents, files, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_DOCS", 3)
    plain = plainly(TEXTS, files)
    counts = Counter(link for *_, links in plain for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = {
        number: (n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for number, (n_a, n_b, groups, links) in enumerate(plain)
    }
    index = alignment.index_pairs(documents(list(enumerate(TEXTS))), *files)
    got = {row[0]: tuple(row)[1:] for row in alignment.align_tokenizers(index).collect()}
    assert got == want
    documents_with = Counter(link for *_, links in plain for link in set(links))
    pairs = {(row.a, row.b): (row.n_documents, row.n_links) for row in alignment.pair_counts(index).collect()}
    assert pairs == {link: (documents_with[link], counts[link]) for link in counts}


def test_repeated_ids_and_no_documents(documents, files):
    index = alignment.index_pairs(documents([(1, "rain"), (1, "rain"), (None, "rain rain")]), *files, groups="sha256")
    rows = alignment.align_tokenizers(index).collect()
    assert sorted((str(row.doc_id), row.n_links, row.count_sum) for row in rows) == [("1", 1, 4), ("1", 1, 4), ("None", 2, 8)]
    assert all(len(row.groups) == 64 for row in rows)
    assert alignment.align_tokenizers(alignment.index_pairs(documents([]), *files)).count() == 0
