"""Token counts against the tokenizer libraries on whole texts."""

import os

import pytest

from raincanopy.llm.tokens import BATCH_CHARS, count_tokens, pieces

LONG = "The rain fell on 12,345 trees, and it didn't stop. " * 12_000
TEXTS = ["", None, "Rain.", " two  blanks \n\n and lines ", "special <|endoftext|> inside", "Bäume über Straßen 🌳🌳", "x" * 5000, LONG, "Rain.", "\t"]


def _expected(path: str, text: str) -> int:
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    import sentencepiece

    return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_whole_texts(documents, tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    rows = {row.doc_id: row for row in count_tokens(documents(list(enumerate(TEXTS))), path).collect()}
    for number, text in enumerate(TEXTS):
        assert rows[number].n_tokens == _expected(path, text or "")
        assert rows[number].n_bytes == len((text or "").encode())
        assert rows[number].over_limit == (rows[number].n_tokens > 1024)


def test_rank_files_count_like_the_same_vocabulary(documents, tokenizer_dir):
    docs = documents([(n, t) for n, t in enumerate(TEXTS) if "<|" not in (t or "")])
    one, other = (count_tokens(docs, os.path.join(tokenizer_dir, f"byte_bpe_50k.{kind}")) for kind in ("json", "tiktoken"))
    assert sorted(one.collect()) == sorted(other.collect())


def test_pieces_join_to_the_text():
    cut = list(pieces(LONG))
    assert "".join(cut) == LONG and len(cut) > 1 and all(len(piece) < BATCH_CHARS + 100 for piece in cut)


def test_repeated_null_and_no_rows(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert count_tokens(documents([(1, "a b"), (1, "a b"), (None, "a b")]), path).count() == 3
    assert count_tokens(documents([]), path).count() == 0
