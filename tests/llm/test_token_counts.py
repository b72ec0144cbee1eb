"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from civitas.llm import token_counts as T

# Invented texts with odd white space, contractions, signs, special strings and letters newer than most tokenizers.
TEXTS = ["Plain words, don't split 42 times.", None, "", " \n\t ", "a\n b  c \n\n d", "it's 'sad' we'll x'ves ''s !'s \n's", "café ÜBER 漢字 ½ ٣",
         "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|> ", "ᲊ \U00016ebb x\U000105c0y", "no break wide\x1c\x85",
         "word " * 5000, "x" * 20_000, "😀😀 é", "\x00\x01", "a퟿"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER_FILE)


def test_counts(spark, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    rows = [(i % 12, t, t) for i, t in enumerate(TEXTS)] + [(None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = sorted((str(i), len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in T.count_tokens(docs, tokenizer).collect()) == want
    assert T.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_every_character_is_cut_alike(tokenizer):
    """The pattern cuts as the tokenizer does around every character that is not left to the tokenizer."""
    plain, table = Tokenizer.from_file(tokenizer), T.PreTokens(tokenizer)
    characters = [c for c in map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]) if c not in T.new_letters()]
    for at in range(0, len(characters), 20_000):
        text = "".join(f"a{c}x1 z " for c in characters[at:at + 20_000])
        spans = [m.span() for m in T.PRE_TOKEN.finditer(text)]
        assert spans == [span for _, span in plain.pre_tokenizer.pre_tokenize_str(text)]
    assert table.count("hello world", {}) == 2


def test_whole_table(spark, data_root, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    for name in ("sf0.001", "odd"):
        want = sorted((str(r.doc_id), len(plain.encode(r.text or "", add_special_tokens=False).ids))
                      for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect())
        got = T.document_token_counts(spark, f"{data_root}/{name}").collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 512) for r in got)
