"""Encoding through the word table against the tokenizers library, on made-up texts."""

import random

import pytest
from tokenizers import Tokenizer

from feedloom.llm import word_table_bpe
from feedloom.llm.byte_bpe import vocabulary
from feedloom.llm.word_table_bpe import decode, encode


def made_up_texts():
    rng = random.Random(11)
    words = ["Don't", "naïve", "été", "İstanbul", "ΣΑΣ", "123abc", "<|endoftext|>x", "a b", "́x", "漢字", "!!", "'s", "😀😀", "\x1c", "x" * 3000]
    words += ["".join(rng.choice("abcdeéß-7") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 200))) for _ in range(60)]
    return [None, "", " \n\t ", " lead", "trail ", *texts, texts[0], texts[0]]


@pytest.mark.parametrize("chunk, together", [(16 << 20, 24 << 20), (2000, 5000)])
def test_ids_and_texts_equal_the_library(spark, monkeypatch, chunk, together):
    monkeypatch.setattr(word_table_bpe, "CHUNK", chunk)
    monkeypatch.setattr(word_table_bpe, "TOGETHER", together)
    library = Tokenizer.from_file(vocabulary(word_table_bpe.TOKENIZER))
    texts = made_up_texts()
    docs = spark.createDataFrame([(k // 2 if k > 1 else None, t, [k]) for k, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    found = sorted((r.doc_id or -1, r.ids, r.decoded) for r in decode(encode(docs)).collect())
    want = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((k // 2 if k > 1 else -1, ids, library.decode(ids, skip_special_tokens=False)))
    assert found == sorted(want)


def test_no_texts_give_no_rows(spark):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
