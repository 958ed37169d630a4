"""Word-by-word encoding against the tokenizer itself, and the token files' round trip."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.token_store import read_tokens, token_index, write_token_files
from strata.llm.word_tokens import WordTokens
from strata.session import new_run_dir

TEXTS = [
    "İstanbul ΑΣ ΑΣ. don't I'LL a<|endoftext|>b \x1c!\x1c! 日本語 12345 ½ ª ß ŸÿŒ ﬁ  x\ty",
    "Abc.,def É., x…, É.É A.b,c..d .e ×, it%%% [x] {y}~",
    "<|ENDOFTEXT|>, Ab.",
    "the the The THE, the.",
    "",
    "  \n\n ",
    None,
    "x" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "word_bpe_49k.json").read_bytes()


def expected(vocabulary, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_tokenizer(vocabulary):
    encoder = WordTokens(vocabulary)
    ids = expected(vocabulary, TEXTS)
    assert encoder.encode(pa.array(TEXTS)).to_pylist() == ids
    assert encoder.encode(pa.array(TEXTS), 1).to_pylist() == [x + [1] for x in ids]
    assert encoder.lengths(pa.array(TEXTS)).tolist() == [len(x) for x in ids]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_files_hold_all_ids_in_order(spark, vocabulary):
    rows = [(7 * k % 97, TEXTS[k % len(TEXTS)]) for k in range(60)]
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, vocabulary, 1, files=5)
    rows.sort(key=lambda r: r[0])
    ids = [x + [1] for x in expected(vocabulary, [t for _, t in rows])]
    assert {r.doc_id: list(r.tokens) for r in read_tokens(spark, path).collect()} == dict(zip([i for i, _ in rows], ids, strict=True))
    start = 0
    for (doc_id, _), own, row in zip(rows, ids, token_index(spark, path).orderBy("doc_id").collect(), strict=True):
        assert tuple(row) == (doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)


def test_empty_table(spark, vocabulary):
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary, 1)
    assert token_index(spark, path).count() == 0
