"""Token files: exact round trip against the tokenizer's own output."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.token_files import Ends, encode_ends, read_token_files, write_token_files
from tabforge.session import scratch_path

TEXTS = [
    "Plain words, and More words.", None, "", "   ", "\n\t\n", "it's 2024!! <|endoftext|> <|ENDOFTEXT|> x", "Éöß naïve é ﬁ 中文 字",
    "a\x1c!\x85b\xa0c d e", "Plain words, and More words.", "We're fine; I'll go.. don't!? A.B.C. word,", "word " * 30_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("block_ids", [10, 4_000_000])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_tokenizers_ids_in_order(spark, table, name, block_ids):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    out = scratch_path(spark, "token-test")
    write_token_files(table(TEXTS).orderBy(F.rand(3)), out, path, 2, block_ids=block_ids)
    got = sorted(map(tuple, read_token_files(spark, out).collect()), key=lambda r: r[1])

    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    # The row with a null text also has a null id, and so comes first.
    for doc_id, text in [(None, ""), *[(i, t) for i, t in enumerate(TEXTS, 1) if t is not None]]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark, table, path):
    out = scratch_path(spark, "token-test")
    write_token_files(table(["x"]).limit(0), out, path, 2)
    assert read_token_files(spark, out).count() == 0


def test_select_finds_every_end():
    random.seed(5)
    for n, step in [(1, 0), (5, 0), (700, 1), (3000, 900), (40, 10**9)]:
        ends = np.cumsum([random.randint(0, step) for _ in range(n)])
        found = Ends(n, *encode_ends(ends))
        assert found.all().tolist() == ends.tolist()
        assert [found.select(i) for i in range(n)] == ends.tolist()
    # Two bits and the logarithm of the mean gap for each end.
    low_bits, low, high = encode_ends(np.arange(1, 10_001) * 1000)
    assert (len(low) + len(high)) * 8 < 10_000 * (3 + np.log2(1000))
