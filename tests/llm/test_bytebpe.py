"""Token ids of texts cut into chunks against those of the whole texts, and the way back."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tidelog.llm.bytebpe import SPLIT_HERE_CHARS, decode, encode_documents, load_encoding, token_ids

PARTS = ["'s", "'re", " ", "  ", "\n", "\n\n", "a", "bc", "é", "중국", "12", "345", "!", "?!", "...", "'", "'ll", "\t", "😀", "the"]


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_chunks_give_the_ids_of_the_whole_text(spark):
    rng = random.Random(3)
    mixed = lambda n: "".join(rng.choice(PARTS) for _ in range(n))
    texts = [None, "", " ", "x" * 5000, " " * 5000, "<|endoftext|>", *(mixed(rng.randint(1, 2000)) for _ in range(150))]
    # A word longer than an overlap, in a text that occurs twice.
    texts += [mixed(500) + "z" * 300 + mixed(900)] * 2
    rows = [(i if i % 5 else None, t, "own", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")
    encoded = encode_documents(docs, ranks(), chunk_chars=200, overlap_chars=40)
    got = encoded.withColumn("back", decode(F.col("ids"), ranks())).collect()
    assert len(got) == len(texts)
    encoding = load_encoding(ranks())
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")
    assert encode_documents(docs.where("false"), ranks()).collect() == []


def test_white_space_without_end():
    n = SPLIT_HERE_CHARS * 8
    encoding = load_encoding(ranks())
    assert encoding.decode(token_ids(" " * n + "b", ranks())) == " " * n + "b"
    text = "ab, '' \n 12" * (SPLIT_HERE_CHARS // 8)
    assert token_ids(text, ranks()) == encoding.encode_ordinary(text)
