"""Words that take the short way to the model get the ids of the whole tokenizer."""

import os

import numpy as np
from tokenizers import Tokenizer

from hiringlake.llm.packing import word_encoder


def test_same_ids_as_the_tokenizer(spark, data_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    tokenizer, encode = Tokenizer.from_str(spec), word_encoder(spec)
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("text").collect()]
    words = {w for text in texts for w in text.encode().split()}
    # Made-up words around every character that has its own rules somewhere.
    words |= {pattern.replace("x", chr(c)).encode() for c in range(33, 0x3000) if not chr(c).isspace()
              for pattern in ("x", "aXx.Bx'Sx", "don'tx1x2")}
    words |= {b"<|endoftext|>", "<|startoftext|>a".encode(), "İJ̌".encode(), "ȩ́".encode()}
    words = [w for w in words if len(w.split()) == 1]
    for word in words:
        assert encode(word) == np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes(), word
