import os

import numpy as np
from tokenizers import Tokenizer

from wordloom.llm import bpe

#: Made-up texts with special tokens, odd white space and long runs.
TEXTS = [None, "", "  ", "Don't <|endoftext|>x", "<|endoftext|>", "a  <|endoftext|>  b <|endoftext|> ", "a\x1cb c   d  e", "x̂ 中文 🎉👩‍👩‍👧",
         "aaaaaaaaaaa aaaaaa hahahahaha" * 3, "\n\n x \n y\r\n", " x", "x ", "½²3 ª º 12_67", "'s'S 'RE we'll", "long " * 40_000,
         *(f"a{' \u00a0' * n}{end}" for n in (1, 2, 4, 8, 9) for end in ("", "b", " b", "\u00a0 b")),
         *(f"x {chr(c)} {chr(c)}y  {chr(c)}" for c in (0x85, 0x1680, 0x2003, 0x200B, 0x2028, 0x202F, 0x205F, 0x3000, 0x3001, 0xA1))]


def test_equals_library_and_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "again", 0), (3, TEXTS[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    encoded = bpe.encode(docs, definition)
    got = {r.doc_id: r for r in bpe.decode(encoded, definition).collect()}
    for i, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == want, text
        assert got[i].n_tokens == len(want) and got[i].text == tokenizer.decode(want, skip_special_tokens=False)
    assert encoded.count() == len(rows) and bpe.encode(docs.limit(0), definition).count() == 0
    cut = spark.createDataFrame([(np.array([8582], "<u4").tobytes(),), (None,)], "tokens binary")
    assert [r.text for r in bpe.decode(cut, definition).collect()] == [tokenizer.decode([8582], skip_special_tokens=False), None]
