"""Tree encoding against the vocabulary's own library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tokenizers import Tokenizer

from eventloom.llm import bpe
from eventloom.llm.packing import default_tokenizer

TEXTS = [None, "", " \n", "It's 12 o'clock, ΣΑΣ!", "é H̱ İstanbul 漢字 😀", "a<|endoftext|>B <|startoftext|>", "x\x1cy\x00z",
         "zzyzx" * 3000, "漢字かな" * 500, "many words in a row " * 400, "many words in a row " * 400]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_joined_parts_equal_one_piece(monkeypatch):
    monkeypatch.setattr(bpe, "LEAF_CHARS", 20)
    library, encoder = Tokenizer.from_file(default_tokenizer()), bpe.tree_tokenizer(default_tokenizer())
    rng = random.Random(1)
    kinds = ["ab", "aeiou thn", "漢字かな", "😀é'st", "aaaaa1", "!?'s"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(rng.choice(kinds)) for _ in range(500)) for _ in range(60)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(encoder.mark(text)).tolist() == ids
        assert bpe.decode(encoder, encoder.encode(encoder.mark(text))) == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_spread_over_tasks(spark):
    library = Tokenizer.from_file(default_tokenizer())
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    found = bpe.encode_documents(rows, default_tokenizer(), part_chars=900).collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == {
        i: (len(t), sha(" ".join(map(str, t))), sha(library.decode(t, skip_special_tokens=False)))
        for i, t in enumerate(ids)}
    assert len(found) == len(TEXTS)
    assert bpe.encode_documents(rows.limit(0), default_tokenizer()).count() == 0
