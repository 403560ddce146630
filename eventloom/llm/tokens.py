"""Token ids of whole texts, each distinct word encoded once per batch.

The word tokenizer drops white space, so the ids of a text are the ids of its
words one after the other. A batch of texts is split into words by Arrow, its
distinct words are encoded in one call, and the ids are gathered back by word
number. Texts whose words
can't be encoded alone (special-token names, combining marks, control
characters) go to the tokenizer whole.

Words are encoded by ``tiktoken`` with the tokenizer file's own
vocabulary, which is several times faster than ``tokenizers`` on rare words and
gives the same ids: the vocabulary numbers its merges in the order they apply.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# A combining mark can change the letter before it once that is lower-cased, and
# upper-case text could turn into a special token's name.
WHOLE = "<\\||[\\x{0300}-\\x{036F}]|[\\x{00}-\\x{09}\\x{0B}-\\x{1F}]"
# Ends every word piece; control characters never reach the fast path.
END = "\0"


def byte_of_symbol() -> dict[str, int]:
    """The byte each printable symbol of a byte-level vocabulary stands for."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes batches of texts with the tokenizer file at ``path``.

    The file must hold a byte-level BPE with ``</w>`` word ends whose word
    pattern never spans white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = byte_of_symbol()
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if token not in special:
                end = token.endswith("</w>") and token != "</w>"
                ranks[bytes(byte_of[c] for c in token.removesuffix("</w>")) + END.encode() * end] = number
        self._space = ranks[b" "]
        self._words = tiktoken.Encoding("words", pat_str=f"[^{END} ]+{END}| ", mergeable_ranks=ranks,
                                        special_tokens={})

    def whole(self, text: str) -> np.ndarray:
        """Ids of one text, encoded in one piece."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and where each word's ids end."""
        text = " ".join(words)
        if not text.isascii():
            # Character by character, as the tokenizer does it: no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if " ".join(text.split()) != text:  # words hold other kinds of white space
            parts = [self.whole(word) for word in words]
            return np.concatenate([*parts, []]).astype("<u4"), np.cumsum([len(p) for p in parts])
        ids = np.array(self._words.encode_ordinary(self._piece.sub(f"\\g<0>{END}", text)), "<u4")
        spaces = np.flatnonzero(ids == self._space)
        return np.delete(ids, spaces), np.append(spaces - np.arange(len(spaces)), len(ids) - len(spaces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts).

        A null or empty text has no ids.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, WHOLE)
        plain = pc.replace_substring(pc.ascii_lower(pc.if_else(odd, "", texts)), "\n", " ")
        words = pc.split_pattern(plain, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ends = np.zeros(len(distinct) + 1, np.int64)
        filled = np.array([bool(w) for w in distinct], bool)
        word_ids, word_ends = self._word_ids([w for w in distinct if w])
        ends[1:][filled] = np.diff(word_ends, prepend=0)
        sizes = ends[1:].copy()
        table = pa.ListArray.from_arrays(pa.array(np.cumsum(ends).astype(np.int32)), pa.array(word_ids))
        ids = table.take(coded.indices).flatten().to_numpy()
        word_starts = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])]).astype(np.int64)
        starts = word_starts[words.offsets.to_numpy() - words.offsets[0].as_py()]
        if not pc.any(odd).as_py():
            return ids, starts
        parts = [self.whole(texts[i].as_py()) if is_odd else ids[starts[i]:starts[i + 1]]
                 for i, is_odd in enumerate(odd.to_pylist())]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, loaded once."""
    return WordTokenizer(path)
