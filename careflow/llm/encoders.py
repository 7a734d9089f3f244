"""Token ids of whole texts for byte-level BPE tokenizer files.

A byte-level vocabulary whose ids follow its merge order is a table of byte
strings with ranks. tiktoken merges such a table several times faster than the
tokenizers library and gives the same ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level tokenizers cut a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the other bytes follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextIds:
    """Encoder of a byte-level BPE tokenizer file (``.json``).

    Ids equal the tokenizers library's without added tokens. The strings of
    special tokens inside a text become their ids, or with
    ``special_as_text=True`` ordinary text. ``token_bytes`` holds the bytes of
    each id.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
            raise ValueError(f"{tokenizer_file} is no byte-level BPE with ids in merge order")
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._allowed = set() if special_as_text else set(special)
        self._file, self._special_as_text = tokenizer_file, special_as_text
        self.token_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for piece, i in ranks.items():
            self.token_bytes[i] = piece
        for text, i in special.items():
            self.token_bytes[i] = text.encode()

    def ids(self, text: str) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())
        except ValueError:  # the split pattern gives up on white space of about a million characters
            return np.array(self._library().encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _library(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes."""
        return [self.ids(t).astype("<u4", copy=False).tobytes() for t in texts]


@lru_cache(maxsize=2)
def shared_text_ids(tokenizer_file: str, special_as_text: bool = False) -> TextIds:
    """One encoder per worker process, built by its first task."""
    return TextIds(tokenizer_file, special_as_text)
