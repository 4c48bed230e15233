"""Encode whole texts with byte-level BPE tokenizers."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa

#: Characters of text worked on at once.
SLICE = 1 << 20


def text_slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about `size` characters, each with its first row. A null text counts as empty."""
    start, held, total = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        total += len(held[-1])
        if total >= size:
            yield start, held
            start, held, total = row + 1, [], 0
    if held:
        yield start, held


#: How byte-level BPE cuts text into the stretches that it encodes one by one.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def symbol_bytes() -> dict[str, int]:
    """The bytes that byte-level BPE writes as characters: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """The byte-level BPE tokenizer in a file of the `tokenizers` library.

    Its vocabulary runs in the `tiktoken` library, which gives the same ids in a quarter of the time. The ids of its merges must follow each other in order of rank.
    """

    def __init__(self, model: bytes):
        import tiktoken

        read = json.loads(model)
        symbols, vocabulary = symbol_bytes(), read["model"]["vocab"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in read["model"]["merges"]]
        if [vocabulary[m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the tokenizer's ids do not follow its merges")
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        #: ids of a text in which the names of special tokens are ordinary text
        self.plain = self.encoding.encode_ordinary
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        #: bytes of every id
        self.said = [b""] * (self.encoding.max_token_value + 1)
        for said, i in ranks.items():
            self.said[i] = said

    def ids(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens stand for them."""
        return self.encoding.encode(text, allowed_special="all") if self.special(text) else self.plain(text)
