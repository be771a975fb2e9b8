"""Cutting text at spaces where byte-level BPE never joins tokens across the cut.

The usual split pattern attaches a space to the word after it, so a text may be cut before
any space that follows a character other than white space.  Chunks repeat often; encoding
each distinct chunk once saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_INSIDE_A_RUN = re.compile(r"\s (?:\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= )")


def chunks(text: str) -> tuple[str, list[str]]:
    """The first chunk, and all later ones without the space each of them begins with."""
    if _INSIDE_A_RUN.search(text):
        first, *rest = _CUT.split(text)
        return first, [x[1:] for x in rest]
    first, *rest = text.split(" ")
    return first, rest


class ChunkEncoder:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of strings into a list of packed ids.  Once ``keep`` chunks are
    remembered, those not used since the last time that happened are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keep: int = 200_000):
        self.encode, self.keep, self.known, self.older = encode, keep, {}, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [chunks(t) for t in texts]
        if len(self.known) > self.keep:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set().union(*(rest for _, rest in cut)).difference(known)
        known.update((x, older[x]) for x in new.intersection(older))
        new = list(new.difference(older))
        packed = self.encode([first for first, _ in cut] + [" " + x for x in new])
        known.update(zip(new, packed[len(cut):]))
        return [first + b"".join(map(known.__getitem__, rest)) for first, (_, rest) in zip(packed, cut)]


def slices(texts: list[str], most: int = 4_000_000):
    """Runs [a, b) of ``texts`` with about ``most`` characters each, at least one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
