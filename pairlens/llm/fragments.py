"""Encoding texts with the tokenizers library by their distinct fragments."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa

from pairlens.llm.text import release_memory, utf8

#: About how many bytes each Python worker spends on fragments it has encoded.
REMEMBERED = 80_000_000


def tokenizer_json(name: str, path: str | None = None) -> str:
    """The text of a tokenizer file: ``path``, or else ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def plain_tokenizer(spec: str):
    """The tokenizer without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class FragmentEncoder:
    """Encodes texts by fragments, each distinct one once.

    A subclass says where texts may be cut so that the ids of the fragments, put
    together, are those of the whole text.
    """

    def __init__(self, spec: str):
        self.tokenizer = plain_tokenizer(spec)
        self.seen: dict[bytes, bytes] = {}
        self.held = 0

    def forget(self) -> None:
        """Frees what is remembered."""
        self.seen, self.held = {}, 0
        release_memory()

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """The places in a run of at least three bytes where a new fragment begins."""
        raise NotImplementedError

    def prepare(self, data: bytes) -> bytes:
        """Bytes that get the same ids as ``data`` and are cut at the same places."""
        return data

    def ids_of(self, fragments: list[str]) -> list[list[int]]:
        """The ids of fragments that have not been seen."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end: bytes = b"") -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, followed by ``end``."""
        data, begins = utf8(texts)
        if not len(data):
            return [end] * len(texts)
        bound = np.zeros(len(data) + 1, dtype=bool)
        bound[begins] = True
        if len(data) > 2:
            bound[self.cuts(data)] = True
        firsts, places = np.cumsum(bound)[begins] - 1, np.flatnonzero(bound)
        buffers = [None, pa.py_buffer(places), pa.py_buffer(self.prepare(data.tobytes()))]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, buffers).dictionary_encode()
        distinct = fragments.dictionary.to_pylist()
        if new := [f for f in distinct if f not in self.seen]:
            found = self.ids_of([f.decode() for f in new])
            self.seen.update((f, array("I", ids).tobytes()) for f, ids in zip(new, found, strict=True))
            self.held += sum(map(len, new)) * 3 + 150 * len(new)
        known = [self.seen[f] for f in distinct]
        if self.held > REMEMBERED:
            self.seen, self.held = {}, 0
        pool = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        codes = fragments.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], counts)
        ids, marks = pool[source + np.arange(ends[-1])].tobytes(), (ends[firsts] * 4).tolist()
        return [ids[a:b] + end for a, b in zip(marks, marks[1:], strict=False)]
