"""Byte-level BPE in which texts are cut before they are encoded.

Two neighbouring bytes that stand together in no token of the vocabulary always
end up in different tokens. Texts are cut at such pairs, every distinct fragment
is encoded once, and the ids are put together again. The ids equal those of
encoding the whole text.

Two kinds of cut would change how the tokenizer's own pattern splits a text, so
they are left out: after white space, where the pattern looks ahead, and before
an apostrophe that does not follow an ASCII letter or digit.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlens.llm.fragments import FragmentEncoder, tokenizer_json
from pairlens.llm.text import add_text_columns


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder(FragmentEncoder):
    """Cuts texts where no token can reach across, and turns ids back into text."""

    def __init__(self, spec: str):
        super().__init__(spec)
        letters = _byte_of_letter()
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        together = np.zeros(1 << 16, dtype=bool)
        for token, number in vocabulary.items():
            raw = token.encode() if token in added else bytes(letters[c] for c in token)
            self.tokens[number] = raw
            codes = np.frombuffer(raw, dtype=np.uint8).astype(np.uint16)
            together[codes[:-1] << 8 | codes[1:]] = True
        self.apart = ~together
        left, right = np.divmod(np.arange(1 << 16), 256)
        alnum = (left < 128) & np.array([chr(c & 127).isalnum() for c in left])
        self.apart &= (left > 32) & ((right != ord("'")) | alnum) & ((right < 0x80) | (right >= 0xC0))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        cut = self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # last bytes of wide white space follow one of these
        before = data[:-2]
        wide = (before == 0xC2) | (before == 0x80) | (before == 0x81) | (before == 0x9A)
        cut[1:] &= ~(wide & (data[1:-1] >= 0x80))
        return np.flatnonzero(cut) + 1

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> ByteEncoder:
    return ByteEncoder(spec)


def _encode(spec: str, texts: pa.Array):
    return [_encoder(spec).encode(texts)]


def _forget(spec: str) -> None:
    _encoder(spec).forget()


def _decode(spec: str, ids: pa.Array):
    decode = _encoder(spec).decode
    return [[decode(x) for x in ids.to_pylist()]]


def encode_texts(df: DataFrame, spec: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts get empty ids. Strings of special tokens inside a text get
    their special id, as in the tokenizer itself. ``spec`` is a tokenizer's JSON text.
    """
    return add_text_columns(df, text, partial(_encode, spec), [T.StructField(ids, T.BinaryType())], finish=partial(_forget, spec))


def decode_ids(df: DataFrame, spec: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that packed ids stand for, special tokens included; null ids give an empty text."""
    return add_text_columns(df, ids, partial(_decode, spec), [T.StructField(text, T.StringType())])


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), spec).drop("text")
    return decode_ids(encoded, spec).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, base: str) -> DataFrame:
    """Encodes and decodes every document with the byte-level vocabulary."""
    return token_digests(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_json("byte_bpe_50k.json"))
