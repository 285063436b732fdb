"""Byte-level BPE encoding and decoding as a tree reduction over a text's halves.

Encoded segments form a monoid: the empty text is its identity and
:meth:`TreeCodec.join` its associative operation.  A long text is halved until
each piece is small, the pieces are encoded on their own, and neighbours are
joined up the tree.  A join encodes again only a window around the cut.  The
window grows outwards until each edge lies where a white-space character
follows another character.  No match of the split pattern crosses such a place,
whatever surrounds it, so the ids outside the window are those of the whole
text.  Decoding concatenates the bytes of the id list's halves up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.llm.columns import map_columns

# How the vocabularies for byte-level BPE split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 14
FIRST_WINDOW = 32


@dataclass(frozen=True)
class Segment:
    """A piece of text with its token ids."""

    text: str
    ids: np.ndarray


class TreeCodec:
    """Encodes and decodes with one vocabulary of byte ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = max(1, leaf_chars)

    def leaf(self, text: str) -> Segment:
        return Segment(text, np.array(self.encoding.encode_ordinary(text), dtype="<u4"))

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text).ids

    def _encode(self, text: str) -> Segment:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        return self.join(self._encode(text[:middle]), self._encode(text[middle:]))

    def join(self, left: Segment, right: Segment) -> Segment:
        """The segment of ``left.text + right.text``."""
        if not left.text or not right.text:
            return left if left.text else right
        tail, head = _stable_tail(left.text), _stable_head(right.text)
        window = self.leaf(tail + head).ids
        kept = len(left.ids) - len(self.leaf(tail).ids)
        dropped = len(self.leaf(head).ids)
        return Segment(left.text + right.text, np.concatenate([left.ids[:kept], window, right.ids[dropped:]]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _is_edge(text: str, at: int) -> bool:
    """A blank after a character that no pattern engine counts as white space."""
    return text[at] in " \t\n\r" and not text[at - 1].isspace()


def _stable_tail(text: str) -> str:
    """The shortest end of ``text``, in doubling steps, that starts at a stable place."""
    size = FIRST_WINDOW
    while size < len(text):
        start = len(text) - size
        for at in range(start, len(text)):
            if at and _is_edge(text, at):
                return text[at:]
        size *= 2
    return text


def _stable_head(text: str) -> str:
    """The start of ``text`` up to its first stable place, looked for in doubling steps."""
    done, size = 1, FIRST_WINDOW
    while done < len(text):
        for at in range(done, min(size, len(text))):
            if _is_edge(text, at):
                return text[:at]
        done, size = size, 2 * size
    return text


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte ranks from the content of a file with one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _ship(spark: SparkSession, path: str) -> tuple[str, Broadcast]:
    with open(path, "rb") as file:
        content = file.read()
    return hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(read_ranks(content))


_CODECS: dict[tuple, TreeCodec] = {}


def _codec(version: str, ranks: Broadcast, pattern: str) -> TreeCodec:
    """One codec for each vocabulary in a Python worker, which serves many tasks."""
    key = (version, pattern)
    if key not in _CODECS:
        _CODECS[key] = TreeCodec(ranks.value, pattern)
    return _CODECS[key]


def encode_documents(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of every whole text.

    A null text counts as empty and gets an empty list.  Repeated rows each get
    their own result; other columns are ignored.
    """
    version, ranks = _ship(documents.sparkSession, ranks_path)

    def make():
        codec = _codec(version, ranks, pattern)
        return lambda c: {"doc_id": c["doc_id"], "ids": [codec.encode(t or "") for t in c["text"]]}

    return map_columns(documents.select("doc_id", "text"), "doc_id long, ids array<long>", make)


def round_trip(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, with_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` and
    ``restored``, whether the decoded bytes equal the text's.  ``with_ids`` adds the
    token ids themselves as ``ids``.  A null text counts as empty.
    """
    version, ranks = _ship(documents.sparkSession, ranks_path)

    def make():
        codec = _codec(version, ranks, pattern)

        def digests(columns: dict) -> dict:
            out = {"doc_id": columns["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "restored": [], "ids": []}
            for text in columns["text"]:
                ids = codec.encode(text or "")
                decoded = codec.decode(ids)
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
                out["restored"].append(decoded == (text or "").encode())
                if with_ids:
                    out["ids"].append(ids)
            return out

        return digests

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, restored boolean" + (", ids array<long>" if with_ids else "")
    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), schema, make)
