"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours that
together form a piece of the vocabulary, best score first and leftmost among equals.
Taking pairs from it and adding those that each merge brings about gives the pieces.
Characters without a piece become their UTF-8 bytes.

No merge crosses a place where no piece holds both neighbours, so the agenda runs on
the stretches between blanks.  Stretches seen before are looked up.  The new ones of a
batch are merged side by side, one step of each agenda at a time, and then compared with
what the sentencepiece library makes of them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from itertools import chain
from math import inf

import numpy as np
import sentencepiece
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from flowseq.llm.columns import map_columns

BLANK = "▁"
# Stretches that a worker keeps in each of its two tables, and their greatest length.
MAX_STORED = 200_000
MAX_STORED_CHARS = 64


class AgendaCodec:
    """Encodes and decodes with one vocabulary, given as the content of its model file.

    Supports vocabularies of the merge type with byte fallback that take texts as they
    are.  Others (unigram scores, own normalisation rules, user-defined or unused
    pieces) raise a ``ValueError``.
    """

    def __init__(self, content: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(content)
        kinds = model_format.ModelProto.SentencePiece
        normalizer = model.normalizer_spec
        plain = not (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces) and normalizer.escape_whitespaces
        if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or not plain:
            raise ValueError("Only merge-type vocabularies with byte fallback and without normalisation are supported.")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError("User-defined and unused pieces are not supported.")
        self.prefix = BLANK if normalizer.add_dummy_prefix else ""
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.numbers = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.agendas = _Agendas(self.costs, self.numbers)
        self.pattern = _stretch_pattern([p for p in self.costs if len(p) > 1])
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        normalizer.add_dummy_prefix = False
        self.stretch_library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        # Ids by stretch as packed 32-bit integers, which take little memory.
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Token ids of every text, and whether the library gives the same for all its stretches."""
        stretches = [self.pattern.findall(self.prefix + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self.recent) > MAX_STORED:
            self.recent, self.earlier = {}, self.recent
        needed = set().union(*stretches).difference(self.recent)
        self.recent.update((s, self.earlier[s]) for s in needed if s in self.earlier)
        new = [s for s in needed if s not in self.recent]
        merged = self._merge(new)
        self.recent.update(merged)
        expected = self.stretch_library.encode(new, num_threads=1)
        disputed = {s for s, ids in zip(new, expected) if struct.pack(f"<{len(ids)}i", *ids) != merged[s]}
        ids = [np.frombuffer(b"".join(map(self.recent.__getitem__, s)), "<i4").tolist() for s in stretches]
        agrees = [not disputed or disputed.isdisjoint(s) for s in stretches]
        for stretch in disputed.union(s for s in new if len(s) > MAX_STORED_CHARS):
            del self.recent[stretch]
        return ids, agrees

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)

    def _merge(self, stretches: list[str]) -> dict[str, bytes]:
        """Token ids of new stretches."""
        short = [s for s in stretches if len(s) <= MAX_STORED_CHARS]
        merged = dict(zip(short, self.agendas.run(short)))
        return {s: merged.get(s) or self._merge_alone(s) for s in stretches}

    def _merge_alone(self, stretch: str) -> bytes:
        ids = ([self.numbers[s]] if s in self.numbers else [self.bytes[b] for b in s.encode()] for s in _run_alone(stretch, self.costs))
        return np.fromiter(chain.from_iterable(ids), "<i4").tobytes()


class _Agendas:
    """Runs the agendas of many short stretches side by side, with symbols as numbers."""

    def __init__(self, costs: dict[str, float], ids: dict[str, int]):
        symbols = sorted(set(costs).union(*costs))
        numbers = {symbol: i for i, symbol in enumerate(symbols)}
        self.unknown = len(symbols)   # stands for characters that no piece has, and for pairs that are no piece
        self.costs = np.array([costs.get(symbol, inf) for symbol in symbols] + [inf])
        self.ids = np.array([ids.get(symbol, -1) for symbol in symbols] + [-1], "<i4")
        self.characters = np.full(0x110000, self.unknown, np.int64)
        singles = [symbol for symbol in symbols if len(symbol) == 1]
        self.characters[[ord(c) for c in singles]] = [numbers[c] for c in singles]
        pairs = sorted((numbers[p[:k]] * self.unknown + numbers[p[k:]], numbers[p])
                       for p in costs for k in range(1, len(p)) if p[:k] in numbers and p[k:] in numbers)
        self.pairs, self.joined = np.array(pairs + [(1 << 62, self.unknown)], np.int64).T.copy()

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that pairs make."""
        keys = np.where((left < self.unknown) & (right < self.unknown), left * self.unknown + right, -1)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], self.unknown)

    def run(self, stretches: list[str]) -> list[bytes | None]:
        """Token ids of every stretch after all its merges; None if a character has no piece."""
        text = "".join(stretches)
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(stretches)), np.fromiter(map(len, stretches), np.int64, len(stretches)))
        starts = np.arange(len(symbols))
        pairs = np.full(len(symbols), self.unknown)   # what each symbol makes with its right neighbour
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs[inner] = self._join(symbols[inner], symbols[inner + 1])
        final = [np.zeros((3, 0), np.int64)]
        while len(symbols):
            cost = self.costs[pairs]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(cost, first), np.diff(np.append(first, len(owner))))
            keep = best < inf
            final.append(np.stack([starts[~keep], symbols[~keep], owner[~keep]]))
            found = np.flatnonzero(keep & (cost == best))
            found = found[np.append(True, owner[found[1:]] != owner[found[:-1]])[:len(found)]]
            symbols[found] = pairs[found]
            keep[found + 1] = False
            merged = (np.cumsum(keep) - 1)[found]
            symbols, owner, starts, pairs = symbols[keep], owner[keep], starts[keep], pairs[keep]
            # Only pairs with a merged symbol are new to an agenda.
            left = np.concatenate([merged, merged[merged > 0] - 1])
            right = np.minimum(left + 1, len(symbols) - 1)
            beside = (right > left) & (owner[left] == owner[right])
            pairs[left] = np.where(beside, self._join(symbols[left], symbols[right]), self.unknown)
        starts, symbols, owner = np.concatenate(final, axis=1)
        order = np.argsort(starts)
        ids, owner = self.ids[symbols[order]], owner[order]
        packed, edges = ids.tobytes(), (4 * np.searchsorted(owner, np.arange(len(stretches) + 1))).tolist()
        found = [packed[a:b] for a, b in zip(edges, edges[1:])]
        for stretch in set(owner[ids < 0].tolist()):
            found[stretch] = None
        return found


def _run_alone(text: str, costs: dict[str, float]) -> list[str]:
    """The symbols of one stretch after all its merges, with the agenda as a heap."""
    ends = list(range(1, len(text) + 1))     # where the symbol that starts here ends; 0 once merged away
    before = list(range(-1, len(text) - 1))  # start of the symbol to the left
    agenda = [(cost, i - 1, i, i + 1) for i in range(1, len(text)) if (cost := costs.get(text[i - 1:i + 1])) is not None]
    heapq.heapify(agenda)

    def propose(left: int, right: int) -> None:
        cost = costs.get(text[left:ends[right]])
        if cost is not None:
            heapq.heappush(agenda, (cost, left, right, ends[right]))

    while agenda:
        _, left, right, end = heapq.heappop(agenda)
        if ends[left] != right or ends[right] != end:
            continue  # one of the two has grown or gone since
        ends[left], ends[right] = end, 0
        if end < len(text):
            before[end] = left
            propose(left, end)
        if left:
            propose(before[left], left)
    return [text[start:end] for start, end in enumerate(ends) if end]


def _stretch_pattern(longer: list[str]) -> re.Pattern:
    """Cuts a text before runs of blanks and around characters that never merge, as far as the longer pieces allow it."""
    if any(BLANK in piece.lstrip(BLANK) for piece in longer):
        return re.compile(r"(?s).+")
    alone = "".join(c for c in "\n\r\t0123456789" if not any(c in piece for piece in longer))
    return re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|[{alone}]" if alone else ""))


_CODECS: dict[str, AgendaCodec] = {}


def _codec(version: str, content: Broadcast) -> AgendaCodec:
    """One codec for each vocabulary in a Python worker, which serves many tasks."""
    if version not in _CODECS:
        _CODECS[version] = AgendaCodec(content.value)
    return _CODECS[version]


def _ship(spark: SparkSession, path: str) -> tuple[str, Broadcast]:
    with open(path, "rb") as file:
        content = file.read()
    return hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of every whole text, without begin or end ids.

    A null text counts as empty and gets an empty list.  Repeated rows each get their
    own result; other columns are ignored.
    """
    version, content = _ship(documents.sparkSession, model_path)

    def make():
        codec = _codec(version, content)
        return lambda c: {"doc_id": c["doc_id"], "ids": codec.encode([text or "" for text in c["text"]])[0]}

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id long, ids array<int>", make)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    version, content = _ship(encoded.sparkSession, model_path)

    def make():
        codec = _codec(version, content)
        return lambda c: {"doc_id": c["doc_id"], "text": [codec.decode(ids or []) for ids in c["ids"]]}

    return map_columns(encoded.select(F.col("doc_id").cast("long"), "ids"), "doc_id long, text string", make)


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded text in UTF-8) and ``agrees``, whether
    the sentencepiece library gives the same ids for every stretch of the text when its
    worker first meets it.  A null text counts as empty.
    """
    version, content = _ship(documents.sparkSession, model_path)

    def make():
        codec = _codec(version, content)
        names = [str(i) for i in range(codec.library.get_piece_size())]

        def digests(columns: dict) -> dict:
            ids, agrees = codec.encode([text or "" for text in columns["text"]])
            return {
                "doc_id": columns["doc_id"],
                "n_tokens": list(map(len, ids)),
                "ids_sha256": [hashlib.sha256(",".join(map(names.__getitem__, i)).encode()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids],
                "agrees": agrees,
            }

        return digests

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"
    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), schema, make)
