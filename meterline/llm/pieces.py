"""SentencePiece encoding by one forward pass over the shared prefixes of distinct words.

A text is normalized and cut into marked words: spaces, written as marks, and what follows up
to the next mark. No piece reaches from one word into the next, so each distinct word is
encoded once. Sorted words form a trie in depth-first order: the forward states of the prefix
that a word shares with the one before are kept, and only the rest is computed.

The state of a prefix is the last piece of its best segmentation and that piece's start. With
a unigram model, best means the largest sum of scores (Viterbi). With a BPE model it is the
segmentation that merging would give, which extends a shorter prefix's segmentation by one
piece exactly if merging keeps the last two pieces apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile("▁+[^▁]*|[^▁]+")
_CACHED_WORDS = 200_000
_SLICE_BYTES = 1 << 20
_ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def _numbers(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str, merges: bool = True):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.merges = merges
        pieces = [(model.id_to_piece(i), i) for i in range(model.get_piece_size())]
        plain = [(p, i) for p, i in pieces if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {p: model.get_score(i) for p, i in plain}
        self.ids = {p: _numbers([i]) for p, i in plain}
        self.bytes = {int(p[3:5], 16): i for p, i in pieces if model.is_byte(i)}
        self.trie: dict = {}  # a node holds the next nodes by character, and its piece under ""
        for piece in self.scores:
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece
        self.apart = lru_cache(1 << 18)(self._apart)
        self.edges = lru_cache(None)(self._edge)
        self.whole = lru_cache(None)(lambda piece: len(self._merged(piece)) == 1)
        self.joined = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str, least: int = 1) -> list[str]:
        """The parts of ``text`` when no merge is left, or when only ``least`` parts are."""
        parts = list(text)
        while True:
            if len(parts) <= least:
                return parts
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]

    def _edge(self, piece: str, last: bool) -> list[tuple[str, float]]:
        """What stands at one end of ``piece`` while it is merged from single characters: each
        part, and the score of the merge that takes it up (minus infinity for the piece itself)."""
        if len(piece) == 1:
            return [(piece, -math.inf)]
        part = self._merged(piece, 2)[last]
        return [*self.edges(part, last)[:-1], (part, self.scores[piece]), (piece, -math.inf)]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces.

        It does unless some part at the end of ``left`` and one at the start of ``right`` stand
        side by side and score more together than the merges that take them up. Trained merges
        score less than the merges they build on, so the two ends change in order of score.
        """
        ends, starts, i, j = self.edges(left, True), self.edges(right, False), 0, 0
        while True:
            (a, up_a), (b, up_b) = ends[i], starts[j]
            both = self.scores.get(a + b)
            if both is not None and both > up_a and both >= up_b:
                return False
            if up_a == up_b == -math.inf:
                return True
            if up_a >= up_b:
                i += 1
            else:
                j += 1

    def _last(self, started: list[tuple[int, dict]], states: list[tuple]) -> tuple[int, str, float] | None:
        """Start, text and score of the last piece of the best segmentation that ends here.

        ``started`` holds the trie nodes that the text since each start leads to.
        """
        best = None
        for start, node in started:
            if "" not in node:
                continue
            piece = node[""]
            if not self.merges:
                score = states[start][1] + self.scores[piece]
                if best is None or score > best[2]:
                    best = start, piece, score
            elif (not start or self.apart(states[start][0], piece)) and self.whole(piece):
                return start, piece, 0.0
        return best

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its ids as 32-bit numbers, in sorted order.

        ``states`` holds for every prefix of the word at hand its last piece, score and ids, and
        the pieces that may still grow: their starts and their nodes in the trie of pieces.
        """
        trie, before = self.trie, ""
        states = [("", 0.0, b"", [(0, trie)])]
        for word in sorted(set(words)):
            end = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                end += 1
            del states[end + 1 :]
            for character in word[end:]:
                started = [(start, node[character]) for start, node in states[end][3] if character in node]
                start, piece, score = self._last(started, states) or (end, character, states[end][1] - 1e9)
                end += 1
                started.append((end, trie))
                states.append((piece, score, states[start][2] + (self.ids.get(piece) or self._unknown(piece)), started))
            yield word, states[end][2]
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of whole texts. Words also end where no piece holds both characters around a cut,
        which takes most punctuation off the words that are encoded and remembered."""
        cut = [None if t is None else _WORD.findall(self.model.normalize(t).replace(" ", "▁")) for t in texts]
        distinct = {w for words in cut if words for w in words}
        if len(self.known) + len(distinct) > _CACHED_WORDS:
            self.known = {}
        ends = {w: w[-1] for w in distinct.difference(self.known) if len(w) > 1 and w[-2:] not in self.joined}
        new = {w[:-1] if w in ends else w for w in distinct} | set(ends.values())
        self.known.update(self.segment(new.difference(self.known)))
        for word, end in ends.items():
            self.known[word] = self.known[word[:-1]] + self.known[end]
        return [None if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]

    def _unknown(self, character: str) -> bytes:
        return _numbers([self.bytes[b] for b in character.encode()] if self.bytes else [self.model.unk_id()])

    def decode(self, ids: Iterable[int] | None) -> str | None:
        return None if ids is None else self.model.decode(np.asarray(ids, np.int32).tolist())


@cache
def piece_encoder(path: str, merges: bool) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(path, merges)


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """The column in parts of about ``_SLICE_BYTES``, so that a part's words fit in memory."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())).to_numpy()
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=0)).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(column)]):
        if end > start:
            yield column.slice(start, end - start)


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text", into: str = "ids", decoded: str | None = None, merges: bool = True) -> DataFrame:
    """``docs`` with the piece ids of every whole text; ``merges`` tells a BPE from a unigram model.

    A null text has null ids, an empty one none. ``decoded`` names a further column for the text
    that the ids stand for, made in the same pass. Other columns pass through; those named like
    the new ones are replaced.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model, merges)
        for column in batches:
            parts = [pa.array([], _ENCODED)]
            for part in _slices(column):
                ids = encoder.encode(part.to_pylist())
                texts = [encoder.decode(i) for i in ids] if decoded else [None] * len(ids)
                parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())], fields=list(_ENCODED)))
            yield pa.concat_arrays(parts)

    found = docs.withColumn("_pieces", encode(text_column))
    found = found.withColumn(into, F.col("_pieces.ids"))
    return (found.withColumn(decoded, F.col("_pieces.decoded")) if decoded else found).drop("_pieces")


def decode_pieces(docs: DataFrame, model: str, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that ids stand for; null ids give null. Other columns pass through."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model, True)
        for column in batches:
            yield pa.array([encoder.decode(ids) for ids in column.to_pylist()], pa.string())

    return docs.withColumn(into, decode(ids_column))
