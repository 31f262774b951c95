"""Varied segmentation of texts with a SentencePiece merge model, and exact decoding.

A merge model joins the best-ranked neighbouring pieces first. Here each candidate merge is
skipped if a keyed hash of its place falls below the dropout rate, so a text gets other pieces
under another seed, the same pieces under the same seed, and always decodes to itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.arrays import Texts, mix, prefix_sums, range_hash, segment_ids, spread, text_blocks
from tallyframe.llm.word_memo import WordMemo

# Words over this many characters are merged one by one, shorter ones side by side.
SIDE_BY_SIDE = 48
_NONE = np.int64(1 << 62)
_U = np.uint64


class MergeModel:
    """Pieces of a SentencePiece merge model, and which neighbours join to which piece."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.char_ids = np.full(0x110000, -1, dtype=np.int32)
        merges = {}
        for piece, i in plain.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * n + right] = i
        # A space is written as the mark; the mark itself is spelled in bytes, so that it decodes to itself.
        self.char_ids[ord(" ")], self.char_ids[0x2581] = self.char_ids[0x2581], -1
        order = np.argsort([-model.get_score(i) for i in range(n)], kind="stable")
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[order] = np.arange(n)
        self.size = n
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.joined = np.array([merges[k] for k in self.pairs.tolist()], dtype=np.int32)
        texts = self._texts(pieces, plain)
        self.text_bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _texts(self, pieces: list[str], plain: dict[str, int]) -> list[bytes]:
        texts = [b""] * len(pieces)
        for piece, i in plain.items():
            texts[i] = piece.replace("▁", " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([b])
        return texts

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of neighbours joins to, or -1."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], -1)

    def segment(self, symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Merge the symbols of all words in place; symbols that were joined to their left become -2.

        ``keys`` hold a hash per word, from which the skipped merges follow.
        """
        short = np.diff(bounds) <= SIDE_BY_SIDE
        for word in np.flatnonzero(~short):
            part = slice(bounds[word], bounds[word + 1])
            symbols[part] = self._agenda(symbols[part], keys[word], dropout)
        places = spread(bounds[:-1][short], np.diff(bounds)[short])
        own = np.append(0, np.cumsum(np.diff(bounds)[short]))
        symbols[places] = self._side_by_side(symbols[places], own, keys[short], dropout)
        return symbols

    def _skipped(self, key: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
        place = (left.astype(np.uint64) << _U(42)) ^ (right.astype(np.uint64) << _U(21)) ^ end.astype(np.uint64)
        return mix(mix(place + _U(1)) ^ key) < _U(int(dropout * (1 << 63)) * 2)

    def _candidates(self, symbols, left, right, end, first, key, dropout) -> tuple[np.ndarray, np.ndarray]:
        """Joined piece and priority of pairs; places count from the word's first symbol."""
        piece = self.join(symbols[left], symbols[right])
        open_ = piece >= 0
        if dropout > 0:
            open_ &= ~self._skipped(key, left - first, right - first, end - first, dropout)
        return piece, np.where(open_, (self.rank[piece] << 24) | (left - first), _NONE)

    def _side_by_side(self, symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """One merge per word and round, the best-ranked and leftmost first."""
        n = len(symbols)
        if not n:
            return symbols
        word = segment_ids(bounds)
        first, last = bounds[:-1], bounds[1:]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        piece, score = np.full(n, -1, np.int32), np.full(n, _NONE)

        def weigh(at: np.ndarray) -> None:
            right = after[at]
            w = word[at]
            inside = (at >= first[w]) & (right < last[w])
            score[at[~inside]] = _NONE
            at, right, w = at[inside], right[inside], w[inside]
            piece[at], score[at] = self._candidates(symbols, at, right, after[right], first[w], keys[w], dropout)

        weigh(np.arange(n))
        while True:
            best = np.minimum.reduceat(score, first)
            at = (first + (best & 0xFFFFFF))[best < _NONE]
            if not len(at):
                return symbols
            gone = after[at]
            symbols[at], symbols[gone], score[gone] = piece[at], -2, _NONE
            after[at] = after[gone]
            inner = after[at] < n
            before[after[at][inner]] = at[inner]
            weigh(at)
            left = before[at]
            weigh(left[(left >= first[word[at]])])

    def _agenda(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """The same merges for one long word, from a heap of candidates."""
        n = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        left = np.arange(n - 1)
        piece, score = self._candidates(symbols, left, left + 1, left + 2, 0, key, dropout)
        heap = [(s, i, i + 1, i + 2, p) for s, i, p in zip(score.tolist(), left.tolist(), piece.tolist(), strict=True) if s < _NONE]
        heapq.heapify(heap)
        while heap:
            _, i, j, end, joined = heapq.heappop(heap)
            if symbols[i] == -2 or after[i] != j or symbols[j] == -2 or after[j] != end:
                continue
            symbols[i], symbols[j], after[i] = joined, -2, end
            if end < n:
                before[end] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < n:
                    one = np.array([a])
                    p, s = self._candidates(symbols, one, np.array([b]), np.array([after[b]]), 0, key, dropout)
                    if s[0] < _NONE:
                        heapq.heappush(heap, (int(s[0]), a, b, after[b], int(p[0])))
        return symbols

    def encode_words(self, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        ids = self.segment(self.char_ids[chars], bounds, keys, dropout)
        kept = np.flatnonzero(ids != -2)
        word, ids, chars = segment_ids(bounds)[kept], ids[kept], chars[kept]
        unknown = np.flatnonzero(ids == -1)
        if len(unknown):
            spelled = [chr(c).encode() for c in chars[unknown].tolist()]
            sizes = np.ones(len(ids), dtype=np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            places = spread((np.cumsum(sizes) - sizes)[unknown], sizes[unknown])
            ids, word = np.repeat(ids, sizes), np.repeat(word, sizes)
            ids[places] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.bincount(word, minlength=len(texts))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts with the space that encoding put before them, and their bounds."""
        sizes = np.diff(self.text_bounds)[ids]
        data = self.text_bytes[spread(self.text_bounds[ids], sizes)]
        return data, np.append(0, np.cumsum(sizes))[bounds]


def with_leading_space(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before each that is not empty, and their bounds."""
    filled = np.diff(texts.offsets) > 0
    return np.insert(texts.buf, texts.offsets[:-1][filled], 32), texts.offsets + np.append(0, np.cumsum(filled))


def encode_texts(model: MergeModel, memo: WordMemo, texts: Texts, seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and their bounds. No piece runs across the start of a gap, so words are encoded apart."""
    buf, bounds = with_leading_space(texts)
    cut = np.zeros(len(buf) + 1, dtype=bool)
    cut[:-1] = buf == 32
    cut[1:-1] &= buf[:-1] != 32
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    sums = prefix_sums(buf)
    keys = range_hash(sums, start, end)
    if dropout:
        # Every occurrence draws its own merges: by its text's content and its place in the text.
        text = np.searchsorted(bounds, start, "right") - 1
        whole = range_hash(sums, bounds[:-1], bounds[1:])[text]
        keys = mix(mix(whole + _U(seed)) + (start - bounds[text]).astype(np.uint64))

    def encode(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = buf.tobytes()
        new = [data[a:b].decode() for a, b in zip(start[places].tolist(), end[places].tolist(), strict=True)]
        return model.encode_words(new, keys[places], dropout)

    ids, length = encode(np.arange(len(start))) if dropout else memo.encode(keys, encode)
    return ids, np.append(0, np.cumsum(length))[np.searchsorted(start, bounds)]


@lru_cache(maxsize=2)
def _loaded(path: str, seed: int, dropout: float) -> tuple[MergeModel, WordMemo]:
    return MergeModel(path), WordMemo()


def segmented(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every document, one row per input row.

    Returns the id, ``ids``, ``n_ids``, ``n_bytes`` of the text and ``exact``: whether the ids
    decode to the text byte by byte. A null text has no pieces. Every occurrence of a word draws its own
    merges from the text's content and its place there; copies of a text are cut alike. Another
    ``seed`` gives other pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memo = _loaded(model_file, seed, dropout)
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, bounds = encode_texts(model, memo, texts, seed, dropout)
                data, ends = model.decode(ids, bounds)
                spaced, wanted = with_leading_space(texts)
                same = [np.array_equal(data[a:b], spaced[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], wanted[:-1], wanted[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first : texts.first + len(same)], pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(bounds)), pa.array(np.diff(texts.offsets)), pa.array(same, pa.bool_())],
                    ["id", "ids", "n_ids", "n_bytes", "exact"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids array<int>, n_ids long, n_bytes long, exact boolean").withColumnRenamed("id", id_col)
