"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut by the vocabulary's split pattern, and each piece is encoded alone.
For a short piece, as nearly all words are, every merge looks through the ranks of
all pairs.  Over the byte positions of a longer piece stands a segment tree whose
leaves hold the rank of the pair that begins at the position; every inner node holds
the leftmost smallest rank below it.  The root names the next merge.  A merge changes
the pairs of two live neighbours and removes one position, so it costs three
logarithmic updates, and a piece of n bytes costs O(n log n) however long it is.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from parcelcalc.llm.texts import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker remembers before it starts anew, and the longest remembered piece in characters.
REMEMBERED_PIECES = 250_000
REMEMBERED_LENGTH = 64

#: Up to so many bytes, looking through all pairs is faster than keeping a tree of them.
SHORT = 64

NO_PAIR = 1 << 62


def merge_pieces(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    return merge_short(piece, ranks) if len(piece) <= SHORT else merge_long(piece, ranks)


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge by looking through the ranks of all pairs each time."""
    rank_of = ranks.get
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank_of(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < NO_PAIR:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(parts[i] + parts[i + 1], NO_PAIR)
        if i:
            pairs[i - 1] = rank_of(parts[i - 1] + parts[i], NO_PAIR)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge with the pairs in a tree."""
    count = len(piece)
    ends = list(range(1, count + 1))  # where the token that begins at a position ends
    starts = list(range(-1, count))  # where the token that ends at a position begins
    width = 1 << (count - 1).bit_length()
    # A node is rank * width + position, so the smaller node is the lower rank, then the leftmost.
    none = NO_PAIR * width
    rank_of = ranks.get
    tree = [none] * width
    tree += [rank_of(piece[i : i + 2], NO_PAIR) * width + i for i in range(count - 1)]
    tree += [none] * (2 * width - len(tree))
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] < none:
        start = tree[1] % width
        middle = ends[start]
        end = ends[middle]
        ends[start] = end
        starts[end] = start
        changed = [(middle, NO_PAIR), (start, rank_of(piece[start : ends[end]], NO_PAIR) if end < count else NO_PAIR)]
        if start:
            before = starts[start]
            changed.append((before, rank_of(piece[before:end], NO_PAIR)))
        for position, rank in changed:
            node = width + position
            tree[node] = rank * width + position
            while node > 1:
                left, right = tree[node], tree[node ^ 1]
                node >>= 1
                least = left if left < right else right
                if tree[node] == least:
                    break
                tree[node] = least
    ids, position = [], 0
    while position < count:
        ids.append(ranks[piece[position : ends[position]]])
        position = ends[position]
    return ids


class ByteBpe:
    """Encoder and decoder for the rank file's content (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = b"".join(i.to_bytes(4, "little") for i in merge_pieces(piece.encode(), self.ranks))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_PIECES:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        known = self.known
        return b"".join([known.get(p) or self._piece(p) for p in self.pieces.findall(text)])

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _coder(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``token_ids`` (binary: little-endian unsigned 32-bit ids) of every whole text.

    A NULL text counts as empty and gives no ids.  The vocabulary file, whose size does
    not depend on the documents, is read once and sent to the executors.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(texts: list[str | None]) -> dict[str, list]:
        coder = _coder(ranks.value, pattern)
        return {"token_ids": [coder.encode(t or "") for t in texts]}

    return map_texts(docs, {"token_ids": pa.binary()}, encode, keep)


def encoding_digests(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the bytes decoded from them.

    The ids are decoded again in the same task; a NULL text counts as empty.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def digest(texts: list[str | None]) -> dict[str, list]:
        coder = _coder(ranks.value, pattern)
        columns: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            ids = coder.encode(text or "")
            columns["n_tokens"].append(len(ids) // 4)
            columns["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            columns["decoded_sha256"].append(hashlib.sha256(coder.decode(memoryview(ids).cast("I"))).hexdigest())
        return columns

    return map_texts(docs, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}, digest)
