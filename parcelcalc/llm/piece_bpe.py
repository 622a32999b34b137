"""SentencePiece BPE encoding that keeps the place of every piece in the original text.

A text is normalised first: at each place the longest prefix that the model's compiled
character map knows is replaced, and every normalised byte remembers the original byte
that it came from.  The pieces are merged on the normalised text, and their borders are
projected back, so each token has its span of original bytes.

No piece of a usual model continues over the beginning of a word, so words are encoded
alone and remembered.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import heapq
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelcalc.llm.texts import map_texts

#: Stands for a space in normalised texts and pieces.
SPACE = "▁"
#: Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

#: Encoded words that a worker remembers before it starts anew, and the length of short words, which are remembered.
REMEMBERED_WORDS = 1_000_000
SHORT = 64

NO_PAIR = float("inf")

#: Every byte that belongs to no character is decoded as one replacement character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


class CharacterMap:
    """The compiled map: a double-array trie of byte strings, and their replacements.

    A unit of the trie holds the label of its byte, whether a key ends there, and the
    distance to its children.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest key that ``text`` has at a place."""
        if not self.units:
            return None
        found, node = None, _children(self.units[0])
        for place in range(at, len(text)):
            node ^= text[place]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= _children(unit)
            if unit & 0x100:
                found = self.units[node] & 0x7FFFFFFF, place + 1 - at
        if found is None:
            return None
        begin, length = found
        return self.replacements[begin : self.replacements.index(0, begin)], length


def _children(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class Tokens(dict):
    """Packed tokens of every piece: each has its id and its length in normalised bytes."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        super().__init__({p: struct.pack("<2I", i, len(p.encode())) for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL})
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}

    def __missing__(self, character: str) -> bytes:
        """A character that is no piece has a token for each byte; the last stands for the whole character."""
        own = character.encode()
        return b"".join(struct.pack("<2I", self.bytes[b], len(own) * (i == len(own) - 1)) for i, b in enumerate(own))


class PieceBpe:
    """Encoder and decoder for the content of a SentencePiece model file of the BPE kind."""

    def __init__(self, model: bytes):
        pieces, settings = [], {2: {}, 3: {}}
        for number, value in message(model):
            if number == 1:
                piece = dict(message(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number in settings:
                settings[number].update(message(value))
        trainer, normalizer = settings[2], settings[3]
        if trainer.get(3, 1) != 2 or trainer.get(24) or not trainer.get(35) or not normalizer.get(5, 1) or {k for _, _, k in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback and without symbols of their own are supported")
        self.map = CharacterMap(normalizer.get(2, b""))
        self.dummy_prefix, self.single_spaces = bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
        self.tokens = Tokens(pieces)
        #: The pair with the highest score is merged first.
        self.rank_of = {p: -score for p, score, kind in pieces if kind == NORMAL}.get
        self.surfaces = [self._surface(piece, kind, trainer) for piece, _, kind in pieces]
        self.decimals = [str(i) for i in range(len(pieces))]
        self.spaced = {i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL and p.startswith(SPACE)}
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.tokens)
        self.words = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _surface(piece: str, kind: int, trainer: dict) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == NORMAL:
            return piece.replace(SPACE, " ").encode()
        return trainer.get(44, " ⁇ ".encode()) if kind == UNKNOWN else b""

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place of the original byte."""
        if not text:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not self.single_spaces:
            source = np.frombuffer(text.encode(), np.uint8)
            places = np.repeat(np.arange(len(source)), 1 + 2 * (source == 32))
            prefix = [0] * 3 * self.dummy_prefix
            return SPACE * self.dummy_prefix + text.replace(" ", SPACE), np.concatenate([prefix, places, [len(source)]]).astype(np.int64)
        return self._mapped(text.encode())

    def _mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        space = SPACE.encode()
        parts, places, at, after_space = [], [], 0, self.single_spaces
        while at < len(source):
            found = self.map.longest(source, at)
            if found is None:
                lead = source[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = source[at : at + length], length
            new, length = found
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not parts and self.dummy_prefix:
                    parts.append(space)
                    places += [at] * 3
                after_space = self.single_spaces and new.endswith(b" ")
                new = new.replace(b" ", space)
                parts.append(new)
                places += [at] * len(new)
            at += length
        whole = b"".join(parts)
        while self.single_spaces and whole.endswith(space):
            whole = whole[:-3]
            at = places[len(whole)]
        return whole.decode(), np.array([*places[: len(whole)], at], np.int64)

    def _short(self, word: str) -> list[str]:
        """Pieces of a short word, found by looking through all pairs for every merge."""
        rank_of = self.rank_of
        parts = list(word)
        pairs = [rank_of(word[i : i + 2], NO_PAIR) for i in range(len(parts) - 1)]
        while pairs and (best := min(pairs)) < NO_PAIR:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], NO_PAIR)
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], NO_PAIR)
        return parts

    def _long(self, word: str) -> list[str]:
        """The same for words of any length, with the pairs in a heap."""
        rank_of = self.rank_of
        parts = list(word)
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        # Best pairs first, the leftmost of equal ones; the length tells whether a pair is still there.
        pairs = [(rank, i, 2) for i in range(count - 1) if (rank := rank_of(word[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, left, length = heapq.heappop(pairs)
            right = after[left]
            if not parts[left] or right >= count or len(parts[left]) + len(parts[right]) != length:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = following = after[right]
            if following < count:
                before[following] = left
            for i, j in ((before[left], left), (left, following)):
                if i >= 0 and j < count and (rank := rank_of(joined := parts[i] + parts[j])) is not None:
                    heapq.heappush(pairs, (rank, i, len(joined)))
        return list(filter(None, parts))

    def _word(self, word: str) -> bytes:
        """Ids of a word's tokens, each followed by its length in normalised bytes."""
        short = len(word) <= SHORT
        found = b"".join(map(self.tokens.__getitem__, self._short(word) if short else self._long(word)))
        if short:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and the places in the UTF-8 text where the tokens begin and, last, where the text ends.

        Token ``i`` has the original bytes from place ``i`` to place ``i + 1``.
        """
        normal, places = self.normalised(text)
        known = self.known
        tokens = np.frombuffer(b"".join([known.get(w) or self._word(w) for w in self.words.findall(normal)]), "<u4").reshape(-1, 2)
        borders = np.zeros(len(tokens) + 1, np.int64)
        np.cumsum(tokens[:, 1], out=borders[1:])
        return tokens[:, 0], places[borders]

    def decode(self, ids: Iterable[int]) -> str:
        ids = list(ids)
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "each-byte")
        return text[1:] if self.dummy_prefix and ids and ids[0] in self.spaced else text


@functools.lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def encode_documents(docs: DataFrame, model_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``token_ids`` and ``borders`` of every whole text.

    Token ``i`` stands for the bytes of the UTF-8 text from ``borders[i]`` to
    ``borders[i + 1]``.  A NULL text counts as empty and has no tokens; repeated rows are
    encoded each.  The model file, whose size does not depend on the documents, is read
    once and sent to the executors.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(texts: list[str | None]) -> dict[str, list]:
        coder = _coder(model.value)
        ids, borders = zip(*(coder.encode(t or "") for t in texts), strict=True) if texts else ((), ())
        return {"token_ids": list(ids), "borders": list(borders)}

    return map_texts(docs, {"token_ids": pa.list_(pa.int32()), "borders": pa.list_(pa.int64())}, encode, keep)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    ``n_source_bytes`` is the length of the original text that the tokens' spans cover.
    The ids are decoded again in the same task; a NULL text counts as empty.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def digest(texts: list[str | None]) -> dict[str, list]:
        coder = _coder(model.value)
        columns: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "n_source_bytes": []}
        for text in texts:
            ids, borders = coder.encode(text or "")
            ids = ids.tolist()
            columns["n_tokens"].append(len(ids))
            columns["ids_sha256"].append(hashlib.sha256(",".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest())
            columns["decoded_sha256"].append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            columns["n_source_bytes"].append(int(borders[-1] - borders[0]))
        return columns

    return map_texts(docs, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "n_source_bytes": pa.int64()}, digest)
