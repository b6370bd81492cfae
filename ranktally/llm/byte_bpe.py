"""Byte-level BPE: texts to token ids and back.

Pre-tokenisation uses no regular expression.  Each code point becomes a
symbol (letter, digit, other, kinds of white space, apostrophe of a
contraction); a symbol acts as a function on the eight states of a small
automaton.  Those functions are closed under composition, which is
associative, so numpy scans thousands of blocks of text side by side and
stitches the blocks together afterwards.  Where the automaton opens a piece,
the text is cut; each distinct piece is merged once and kept in a cache.

Every token's end offset is kept with its id, so that any range of tokens
can be decoded without the tokens before it.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package
from .batches import text_pieces

# Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What a code point is to the automaton.
RESET, LETTER, DIGIT, OTHER, GLUED_SPACE, LONE_SPACE, SPACES, SHORT_ENDING, LONG_ENDING = range(9)

# States: what the next code point may continue.
OPEN, IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_SPACE, IN_SPACES, ENDING_1, ENDING_2 = range(8)

# Contraction endings after an apostrophe: one letter, or two.
SHORT = "stmd"
LONG = ("re", "ve", "ll")

CACHED_PIECES = 100_000
CACHED_LENGTH = 200
LONG_PIECE = 64
BLOCK = 256


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The state after ``symbol`` and whether it opens a new piece."""
    if symbol == RESET:
        return OPEN, True
    if symbol == LETTER and state in (ENDING_1, ENDING_2):
        return (OPEN if state == ENDING_1 else ENDING_1), False
    run = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHERS, SPACES: IN_SPACES}.get(symbol)
    if symbol in (SHORT_ENDING, LONG_ENDING):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ENDING_1 if symbol == SHORT_ENDING else ENDING_2), True
    if run is None:
        return (AFTER_SPACE if symbol == GLUED_SPACE else OPEN), True
    return run, not (state == run or (state == AFTER_SPACE and symbol != SPACES))


@functools.cache
def _automaton():
    """(function of each symbol, composition table, function x state -> state, state x symbol -> opens)."""
    identity = tuple(range(8))
    functions = {identity: 0}
    symbols = [tuple(_step(symbol, state)[0] for state in range(8)) for symbol in range(9)]
    waiting = [identity]
    while waiting:
        f = waiting.pop()
        for g in symbols:
            h = tuple(g[s] for s in f)
            if h not in functions:
                functions[h] = len(functions)
                waiting.append(h)
    ordered = list(functions)
    compose = np.array([[functions[tuple(g[s] for s in f)] for g in ordered] for f in ordered], np.uint16)
    opens = np.array([[_step(symbol, state)[1] for symbol in range(9)] for state in range(8)])
    return np.array([functions[g] for g in symbols], np.uint16), compose, np.array(ordered, np.uint8), opens


@functools.cache
def _classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = LETTER
        elif kind == "N":
            classes[code] = DIGIT
    classes[WHITE_SPACE] = SPACES
    return classes


def _symbols(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _classes()[codes]
    symbols[breaks] = RESET
    follower = np.append(symbols[1:], np.uint8(RESET))
    last_space = np.flatnonzero((symbols == SPACES) & (follower != SPACES) & (follower != RESET))
    symbols[last_space] = np.where(codes[last_space] == 0x20, GLUED_SPACE, LONE_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    after = np.append(codes, np.zeros(2, codes.dtype))
    one, two = after[marks + 1], after[marks + 2]
    symbols[marks[np.isin(one, [ord(c) for c in SHORT])]] = SHORT_ENDING
    for a, b in LONG:
        symbols[marks[(one == ord(a)) & (two == ord(b))]] = LONG_ENDING
    symbols[breaks] = RESET
    return symbols


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Offsets at which pieces start in ``codes``; texts are closed by the offsets in ``breaks``."""
    functions, compose, apply, opens = _automaton()
    symbols = _symbols(codes, breaks)
    blocks = -(-len(codes) // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint16)
    grid[:len(codes)] = functions[symbols]
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
    before = np.empty_like(grid)
    so_far = np.zeros(blocks, np.uint16)
    flat, width = compose.ravel(), np.uint16(len(compose))
    for row in range(BLOCK):
        before[row] = so_far
        so_far = flat[so_far * width + grid[row]]
    entry, state = np.empty(blocks, np.uint16), OPEN
    for block, total in enumerate(so_far.tolist()):
        entry[block] = state
        state = apply[total, state]
    states = apply.ravel()[before * np.uint16(8) + entry].T.ravel()[:len(codes)]
    return np.flatnonzero(opens.ravel()[states * np.uint8(9) + symbols])


class _Pieces(dict):
    """Token ids by piece, filled as pieces occur.

    When it is full it starts anew, but pieces that come up again are taken
    over from the full one, so frequent pieces are merged only once.  Very long
    pieces hardly come up again and aren't kept.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(piece) > CACHED_LENGTH:
            return merge_pairs(piece.encode(), self.ranks)
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece) or merge_pairs(piece.encode(), self.ranks)
        self[piece] = ids
        return ids


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Join the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
    if piece in ranks:
        return (ranks[piece],)
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    rank_of, none = ranks.get, len(ranks) + 1
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [rank_of(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = rank_of(parts[i - 1] + parts[i], none)
    return tuple([ranks[part] for part in parts])


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same with a heap, whose time grows little faster than the piece."""
    n = len(piece)
    end, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, left, stop = heapq.heappop(pairs)
        middle = end[left]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two was joined to another part meanwhile
        end[left], end[middle] = stop, 0
        if stop < n:
            previous[stop] = left
            if (rank := ranks.get(piece[left:end[stop]])) is not None:
                heapq.heappush(pairs, (rank, left, end[stop]))
        if (before := previous[left]) >= 0 and (rank := ranks.get(piece[before:stop])) is not None:
            heapq.heappush(pairs, (rank, before, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(ids)


class ByteBpe:
    """A vocabulary of byte strings with their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = _Pieces(ranks)
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def parse(cls, rank_file: bytes) -> ByteBpe:
        """Read lines of base64 token and rank."""
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in rows})

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        texts = list(texts)
        joined = "\n".join(texts) + "\n"
        breaks = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), breaks)
        closing = np.searchsorted(starts, breaks)
        offsets, out, first = starts.tolist(), [], 0
        for last in closing.tolist():
            cuts = offsets[first:last + 1]
            pieces = map(joined.__getitem__, map(slice, cuts, cuts[1:]))
            ids = list(itertools.chain.from_iterable(map(self.pieces.__getitem__, pieces)))
            out.append(np.array(ids, np.int32))
            first = last + 1
        return out

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset at which each token ends."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a run of tokens that end at ``ends``."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        at = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.bytes[at + np.arange(int(ends[0] - lengths[0]), int(ends[-1]))].tobytes()


_LOADED: dict[int, ByteBpe] = {}


def _loaded(rank_file) -> ByteBpe:
    """One vocabulary, with its cache of pieces, for all tasks of a Python worker."""
    if rank_file.value[0] not in _LOADED:
        _LOADED[rank_file.value[0]] = ByteBpe.parse(rank_file.value[1])
    return _LOADED[rank_file.value[0]]


def _shared(df: DataFrame, path: str):
    ship_package(df.sparkSession)
    with open(path, "rb") as f:
        data = f.read()
    return df.sparkSession.sparkContext.broadcast((hash(data), data))  # a vocabulary file: its size is fixed


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays) if arrays else [], kind))


def encode_texts(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: (key, token_ids, token_ends), one row per row of ``df``.

    ``ranks_path`` is a file of base64 tokens and ranks that the driver can
    read.  A null or empty text has no tokens.  Keys are passed through as
    they are, null and repeated ones included; other columns are ignored.
    """
    shared = _shared(df, ranks_path)
    rows = df.select(df[key].alias("key"), df[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared)
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                ids = bpe.encode((t or b"").decode("utf-8", "replace") for t in texts)
                ends = [bpe.ends(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, len(texts)), _lists(ids, pa.int32()), _lists(ends, pa.int32())],
                    names=["key", "token_ids", "token_ends"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, token_ids array<int>, token_ends array<int>").withColumnRenamed("key", key)


def decode_tokens(df: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` and ``token_ends`` of each row stand for.

    Takes what :func:`encode_texts` returns, or any run of a text's tokens
    with their ends.
    """
    shared = _shared(df, ranks_path)
    rows = df.select(df[key].alias("key"), "token_ids", "token_ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared)
        for batch in batches:
            ids, ends = batch.column("token_ids"), batch.column("token_ends")
            at = ids.offsets.to_numpy()
            id_values, end_values = ids.values.to_numpy(), ends.values.to_numpy()
            texts = [bpe.decode(id_values[a:b], end_values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["key", "token_ids", "token_ends", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, token_ids array<int>, token_ends array<int>, decoded binary") \
        .withColumnRenamed("key", key)
