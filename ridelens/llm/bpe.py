"""Byte-level BPE encoding and decoding of whole texts, with pre-tokenisation by state scans.

The pieces are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found without a regular expression: code points become symbols, each symbol is a
function from state to state, and functions compose associatively.
"""

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Symbols of code points. A suffix letter ends a contraction such as 's; a first
#: letter begins the two that re, ve and ll have. A last blank is followed by a
#: character that isn't white space; an inner one by white space or the text's end.
LETTER, SUFFIX, FIRST, NUMBER, OTHER, APOSTROPHE, LAST_SPACE, LAST_BLANK, INNER_BLANK, EDGE = range(10)

#: States after a character: what the current piece is and may still take up.
FRESH, WORD, DIGITS, SIGNS, QUOTE, HALF, SPACE, BLANKS = range(8)

#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
CHUNK = 128
SLAB = 1 << 20
CACHED_PIECES = 1 << 18


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a piece starts at the character."""
    after, starts = np.zeros((10, 8), np.uint8), np.ones((10, 8), bool)
    joins = {LETTER: (WORD, SPACE), NUMBER: (DIGITS, SPACE), OTHER: (SIGNS, QUOTE, SPACE)}
    for symbol, kind, state in ((LETTER, LETTER, WORD), (SUFFIX, LETTER, WORD), (FIRST, LETTER, WORD),
                                (NUMBER, NUMBER, DIGITS), (OTHER, OTHER, SIGNS), (APOSTROPHE, OTHER, SIGNS)):
        after[symbol] = state
        starts[symbol, list(joins[kind])] = False
    for symbol in (LETTER, SUFFIX, FIRST):
        after[symbol, HALF], starts[symbol, HALF] = FRESH, False
    after[SUFFIX, QUOTE], starts[SUFFIX, QUOTE] = FRESH, False
    after[FIRST, QUOTE], starts[FIRST, QUOTE] = HALF, False
    after[APOSTROPHE, starts[APOSTROPHE]] = QUOTE
    after[LAST_SPACE], after[LAST_BLANK], after[EDGE] = SPACE, FRESH, FRESH
    after[INNER_BLANK], starts[INNER_BLANK, BLANKS] = BLANKS, False
    return after, starts


AFTER, STARTS = _tables()


def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions from state to state that texts can compose, and the number of each composition.

    The first ten are the symbols' own functions; row ``f``, column ``g`` of the
    second table is what ``f`` followed by ``g`` does.
    """
    known = [tuple(row) for row in AFTER.tolist()]
    numbers = {f: k for k, f in reversed(list(enumerate(known)))}
    for f in known:  # grows meanwhile
        for g in known[:len(AFTER)]:
            both = tuple(g[s] for s in f)
            if both not in numbers:
                numbers[both] = len(known)
                known.append(both)
    then = [[numbers[tuple(g[s] for s in f)] for g in known] for f in known]
    return np.array(known, np.uint8), np.array(then, np.uint8)


FUNCTIONS, THEN = _compositions()


@lru_cache(maxsize=1)
def _symbols_of_points() -> np.ndarray:
    """The symbol of every code point, as if each blank were an inner one and each r, v and l began a suffix.

    Which code points are letters and numbers is asked of the library whose
    splitting is to be matched, as it depends on the version of Unicode.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, symbol in (("L", LETTER), ("N", NUMBER)):
        finder = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}+", special_tokens={},
                                   mergeable_ranks={bytes([b]): b for b in range(256)})
        table[[ord(c) for c in finder.decode(finder.encode_ordinary(every))]] = symbol
    table[WHITE_SPACE] = INNER_BLANK
    table[[ord(c) for c in "stmd"]] = SUFFIX
    table[[ord(c) for c in "rvl"]] = FIRST
    table[ord("'")] = APOSTROPHE
    return table


def symbols(texts: list[str]) -> np.ndarray:
    """The symbols of all texts, each text followed by an EDGE."""
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    out = _symbols_of_points()[points]
    out[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = EDGE
    blanks = np.flatnonzero(out == INNER_BLANK)
    last = blanks[(out[blanks + 1] != INNER_BLANK) & (out[blanks + 1] != EDGE)]
    out[last] = np.where(points[last] == ord(" "), LAST_SPACE, LAST_BLANK)
    firsts = np.flatnonzero(out == FIRST)
    second = np.where(points[firsts] == ord("l"), ord("l"), ord("e"))
    out[firsts[points[firsts + 1] != second]] = LETTER
    return out


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where pieces start, by a blocked scan over the symbols' state functions.

    Every chunk's symbols are composed into one function, for all chunks at once;
    doubling steps compose those of the chunks before it into each chunk's entry
    state; a second pass then gives the state at each character.
    """
    found, state = [np.zeros(0, np.int64)], FRESH
    for at in range(0, len(codes), SLAB):
        slab = codes[at:at + SLAB]
        padded = np.full(-(-len(slab) // CHUNK) * CHUNK, EDGE, np.uint8)
        padded[:len(slab)] = slab
        steps = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
        maps = steps[0]
        for step in steps[1:]:
            maps = THEN[maps, step]
        reach = 1
        while reach < len(maps):
            maps = np.concatenate([maps[:reach], THEN[maps[:-reach], maps[reach:]]])
            reach *= 2
        states = np.append(np.uint8(state), FUNCTIONS[maps[:-1], state])
        starts = np.empty(steps.shape, bool)
        for k, step in enumerate(steps):
            starts[k] = STARTS[step, states]
            states = AFTER[step, states]
        found.append(at + np.flatnonzero(starts.T.ravel()[:len(slab)]))
        state = states[-1]
    return np.concatenate(found)


class Vocabulary(dict):
    """Token ids, packed as little-endian unsigned 32-bit numbers, by piece; filled as pieces occur."""

    def __init__(self, ranks: bytes):
        self.tokens = [base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line]
        ids = [int(line.split()[1]) for line in ranks.splitlines() if line]
        self.ranks = dict(zip(self.tokens, ids))
        self.pairs = {(self.ranks[t[:k]], self.ranks[t[k:]]): r for t, r in self.ranks.items()
                      for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        size = max(ids, default=-1) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[ids] = [len(t) for t in self.tokens]
        self.places = np.zeros(size, np.int64)
        self.places[ids] = np.cumsum([len(t) for t in self.tokens]) - self.lengths[ids]
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        ids = [self.ranks[raw]] if raw in self.ranks else self.merge(raw)
        packed = np.array(ids, "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = packed
        return packed

    def merge(self, raw: bytes) -> list[int]:
        """Join neighbours, lowest rank and leftmost first, until no pair is a token."""
        ids = [self.ranks[raw[k:k + 1]] for k in range(len(raw))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs = self.pairs
        queue = [(pairs[pair], k) for k, pair in enumerate(zip(ids, ids[1:])) if pair in pairs]
        heapify(queue)
        while queue:
            rank, k = heappop(queue)
            right = after[k]
            if right == len(ids) or pairs.get((ids[k], ids[right])) != rank:
                continue  # one of the two has been joined with another neighbour
            ids[k], ids[right] = rank, -1
            after[k] = following = after[right]
            if following < len(ids):
                before[following] = k
                if (joined := pairs.get((rank, ids[following]))) is not None:
                    heappush(queue, (joined, k))
            if before[k] >= 0 and (joined := pairs.get((ids[before[k]], rank))) is not None:
                heappush(queue, (joined, before[k]))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        joined = "\0".join([*texts, ""])
        starts = piece_starts(symbols(texts))
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        bounds = [0, *(np.searchsorted(starts, edges) + 1).tolist()]
        places = starts.tolist()
        for a, b in zip(bounds, bounds[1:]):  # the last start of each text is its edge
            yield b"".join([self[joined[i:j]] for i, j in zip(places[a:b - 1], places[a + 1:b])])

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token's bytes start in the text, and where the last ones end."""
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of the tokens, each put at its offset."""
        parts = []
        for k in range(0, len(ids), SLAB):
            own = ids[k:k + SLAB]
            lengths = self.lengths[own]
            shift = self.places[own] - offsets[k:k + len(own)]
            parts.append(self.bytes[np.arange(offsets[k], offsets[k + len(own)]) + np.repeat(shift, lengths)].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLAB bytes, or single longer ones, each with its first row.

    Only one run at a time is turned into strings, however large the batch is.
    """
    def run(a: int, b: int) -> tuple[int, list[str]]:
        return a, [t or "" for t in texts.slice(a, b - a).to_pylist()]

    start = size = 0
    for k, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + (length or 0) > SLAB:
            yield run(start, k)
            start, size = k, 0
        size += (length or 0) + 1
    if start < len(texts):
        yield run(start, len(texts))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Encode whole texts with the vocabulary of a rank file's content.

    Returns ``id_col``, ``ids`` (the token ids packed as little-endian unsigned
    32-bit numbers) and ``offsets`` (packed likewise with 64 bits: the byte at
    which each token starts, then the text's length in bytes) for every row. With
    ``decoded``, the ids are decoded again where they are, and ``decoded`` holds
    those bytes instead of the offsets. Null and empty texts have no ids. Repeated
    rows and rows without an id are encoded like any other; other columns are
    ignored.
    """
    last = "decoded" if decoded else "offsets"

    def run(batches):
        words = _vocabulary(ranks)
        for batch in batches:
            for start, texts in _blocks(batch.column(1)):
                packed = list(words.encode(texts))
                ids = [np.frombuffer(x, "<u4") for x in packed]
                offsets = [words.offsets(x) for x in ids]
                rest = [words.decode(*x) if decoded else x[1].astype("<i8").tobytes() for x in zip(ids, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(packed, pa.binary()), pa.array(rest, pa.binary())],
                    [id_col, "ids", last])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary, {last} binary")


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``decoded``, the UTF-8 bytes, of rows with packed ``ids``; null ids give null."""
    def run(batches):
        words = _vocabulary(ranks)
        for batch in batches:
            for k in range(batch.num_rows):
                packed = batch.column(1)[k].as_py()
                ids = np.frombuffer(packed or b"", "<u4")
                text = None if packed is None else words.decode(ids, words.offsets(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), pa.array([text], pa.binary())],
                                                 [id_col, "decoded"])

    return encoded.select(id_col, "ids").mapInArrow(
        run, f"`{id_col}` {encoded.schema[id_col].dataType.simpleString()}, decoded binary")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded bytes of all documents."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(docs, ranks, decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
