"""Pack tokenized examples into sequences by vector bin packing.

A sequence has room for so many tokens, segments and loss-bearing tokens. The next
segment is the example whose needs point most in the direction of what is left: the
dot product of both, each as a share of its limit. When none fits as a whole, the
best one is cut and its rest waits for another sequence. A sequence that can't be
filled gives tokens back until a power of two remains, which needs no padding.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

#: Follows the last token of each document.
END_OF_TEXT = 1
#: Tokens that wait in a task for a fitting sequence before it starts to fill sequences.
WAITING_TOKENS = 1 << 18
#: Characters of the words whose tokens a task remembers, each word counted as 32 more.
CACHED_CHARACTERS = 24 << 20
OUTPUT_BYTES = 1 << 20
#: Words of Latin letters and common signs: each character in lower case is one character, and none combine.
PLAIN = re.compile("[\x01-\u012f\u0131-\u017f]+")
_LETTERS, _NUMBERS = (re.escape("".join(c for c in map(chr, range(0x180)) if category(c)[0] == kind)) for kind in "LN")
#: The vocabulary's words within a plain word in lower case.
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
WORD_END = "</w>"
#: A special token of the vocabulary, put between words that are encoded together.
MARK = "<|endoftext|>"
#: Python's own white space beside Unicode's.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def _bytes_by_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, the others in order from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokens(dict):
    """Packed token ids by word, for a vocabulary whose tokens never span white space; filled as words occur."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.mark = self.tokenizer.token_to_id(MARK)
        tokens = {token: i for token, i in self.tokenizer.get_vocab().items() if not token.startswith("<|")}
        self.final = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.final[[i for token, i in tokens.items() if token.endswith(WORD_END)]] = True
        # Merges are ranked by id, so words that end in a zero byte can go through the faster library.
        byte = _bytes_by_sign()
        ranks = {bytes(byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): i for token, i in tokens.items()}
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.size = 0

    def ids(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of a text; the strings of special tokens are ordinary text unless ``special``."""
        self.tokenizer.encode_special_tokens = not special
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go.

        Plain ones are made up of the parts that the vocabulary knows as words of their
        own, with the token that ends each; other words are told apart by a mark.
        """
        parts = {w: PARTS.findall(w.lower()) for w in words if PLAIN.fullmatch(w)}
        new = [w for w in set().union(*parts.values()) if w not in self]
        found = np.array(self.plain.encode_ordinary("\0".join([*new, ""])), "<u4")
        self._keep(new, found, np.flatnonzero(self.final[found]) + 1, 0)
        self.update((w, b"".join(map(self.__getitem__, own))) for w, own in parts.items())
        other = [w for w in words if w not in parts and "<|" not in w]
        if other:
            found = self.ids(MARK.join([*other, ""]), special=True)
            self._keep(other, found, np.flatnonzero(found == self.mark), 1)
        self.update((w, self.ids(w).tobytes()) for w in words if w not in parts and "<|" in w)
        self.size += sum(map(len, words)) + 32 * (len(words) + len(new))

    def _keep(self, words: list[str], found: np.ndarray, ends: np.ndarray, gap: int) -> None:
        packed, ends = found.tobytes(), ends * 4
        starts = [0, *(ends + 4 * gap).tolist()]
        self.update(zip(words, [packed[a:b] for a, b in zip(starts, ends.tolist())], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if self.size > CACHED_CHARACTERS:
            self.clear()
            self.size = 0
        parts, gaps = [], []
        for text in texts:
            if any(c in text for c in SEPARATORS):
                parts.append([self.ids(text).tobytes()])
                continue
            words = text.split()
            found = list(map(self.get, words))
            gaps += [(found, k, words[k]) for k, ids in enumerate(found) if ids is None]
            parts.append(found)
        self.learn(list({word for _, _, word in gaps}))
        for found, k, word in gaps:
            found[k] = self[word]
        return [b"".join(found) for found in parts]


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def tokenize(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the whole text's tokens and the end of text, as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the content of a tokenizer's file. Null and empty texts have the
    end alone. Every row is tokenized, repeated or not; other columns are ignored.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary)
        for batch in batches:
            start, texts, size = 0, [], 0
            for k, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > OUTPUT_BYTES or k + 1 == batch.num_rows:
                    packed = pa.array([ids + end for ids in words.encode(texts)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), packed], [id_col, "ids"])
                    start, texts, size = k + 1, [], 0

    rows = docs.select(id_col, F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Some of an example's tokens; ``losses[k]`` of the first ``k`` bear loss, all of them without it."""
    key: object
    whole: int
    start: int
    ids: bytes
    losses: np.ndarray | None

    def __len__(self) -> int:
        return len(self.ids) // 4

    def needs(self) -> tuple[int, int, int]:
        return len(self), 1, len(self) if self.losses is None else int(self.losses[-1] - self.losses[0])

    def fitting(self, room: np.ndarray) -> int:
        """How many of the first tokens fit."""
        if not room[1]:
            return 0
        most = room[2] if self.losses is None else np.searchsorted(self.losses, self.losses[0] + room[2], "right") - 1
        return int(min(len(self), room[0], most))

    def cut(self, k: int) -> tuple["Piece", "Piece"]:
        """The first ``k`` tokens and the rest."""
        losses = (None, None) if self.losses is None else (self.losses[:k + 1], self.losses[k:])
        return (Piece(self.key, self.whole, self.start, self.ids[:4 * k], losses[0]),
                Piece(self.key, self.whole, self.start + k, self.ids[4 * k:], losses[1]))


class Packer:
    """Pieces that wait for a sequence."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        if self.limits.min() < 1:
            raise ValueError("a sequence must have room for a token")
        self.pieces: list[Piece] = []
        self.needs = np.zeros((1024, 3))
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        """Let a piece wait, in parts that fit into an empty sequence."""
        while len(piece):
            part, piece = piece.cut(piece.fitting(self.limits))
            if len(self.pieces) == len(self.needs):
                self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)])
            self.needs[len(self.pieces)] = part.needs()
            self.pieces.append(part)
            self.tokens += len(part)

    def take(self, k: int) -> Piece:
        piece, last = self.pieces[k], self.pieces.pop()
        if k < len(self.pieces):
            self.pieces[k], self.needs[k] = last, self.needs[len(self.pieces)]
        self.tokens -= len(piece)
        return piece

    def sequence(self) -> list[Piece]:
        """Fill one sequence from the waiting pieces."""
        room, placed = self.limits.copy(), []
        while self.pieces and room[0] and room[1]:
            needs = self.needs[:len(self.pieces)]
            match = needs @ (room / self.limits**2)  # both as shares of the limits
            fits = (needs[:, 0] <= room[0]) & (needs[:, 2] <= room[2])
            best = int(np.where(fits, match, match - 4).argmax())  # a match is at most 3
            if not fits[best] and not self.pieces[best].fitting(room):
                break
            piece = self.take(best)
            piece, rest = piece.cut(piece.fitting(room))
            self.add(rest)
            room -= piece.needs()
            placed.append(piece)
        used = int(self.limits[0] - room[0])
        surplus = used - (1 << used.bit_length() - 1) if room[0] else 0
        while surplus:
            piece = placed.pop()
            kept, rest = piece.cut(max(0, len(piece) - surplus))
            surplus -= len(rest)
            self.add(rest)
            if len(kept):
                placed.append(kept)
        return placed


def pack(examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", loss_col: str | None = None) -> DataFrame:
    """Place every token of ``ids`` (packed as by ``tokenize``) in exactly one sequence.

    ``loss_col`` holds a byte for each token, 1 where it bears loss; without the column,
    or where it is null, all do. Returns a row for each segment: ``id_col``, ``start`` and
    ``length`` in its example, ``ids``, ``example_tokens``, ``loss_tokens``, ``sequence_id``
    and ``offset`` there. Sequences are full or as long as a power of two, so a full
    batch needs no padding if its limit is one too. Examples without tokens have no
    rows; repeated ones are packed like any other. Each task packs the rows it reads
    and holds about WAITING_TOKENS of them, so nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, rows, size = Packer(limits), TaskContext.get().partitionId() << 33, [], 0

        def filled(waiting: int) -> Iterator[pa.RecordBatch]:
            nonlocal number, rows, size
            while packer.tokens > waiting:
                offset = 0
                for piece in packer.sequence():
                    rows.append((piece.key, piece.start, len(piece), piece.ids, piece.whole, piece.needs()[2], number, offset))
                    offset += len(piece)
                number, size = number + 1, size + 4 * offset
                if size > OUTPUT_BYTES or not packer.tokens:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0

        for batch in batches:
            for k in range(batch.num_rows):
                ids = batch.column(1)[k].as_py() or b""
                mask = batch.column(2)[k].as_py()
                losses = None if mask is None else np.concatenate([[0], np.cumsum(np.frombuffer(mask, np.uint8) != 0)])
                if losses is not None and len(losses) != len(ids) // 4 + 1:
                    raise ValueError(f"{len(mask)} loss marks for {len(ids) // 4} tokens")
                packer.add(Piece(batch.column(0)[k].as_py(), len(ids) // 4, 0, ids, losses))
                yield from filled(WAITING_TOKENS)
        yield from filled(0)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [id_col, "start", "length", "ids", "example_tokens", "loss_tokens", "sequence_id", "offset"]
    key = examples.schema[id_col].dataType
    types = [to_arrow_type(key), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    loss = F.lit(None).cast("binary") if loss_col is None else F.col(loss_col)
    return examples.select(id_col, "ids", loss.alias("loss")).mapInArrow(
        run, f"`{id_col}` {key.simpleString()}, start long, length long, ids binary, example_tokens long, "
             "loss_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, as a checksum of each segment's tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    segments = pack(tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary))
    return segments.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                           F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
