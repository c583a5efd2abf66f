"""Byte-level BPE by dynamic programming over prefixes.

Any byte string has exactly one BPE encoding, and so has each of its prefixes. It is
enough to store the last token of every prefix: the encoding of a prefix is that token
after the encoding of what precedes it. A token may end a prefix only if it is compatible
with the last token before it, that is if BPE keeps the pair apart. Appending bytes extends
the table, and an edit recomputes it only from where the bytes changed. Pieces that are
only encoded need no table: of their prefixes, just those that the search reaches count."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are cut before encoding; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How many encoded pieces, and how many token pairs, a worker remembers at most; results don't depend on it.
REMEMBERED_PIECES = 500_000
#: Longer pieces are not remembered.
REMEMBERED_BYTES = 100
#: So many bytes tell how long a token may begin with them.
FIRST_BYTES = 4


@cache
def _cutter(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a split pattern. The standard library cuts three times as fast as ``regex``, but has to be told which characters
    are letters, numbers and white space; ``regex`` says it, so that both cut alike."""
    if pattern != SPLIT_PATTERN:
        return regex.compile(pattern).findall
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    letter, number, space = (
        "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in regex.findall(f"{kind}+", every)) for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    pattern = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")
    for kind, known in ((r"\p{L}", f"[{letter}]"), (r"\p{N}", f"[{number}]"), (r"\S", f"[^{space}]"), (r"\s", f"[{space}]")):
        pattern = pattern.replace(kind, known)
    return re.compile(pattern).findall


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Vocabulary:
    """Ranks of tokens, and which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.pairs: dict[int, bool] = {}
        #: The two tokens whose merge makes each longer token. One that merging never makes can only stand for a whole piece.
        self.halves = {token: parts for token in ranks if len(token) > 1 and len(parts := self.merge(token, 2)) == 2}
        self.usable = {token: rank for token, rank in ranks.items() if len(token) == 1 or token in self.halves}
        #: The longest other token that each one begins with: its rank and length.
        self.shorter: dict[int, tuple[int, int]] = {}
        #: The length of the longest token with the same first bytes.
        self.reach: dict[bytes, int] = {}
        for token, rank in self.usable.items():
            for end in range(len(token) - 1, 0, -1):
                if token[:end] in self.usable:
                    self.shorter[rank] = self.usable[token[:end]], end
                    break
            self.reach[token[:FIRST_BYTES]] = max(self.reach.get(token[:FIRST_BYTES], 0), len(token))

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """Plain BPE of a short string: join the pair of lowest rank, leftmost first, down to ``parts_left`` parts."""
        parts, never = [data[i : i + 1] for i in range(len(data))], len(self.ranks) * 2
        while len(parts) > parts_left:
            ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == never:
                break
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether BPE keeps two adjacent tokens apart.

        Undo their merges from the latest on. If at some point the parts that touch could
        have merged before the merge just undone, BPE would have joined them instead."""
        return self.apart(self.ranks[left], self.ranks[right])

    def apart(self, left: int, right: int) -> bool:
        """:meth:`compatible` for the ranks of two tokens."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PIECES:
                self.pairs.clear()
            known = self.pairs[pair] = self._stay_apart(self.tokens[left], self.tokens[right])
        return known

    def encode(self, data: bytes) -> list[int]:
        """Token ids of a whole piece: take the longest token that is compatible with the one before it, and step back where none is.

        Each prefix has only one encoding, so one that led nowhere is never tried again."""
        usable, shorter, reach, pairs = self.usable, self.shorter, self.reach, self.pairs
        at, size, ids, starts, nowhere = 0, len(data), [], [], set()
        while at < size:
            end = at + reach.get(data[at : at + FIRST_BYTES], FIRST_BYTES - 1)
            if end > size:
                end = size
            while end > at and data[at:end] not in usable:
                end -= 1
            rank, length = usable.get(data[at:end]), end - at
            while length and (at + length in nowhere or ids and not (pairs.get(ids[-1] << 32 | rank) or self.apart(ids[-1], rank))):
                rank, length = shorter.get(rank, (0, 0))
            if length:
                ids.append(rank)
                starts.append(at)
                at += length
            elif ids:
                nowhere.add(at)
                ids.pop()
                at = starts.pop()
            else:
                raise ValueError(f"the vocabulary has no tokens for {data!r}")
        return ids

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        ranks, before = self.ranks, float("inf")
        while True:
            if ranks.get(left + right, before) < before:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                before, left = ranks[left], self.halves[left][1]
            else:  # of equal merges the left one comes first, so an equal rank would have won here
                before, right = ranks[right] + 0.5, self.halves[right][0]


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def _last_token(self, end: int) -> bytes:
        words, data, last = self.vocabulary, self.data, self.last
        for start in range(max(0, end - words.longest), end):
            token = data[start:end]
            if token in words.usable and (not start or words.compatible(last[start], token)):
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored stays valid."""
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from start to end. The table is recomputed from
        ``start`` until it agrees with the old one over the length of the longest token;
        from there on both continue alike."""
        old, shift, longest = self.last, len(data) - (end - start), self.vocabulary.longest
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[: start + 1]
        alike = 0
        for at in range(start + 1, len(self.data) + 1):
            if alike >= longest:
                self.last += old[at - shift :]
                break
            self.last.append(self._last_token(at))
            same = at > start + len(data) and self.last[at] == old[at - shift]
            alike = alike + 1 if same else 0

    def encode(self) -> list[int]:
        """Token ids of the whole piece."""
        ids, end = [], len(self.data)
        while end:
            ids.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return ids[::-1]


class _Pieces(dict):
    """Decimal ids, comma-joined, of pieces of text; encodes those it has not met.

    When half of the room is taken, its pieces become the older ones; of these, only those that are met again stay."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.older = vocabulary, {}

    def __missing__(self, piece: str) -> str:
        ids = self.older.pop(piece, None)
        if ids is None:
            data, ranks = piece.encode(), self.vocabulary.ranks
            ids = str(ranks[data]) if data in ranks else ",".join(map(str, self.vocabulary.encode(data)))
            if len(data) > REMEMBERED_BYTES:
                return ids
        if len(self) >= REMEMBERED_PIECES // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Free the memory of all pieces and token pairs."""
        self.older = {}
        self.clear()
        self.vocabulary.pairs.clear()


class Encoder:
    """Encodes whole texts: cut by the split pattern, then piece by piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.cut = _cutter(pattern)
        self.vocabulary = Vocabulary(ranks)
        self.pieces = _Pieces(self.vocabulary)
        self.by_decimal = {str(rank): token for token, rank in ranks.items()}

    def encode_decimal(self, text: str) -> str:
        """The ids as decimals joined by commas."""
        return ",".join(map(self.pieces.__getitem__, self.cut(text)))

    def encode(self, text: str) -> list[int]:
        ids = self.encode_decimal(text)
        return list(map(int, ids.split(","))) if ids else []

    def decode_decimal(self, ids: str) -> bytes:
        return b"".join(map(self.by_decimal.__getitem__, ids.split(","))) if ids else b""

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@cache
def _encoder(lines: bytes) -> Encoder:
    return Encoder(parse_ranks(lines))


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_checked(text: Column, rank_lines: bytes) -> Column:
    """A struct of ``token_ids`` and ``round_trip``, whether decoding them gives the text back; null text has no tokens.

    Workers outlive their tasks, so each task forgets its pieces at the end."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_lines)
        for texts in batches:
            found, same = [], []
            for value in texts:
                text = value.as_py() or ""
                ids = encoder.encode(text)
                same.append(encoder.decode(ids) == text.encode())
                found.append(np.array(ids, np.int32))
            pa.default_memory_pool().release_unused()  # of the batch before, and of earlier tasks
            yield pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["token_ids", "round_trip"])
        encoder.pieces.forget()

    return F.arrow_udf(encode, "token_ids array<int>, round_trip boolean")(text)


def decode_ids(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that an array of token ids stands for; a null array stands for none."""

    def decode(rows: pa.Array) -> pa.Array:
        encoder = _encoder(rank_lines)
        return pa.array([encoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else b"" for ids in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def token_digests(docs: DataFrame, rank_lines: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by commas; ``decoded_sha256`` of the
    decoded bytes, which equals the digest of the text; ``round_trip`` says that it does.
    Null text is empty: no tokens. One row per input row; no row meets another, so there is no shuffle."""

    def digests(texts: pa.Array) -> pa.Array:
        encoder, n, ids, decoded, same = _encoder(rank_lines), [], [], [], []
        for value in texts:
            text = value.as_py() or ""
            joined = encoder.encode_decimal(text)
            data = encoder.decode_decimal(joined)
            n.append(joined.count(",") + 1 if joined else 0)
            ids.append(hashlib.sha256(joined.encode()).hexdigest())
            decoded.append(hashlib.sha256(data).hexdigest())
            same.append(data == text.encode())
        arrays = [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string()), pa.array(same, pa.bool_())]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256", "round_trip"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    found = F.arrow_udf(digests, kind)(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
