"""Byte-level BPE encoding and decoding of documents over Arrow batches.

A rank file (one ``base64(token bytes) rank`` pair per line) is turned into a
``tokenizers`` model once per Python worker. Byte-level models write every byte
as a printable character; the table below maps between the two, so that tokens
can be decoded to bytes even where a token ends inside a character.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text as tx
from strata.llm.frames import add_columns, read_documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text encoded or decoded at once.
SLICE_BYTES = 2 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_of(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: what is left of it with only earlier merges."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
        if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
            raise ValueError(f"no merge leads to token {token!r}")
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def load_tokenizers(path: str) -> tuple[object, object]:
    """(tokenizer, tokenizer of plain words) of a rank file.

    The second tokenizer takes words of letters only, for which the split pattern
    comes down to a cut at each space; it takes half the time.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = read_ranks(path)
    shown = byte_characters()
    text = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        tuple(text[part] for part in merge_of(token, rank, ranks))
        for token, rank in sorted(ranks.items(), key=lambda item: item[1])
        if len(token) > 1
    ]
    tokenizer = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            pre_tokenizers.Split(shown[0x20], "merged_with_next"),
        ]
    )
    return tokenizer, plain


#: White space other than the space itself.
OTHER_SPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace() and c != 0x20]


def has_wide_space(text: str) -> bool:
    """Whether a space begins or ends the text or has white space beside it."""
    if text[0] == " " or text[-1] == " " or "  " in text:
        return True
    return any(c in text and (c + " " in text or " " + c in text) for c in OTHER_SPACE)


def pieces(text: str) -> list[str]:
    """Cut a text at the single spaces between two words; ``" ".join`` undoes it.

    The split pattern starts a new match at each such space, so no token crosses
    one: pieces can be encoded one by one, and the codes of frequent ones kept.
    """
    parts = text.split(" ")
    if not has_wide_space(text):
        return parts
    found = [parts[0]]
    for part in parts[1:]:
        if part and not part[0].isspace() and found[-1] and not found[-1][-1].isspace():
            found.append(part)
        else:
            found[-1] += " " + part
    return found


class Codec:
    """Encodes texts piece by piece, keeping the codes of pieces seen, and decodes ids."""

    #: Pieces kept at most; beyond that the store starts anew, so a worker's memory is bounded.
    KEPT = 200_000

    def __init__(self, path: str):
        self.path = path
        ranks = read_ranks(path)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self.codes: dict[str, bytes] = {}
        self.length = np.array([len(token) for token in table])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(table), np.uint8)

    @cached_property
    def tokenizers(self) -> tuple[object, object]:
        """Built with the first text to encode, so workers that only decode do without their memory."""
        return load_tokenizers(self.path)

    @property
    def tokenizer(self) -> object:
        return self.tokenizers[0]

    @property
    def plain(self) -> object:
        return self.tokenizers[1]

    def ids(self, text: str, tokenizer: object = None) -> np.ndarray:
        code = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(code.ids, np.uint32)

    def _learn(self, new: list[str], tokenizer: object) -> None:
        """Encode pieces as one text; token lengths tell where each piece's ids end."""
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            ids = self.ids("".join([" " + piece for piece in some]), tokenizer)
            ends = np.cumsum([1 + len(piece.encode()) for piece in some])
            cuts = (4 * np.searchsorted(np.cumsum(self.length[ids]), ends) + 4).tolist()
            code = ids.tobytes()
            self.codes.update(zip(some, map(code.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        cut = [pieces(text) if text else [""] for text in texts]
        if len(self.codes) > self.KEPT:
            self.codes = {}
        new = set().union(*cut) - self.codes.keys() - {""}
        self._learn([piece for piece in new if piece.isalpha()], self.plain)
        mixed = [piece for piece in new if not piece.isalpha()]
        self._learn([piece for piece in mixed if piece.strip() == piece], self.tokenizer)
        for piece in mixed:
            if piece[-1].isspace():  # would run into the next piece
                self.codes[piece] = self.ids(" " + piece).tobytes()
        code = self.codes.__getitem__
        return [self.ids(parts[0]).tobytes() + b"".join(map(code, parts[1:])) for parts in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for; a character split over tokens comes out whole."""
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes()

    def characters(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of each token in characters of the text.

        Tokens that hold parts of one character all span that character.
        """
        data = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80)
        end = np.cumsum(self.length[ids])
        return character[end - self.length[ids]] - 1, character[end - 1]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, one for each Python worker."""
    return Codec(path)


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    for first, end, _ in tx.slices(column, SLICE_BYTES):
        yield first, end


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole text, as ``numpy.frombuffer(_, "<u4")`` reads them.

    A null or empty text has no ids. Other columns pass through, but one named
    ``token_ids`` is replaced. Every node must be able to open ``rank_file``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            texts = batch.column(text_column)
            for first, end in _slices(texts):
                ids = own.encode(texts.slice(first, end - first).to_pylist())
                yield tx.with_columns(batch.slice(first, end - first), {"token_ids": pa.array(ids, pa.binary())})

    return add_columns(docs, T.StructType([T.StructField("token_ids", T.BinaryType())]), run)


def decode_ids(rows: DataFrame, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded``: the bytes of ``token_ids`` (none for null); a column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            for first, end in _slices(batch.column("token_ids")):
                some = batch.slice(first, end - first)
                texts = [own.decode(np.frombuffer(ids or b"", "<u4")) for ids in some.column("token_ids").to_pylist()]
                yield tx.with_columns(some, {"decoded": pa.array(texts, pa.binary())})

    return add_columns(rows, T.StructType([T.StructField("decoded", T.BinaryType())]), run)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the text decoded from them, for every document."""
    ranks = default_ranks()
    rows = decode_ids(encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), ranks), ranks)
    return rows.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
