"""Token-id files in patched frame-of-reference blocks.

A file holds the token ids of consecutive documents as one stream, cut into
blocks of ``BLOCK`` ids.  A block stores its minimum, packs the differences to
it in as many bits as ``COVERED`` of them need, and lists the larger ones as
exceptions with their positions.  After the blocks come the documents' ids and
lengths, the byte offset of every block, and a trailer, so a reader can
seek to any document:

    block    <u4 count, u4 minimum, u4 width, u4 exceptions>
             packed low bits, u4 exception positions, u4 exception high bits
    index    i8 document ids, u4 document lengths, u8 block offsets
    trailer  <u8 documents, u8 blocks, 8 bytes magic>

If a document has no id, its id is written as 0, the index ends with one byte per
document that is 1 where the id is missing, and the magic is another.  All numbers are little-endian.  Every part is followed by one newline byte.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.llm.binary_files import read_whole_files, write_parts
from patentlens.llm.common import WordMemory, saved, slices

BLOCK = 8192
COVERED = 0.98
MAGIC = b"PFORIDS1"
MAGIC_MISSING = b"PFORIDN1"
END_ID = 2
# Latin letters with and without marks.
LATIN = range(0x41, 0x180)
# Texts whose words are looked up together, and words that are remembered.
ENCODED_TEXTS = 4096
REMEMBERED_WORDS = 600_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at least one unsigned 32-bit id."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    bits = np.frexp(rest.astype(np.float64))[1]
    width = int(np.searchsorted(np.cumsum(np.bincount(bits, minlength=33)), COVERED * len(ids)))
    outliers = np.flatnonzero(bits > width).astype("<u4")
    planes = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return b"".join((
        struct.pack("<4I", len(ids), low, width, len(outliers)),
        np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        outliers.tobytes(),
        (rest[outliers] >> np.uint32(width) if width < 32 else rest[outliers]).astype("<u4").tobytes(),
    ))


def unpack_block(data: memoryview, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    count, low, width, exceptions = struct.unpack_from("<4I", data, at)
    at += 16
    size = -(-count * width // 8)
    packed = np.frombuffer(data, np.uint8, size, at)
    planes = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :width] = planes
    ids = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel().copy()
    places = np.frombuffer(data, "<u4", exceptions, at + size)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 4 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


def file_parts(documents: Iterable[tuple[int | None, np.ndarray]]) -> Iterator[bytes]:
    """The parts of one file, to be written in order with a newline after each."""
    ids: list[int | None] = []
    lengths: list[int] = []
    offsets: list[int] = []
    held: list[np.ndarray] = []
    waiting = at = 0
    for doc_id, tokens in documents:
        ids.append(doc_id)
        lengths.append(len(tokens))
        held.append(tokens)
        waiting += len(tokens)
        if waiting >= BLOCK:
            stream = np.concatenate(held)
            full = waiting - waiting % BLOCK
            for start in range(0, full, BLOCK):
                part = pack_block(stream[start : start + BLOCK])
                offsets.append(at)
                at += len(part) + 1
                yield part
            held, waiting = [stream[full:]], waiting - full
    if waiting:
        offsets.append(at)
        yield pack_block(np.concatenate(held))
    if ids:
        missing = bytes(i is None for i in ids) if None in ids else b""
        known = np.array([i or 0 for i in ids], "<i8")
        yield known.tobytes() + np.array(lengths, "<u4").tobytes() + np.array(offsets, "<u8").tobytes() + missing
        yield struct.pack("<2Q", len(ids), len(offsets)) + (MAGIC_MISSING if missing else MAGIC)


def file_documents(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id, None if missing, and tokens; an error if the file is not whole."""
    data = memoryview(content)
    end = len(data) - 25
    magic = bytes(data[end + 16 : end + 24]) if end >= 0 else b""
    if magic not in (MAGIC, MAGIC_MISSING):
        raise ValueError("not a whole token file")
    documents, blocks = struct.unpack_from("<2Q", data, end)
    flags = documents if magic == MAGIC_MISSING else 0
    at = end - 1 - flags - 12 * documents - 8 * blocks
    ids = np.frombuffer(data, "<i8", documents, at).tolist()
    if flags:
        ids = [None if missing else i for i, missing in zip(ids, data[end - 1 - flags : end - 1])]
    lengths = np.frombuffer(data, "<u4", documents, at + 8 * documents)
    offsets = np.frombuffer(data, "<u8", blocks, at + 12 * documents)
    rest, block = np.empty(0, np.uint32), 0
    for doc_id, length in zip(ids, lengths.tolist()):
        pieces, missing = [rest[:length]], length - len(rest)
        rest = rest[length:]
        while missing > 0:
            found = unpack_block(data, int(offsets[block]))
            block += 1
            pieces.append(found[:missing])
            rest, missing = found[missing:], missing - len(found)
        yield doc_id, pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


class Encoder:
    """Encodes texts with the tokenizers library, word by word.

    The tokenizer must drop white space, as those with word ends do: its ids for
    a text are then those of the text's words.  Words seen before are not encoded
    again, nor are words that differ from them in case or in a last full stop or
    comma only, if the tokenizer makes nothing of that but one more id.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = WordMemory(self._encode_words, REMEMBERED_WORDS)
        self.letters = self._letters()
        self.plain = f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"[^\s\S]"
        self.is_plain = re.compile(self.plain).fullmatch
        self.ends = pa.array([b"", *map(self._merge, ".,")], pa.large_binary())

    def _letters(self) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter before it merges.

        Empty unless it treats words of these letters, and a full stop or comma
        after them, as nothing but their characters in a row.  Only letters that
        it does not tell from their lower case are taken.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return {}

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        alphabet = [chr(i) for i in LATIN if chr(i).isalpha()]
        lower = pc.utf8_lower(pa.array(alphabet)).to_pylist()
        letters = {ord(c): made[0] for c, low in zip(alphabet, lower) if low in alphabet and len(made := pieces(c)) == 1 and made == pieces(low)}
        word = "".join(map(chr, letters))
        if any(chr(i).islower() and i < 128 and made != chr(i) for i, made in letters.items()):
            return {}
        return letters if all(pieces(word + end) == ["".join(letters.values()), end] for end in ".,") else {}

    def _merge(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of Latin letters go straight to the merges; the others need the whole tokenizer."""
        plain = list(map(self.is_plain, words))
        others = [word for word, letters in zip(words, plain) if not letters]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else ())
        out = []
        for word, letters in zip(words, plain):
            if letters:  # lower-case ASCII letters stay as they are
                out.append(self._merge(word if word.isascii() else word.translate(self.letters)))
            else:
                out.append(array("I", next(encoded).ids).tobytes())
        return out

    def _distinct(self, words: pa.Array) -> pa.Array:
        """The ids of each of some different words."""
        plain = pc.match_substring_regex(words, f"^{self.plain}[.,]?$") if self.letters else pa.array(np.zeros(len(words), bool))
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, ".,")), words).dictionary_encode()
        found = pa.array(self.words.values(stems.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        end = pc.if_else(pc.ends_with(words, "."), 1, pc.if_else(pc.ends_with(words, ","), 2, 0))
        return pc.binary_join_element_wise(found.take(stems.indices), self.ends.take(pc.if_else(plain, end, 0)), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text; NULL counts as empty."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        each = words.flatten().dictionary_encode()
        ids = self._distinct(each.dictionary).take(each.indices)
        sizes = pc.binary_length(ids).to_numpy() // 4
        stream = np.frombuffer(ids.buffers()[2] or b"", "<u4", int(sizes.sum()))
        last = np.cumsum(pc.list_value_length(words).to_numpy())
        return np.split(stream, np.append(0, np.cumsum(sizes))[last[:-1]])


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = Encoder(tokenizer_json)
    return _encoders[tokenizer_json]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, text_col: str = "text", id_col: str = "doc_id", end_id: int = END_ID
) -> None:
    """Tokenize whole texts and write them in ascending id order.

    ``tokenizer_json`` is the content of a tokenizers file.  Every document,
    empty and NULL texts too, ends with ``end_id``.  Documents without an id
    come first; repeated ids follow each other.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _encoder(tokenizer_json)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in slices(batches, ENCODED_TEXTS):
                for doc_id, ids in zip(batch.column(0).to_pylist(), made.encode(batch.column(1))):
                    yield doc_id, np.append(ids, np.uint32(end_id))

        for part in file_parts(documents()):
            yield pa.record_batch([pa.array([part], pa.binary())], ["part"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # As many files as the scan has splits, so that their size follows Spark's split size.
    # Documents without an id are spread by their text.
    spread = F.when(F.col("id").isNull(), F.xxhash64("text"))
    ordered = chosen.repartitionByRange(max(1, chosen.rdd.getNumPartitions()), "id", spread).sortWithinPartitions("id")
    write_parts(ordered.mapInArrow(pack, "part binary"), folder, "\n", ".pfor")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, doc_id, place, n_tokens, ids`` of every document.

    ``place`` is where its ids start in the file and ``ids`` holds them as
    little-endian unsigned 32-bit integers.  A damaged file is an error.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            path, start, rows = batch.column(0)[0].as_py(), 0, []
            for doc_id, ids in file_documents(batch.column(1)[0].as_py()):
                rows.append((path, doc_id, start, len(ids), ids.tobytes()))
                start += len(ids)
                if len(rows) == 256:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                    rows = []
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    schema = pa.schema({"path": pa.string(), "doc_id": pa.int64(), "place": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()})
    return read_whole_files(spark, folder).mapInArrow(unpack, "path string, doc_id long, place long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Replace ``path, place`` by ``start``, the number of ids of all earlier documents."""
    documents = saved(documents)
    files = documents.groupBy("path").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    # One row per file.
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return documents.join(starts, "path").withColumn("start", F.col("before") + F.col("place")).drop("path", "place", "before")
