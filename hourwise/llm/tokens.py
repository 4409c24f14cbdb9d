"""Token ids in fixed-width binary files.

Documents are encoded, an end id is appended to each, and the ids are written in ascending order of
the documents' keys to one file per partition.  Each id takes as many bits as the largest id of the
vocabulary needs.

A file is: the magic bytes; blocks of `BLOCK_IDS` ids, each packed with the lowest bit first and
padded to whole bytes; the index, an array of little-endian 64-bit numbers with the first and the
last-plus-one id of each document and its key; and 40 bytes at the end: bits an id, ids a block,
number of ids, number of documents, and the index's offset.  As the width is fixed, block k starts at a
known offset, so a reader unpacks any range of ids with numpy and without reading the rest.

`write_tokens` returns a manifest with one row per file.  A task writes under a name of its own, and
only files of finished tasks reach the manifest, so retried and speculative tasks do no harm.

Defined results for unusual input: a null or empty text has the end id alone; repeated rows and keys
are written as often as they come, equal keys in the order of their texts; an empty table gives no file.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices
from hourwise.llm.storage import stored

MAGIC = b"TOKENID1"
BLOCK_IDS = 1 << 16
CACHED_PIECES = 500_000
TOGETHER = 256
# What the tokenizer and the split into pieces hold takes many times the size of the texts.
BATCH_BYTES = 1 << 20
MANIFEST = "path string, first_key long, n_docs long, n_ids long"

_encoders: dict[str, Callable[[list[str]], list[bytes]]] = {}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    if bits % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(each, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids in ``packed``."""
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = np.frombuffer(packed, np.uint8, count * bits // 8).reshape(count, -1)
    else:
        each = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")[:count * bits].reshape(count, bits)
        found = np.packbits(each, axis=1, bitorder="little")
        out[:, :found.shape[1]] = found
    return out.view("<u4").ravel()


def _encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids (as little-endian 32-bit numbers), kept per process."""
    if path in _encoders:
        return _encoders[path]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path) as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        _encoders[path] = encode
        return encode

    # A byte-level tokenizer never joins what a space before a non-space parts, so texts are encoded
    # piece by piece, each piece once as long as it is remembered.
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}
    spaced = np.zeros(1 + max(tokenizer.get_vocab(with_added_tokens=True).values()), bool)
    spaced[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.startswith("Ġ")]] = True

    def remember(pieces: list[str]) -> None:
        """Encode many pieces as one text; a token that begins with a space begins the next piece."""
        single = [p for p in pieces if " " in p]
        plain = [p for p in pieces if " " not in p]
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for group, ids in zip(groups, encode([" " + " ".join(group) for group in groups])):
            at = (4 * np.flatnonzero(spaced[np.frombuffer(ids, "<u4")])).tolist()
            if len(at) == len(group) and at[0] == 0:
                known.update(zip(group, map(ids.__getitem__, map(slice, at, [*at[1:], len(ids)]))))
            else:  # a piece holds one of the vocabulary's special tokens
                single += group
        known.update(zip(single, encode([" " + piece for piece in single])))

    uneven, parting = re.compile(r" (?:\s|$)"), re.compile(r" (?=\S)")

    def encode_pieces(texts: list[str]) -> list[bytes]:
        parts = [parting.split(t) if uneven.search(t) else t.split(" ") for t in texts]
        firsts = encode([p[0] for p in parts])
        if len(known) > CACHED_PIECES // 2:
            # Pieces that are used again come back from the older half, the others go with it.
            older.clear()
            older.update(known)
            known.clear()
        rest = [p[1:] for p in parts]
        new = set(chain.from_iterable(rest)).difference(known)
        again = new.intersection(older)
        known.update(zip(again, map(older.pop, again)))
        remember(list(new - again))
        return [first + b"".join(map(known.__getitem__, p)) for first, p in zip(firsts, rest)]

    _encoders[path] = encode_pieces
    return encode_pieces


def _vocabulary_bits(path: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    return max(end_id, *vocabulary.values()).bit_length()


def _encoded(batches: Iterator[pa.RecordBatch], encode: Callable[[list[str]], list[bytes]],
             end_id: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The keys of a few documents at a time, and their ids with the end id."""
    last = np.array([end_id], "<u4").tobytes()
    for batch in slices(batches, limit=BATCH_BYTES):
        yield batch.column("_key").to_numpy(), [ids + last for ids in encode([t or "" for t in batch.column("text").to_pylist()])]


class _Writer:
    """Packs ids block by block into an open file."""

    def __init__(self, file, bits: int):
        self.file, self.bits, self.rest, self.ids = file, bits, [], 0
        self.held = 0
        file.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= BLOCK_IDS:
            joined = np.concatenate(self.rest)
            whole = self.held - self.held % BLOCK_IDS
            for k in range(0, whole, BLOCK_IDS):
                self.file.write(pack(joined[k:k + BLOCK_IDS], self.bits))
            self.rest, self.held = [joined[whole:]], self.held - whole

    def end(self, index: np.ndarray) -> None:
        if self.held:
            self.file.write(pack(np.concatenate(self.rest), self.bits))
        at = self.file.tell()
        self.file.write(index.astype("<i8").tobytes())
        self.file.write(np.array([self.bits, BLOCK_IDS, self.ids, len(index), at], "<i8").tobytes())


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Write the ids of all ``docs`` below ``folder``; return the manifest.

    The manifest has ``path``, ``first_key``, ``n_docs``, ``n_ids`` and ``start``, the number of ids in
    all files before.  ``folder`` must be visible to all executors, and ``tokenizer`` is the path of
    a ``tokenizers`` file that each of them can open.
    """
    bits = _vocabulary_bits(tokenizer, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, index = None, []
        for keys, encoded in _encoded(batches, _encoder(tokenizer), end_id):
            if writer is None:
                files, path = pyarrow.fs.FileSystem.from_uri(folder)
                path = f"{path}/{uuid.uuid4().hex}.tokens"
                files.create_dir(os.path.dirname(path))
                writer = _Writer(files.open_output_stream(path), bits)
            ends = writer.ids + np.cumsum([len(x) // 4 for x in encoded])
            index.append(np.column_stack([np.r_[writer.ids, ends[:-1]], ends, keys]))
            writer.add(np.frombuffer(b"".join(encoded), "<u4"))
        if writer is not None:
            rows = np.concatenate(index)
            writer.end(rows)
            writer.file.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{os.path.basename(path)}", "first_key": int(rows[0, 2]),
                                               "n_docs": len(rows), "n_ids": writer.ids}])

    ordered = docs.select(F.col(key).cast("long").alias("_key"), "text").repartitionByRange("_key").sortWithinPartitions("_key", "text")
    written = stored(ordered.mapInArrow(run, MANIFEST), "token-files")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(file, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of an open token file, reading only the blocks that hold them."""
    bits, block, count, _, _ = _footer(file)
    end = min(end, count)
    if end <= start:
        return np.zeros(0, "<u4")
    first, size = start // block, block * bits // 8
    file.seek(len(MAGIC) + first * size)
    packed = file.read((end - first * block + 7) // 8 * bits)
    return unpack(packed, bits, end - first * block)[start - first * block:]


def _footer(file) -> list[int]:
    file.seek(file.size() - 40)
    return np.frombuffer(file.read(40), "<i8").tolist()


def read_tokens(manifest: DataFrame, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """One row per document of the files in ``manifest``: ``doc_id``, ``start``, ``n_tokens``, and its
    ``ids`` or, if ``digest`` is given, the ``digest`` of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            files, path = pyarrow.fs.FileSystem.from_uri(row["path"])
            with files.open_input_file(path) as file:
                _, _, _, n_docs, at = _footer(file)
                file.seek(at)
                index = np.frombuffer(file.read(24 * n_docs), "<i8").reshape(-1, 3)
                first = 0
                while first < n_docs:
                    # As many documents as fill a few blocks, one at least.
                    last = max(first + 1, int(np.searchsorted(index[:, 1], index[first, 0] + 4 * BLOCK_IDS, "right")))
                    part = index[first:last]
                    ids = read_ids(file, int(part[0, 0]), int(part[-1, 1]))
                    each = [ids[a:b] for a, b in part[:, :2] - part[0, 0]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[:, 2]), pa.array(part[:, 0] + row["start"]), pa.array(part[:, 1] - part[:, 0]),
                         pa.array([digest(x) for x in each], pa.int64()) if digest else pa.array(each, pa.list_(pa.int64()))],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    found = "digest long" if digest else "ids array<long>"
    files = manifest.repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(run, f"doc_id long, start long, n_tokens long, {found}")


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ``ids`` as little-endian 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
