"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths). Pieces are placed in order of falling length, each into
the open sequence that it fits under every capacity and that then has the
smallest weighted norm of what is left.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import slices
from blotter.session import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_GROUP = 20_000
CACHED_WORDS = 600_000
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembered by word.

    For tokenizers that never join text across white space. Where the
    tokenizer also lower-cases and splits letters from other characters, plain
    words skip those steps and go straight to its model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [x.get("pattern", {}).get("Regex", "") for x in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.plain = steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2 and r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in splits[0]
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.bodies: dict[str, bytes] = {}
        # Byte-level models name byte b by itself if printable, else by 256 and up.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.names = {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _body(self, body: str) -> bytes:
        ids = self.bodies.get(body)
        if ids is None:
            text = body if body.isascii() else body.encode().decode("latin-1").translate(self.names)
            ids = self.bodies[body] = _packed([t.id for t in self.model.tokenize(text)])
        return ids

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known, self.bodies = {}, {}
        rest = []
        for word in words:
            plain = self.plain and _PLAIN_WORD.fullmatch(word)
            if plain:
                body, marks = plain.groups()
                if marks and marks not in self.bodies:
                    self.bodies[marks] = self._encode([marks])[0]
                self.known[word] = self._body(body.lower()) + (self.bodies[marks] if marks else b"")
            else:
                rest.append(word)
        self.known.update(zip(rest, self._encode(rest)))

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python only
            return self._encode([text])[0]
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
            if not self.known.keys() >= set(words):  # the memory was emptied
                self._learn(set(words))
        return b"".join(map(self.known.__getitem__, words))


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int) -> Iterator[pa.RecordBatch]:
    encode = WordTokenizer(tokenizer).encode
    end = _packed([END_ID])
    for batch in slices(batches, "text"):
        out = []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = encode(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                out.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        row, *rest = (np.array(x, np.int64) for x in zip(*out))
        names = ["id", "piece", "start", "length", "ids_crc32"]
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), *map(pa.array, rest)], names)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``capacity``: tokens, documents, cost."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, name = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    scale, used, made = weights / capacity**2, 0, 0
    least = lengths.min()
    need_least = np.array([least, 1, least**2])
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        rest = left[:used] - need
        norm = np.where((rest >= 0).all(1), rest**2 @ scale, np.inf)
        at = int(norm.argmin()) if used else 0
        if not used or norm[at] == np.inf:
            at, used = used, used + 1
            left[at], name[at], made = capacity, made, made + 1
        bins[i], offsets[i] = name[at], capacity[0] - left[at, 0]
        left[at] -= need
        if (left[at] < need_least).any():  # nothing more fits: close it
            used -= 1
            left[at], name[at] = left[used], name[used]
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, max_documents: int = SEQUENCE_TOKENS,
    max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and place them in as few sequences as possible.

    ``tokenizer`` is the path of a word-based tokenizer file that executors can
    read. A document is its token ids and an end id. Only one longer than a
    sequence is cut; all its pieces but the last fill a sequence. Capacities
    default to what a full sequence can hold. Returns a row per piece: the id,
    ``piece``, ``start`` (ids before it in the document), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``, its gapless place there.

    Null and empty texts are one piece holding the end id. Missing and repeated
    ids are packed like any others. Other columns are ignored. Pieces are dealt
    at random into groups of about 20,000, each packed by one task; a group's
    last sequence may stay open, which costs under one in a thousand.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    cut = texts.mapInArrow(lambda x: _cut(x, tokenizer, sequence_tokens), schema.replace("piece int", "piece long"))
    pieces = stored(cut.withColumn("piece", F.col("piece").cast("int")).withColumn("row", F.monotonically_increasing_id()), "token-pieces")

    full = pieces.where(F.col("length") == sequence_tokens).withColumn("sequence_id", -F.col("row") - 1).withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.where(F.col("length") < sequence_tokens)
    groups = -(-rest.count() // PIECES_PER_GROUP) or 1
    capacity = np.array([sequence_tokens, max_documents, max_attention or sequence_tokens**2], float)

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["length"].to_numpy(), capacity, np.array(weights))
        return group[["row"]].assign(sequence_id=bins + key[0] * 2**32, offset=offsets)

    dealt = rest.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    placed = dealt.groupBy("group").applyInPandas(pack, "row long, sequence_id long, offset long")
    return full.unionByName(rest.join(placed, "row")).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    """The word-based tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
