"""Cost-balanced packing of tokenized documents into fixed-length training sequences.

The attention cost of a piece of ``n`` tokens is estimated as
``linear * n + quadratic * n**2``. Every partition is packed as it streams, in
blocks of a bounded number of tokens, so nothing is shuffled and memory does
not depend on the input:

1. Each document's ids (with an end id) are cut at the sequence length; full
   pieces are sequences of their own.
2. The remainders are taken in descending length. Each goes to the sequence
   with the lowest cost so far among those with room for it.
3. A remainder that no sequence can hold whole is cut over the sequences with
   the most room. A block opens as few sequences as its tokens need, so at
   most one of them per block is padded.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from eventsieve.llm.corpus import releasing, text_bytes

#: Split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 1_000_000


@cache
def encoder(rank_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a file of base64 tokens and their ids.

    The tokens that the vocabulary adds to them, such as the end of a text, are in the JSON file of the same name, if any.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added: dict[str, int] = {}
    vocabulary = os.path.splitext(rank_file)[0] + ".json"
    if os.path.exists(vocabulary):
        with open(vocabulary, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@cache
def whole_encoder(rank_file: str) -> Tokenizer:
    """The same vocabulary as its JSON file has it: slower, but for any text."""
    return Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")


def token_ids(text: str, rank_file: str) -> list[int]:
    """The ids of a text; the vocabulary's added tokens count where a text holds them."""
    try:
        return encoder(rank_file).encode(text, allowed_special="all")
    except ValueError:  # the fast encoder gives up on runs of about a million spaces
        return whole_encoder(rank_file).encode(text, add_special_tokens=False).ids


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place pieces shorter than ``capacity``: (piece, start in it, length, sequence) in placing order."""
    count = -(-int(lengths.sum()) // capacity)
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            if fits.any():
                target, part = int(np.where(fits, cost, np.inf).argmin()), left
            else:
                target = int(room.argmax())
                part = int(room[target])
            placed.append((int(piece), start, part, target))
            room[target] -= part
            cost[target] += linear * part + quadratic * part * part
            start, left = start + part, left - part
    return placed


def pack_block(ids: list[np.ndarray], capacity: int, linear: float, quadratic: float) -> pd.DataFrame:
    """Pieces of one block of documents with their sequence (from 0) and offset in it."""
    rows: list[tuple[int, int, int, int]] = []
    sequence = 0
    rest = np.zeros(len(ids), dtype=np.int64)
    for doc, tokens in enumerate(ids):
        full = len(tokens) // capacity
        rows += [(doc, k * capacity, capacity, sequence + k) for k in range(full)]
        sequence += full
        rest[doc] = len(tokens) - full * capacity
    for doc, start, length, target in balance(rest, capacity, linear, quadratic):
        rows.append((doc, len(ids[doc]) - int(rest[doc]) + start, length, sequence + target))
    pieces = pd.DataFrame(rows, columns=["doc", "start", "length", "sequence"], dtype="int64")
    pieces["offset"] = pieces.groupby("sequence")["length"].cumsum() - pieces["length"]
    return pieces


def pack_sequences(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1.0 / 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack every document; one row per piece.

    Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (the piece's token ids, unsigned little-endian 32-bit),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in that
    sequence. A null or empty text is its end id alone; repeated rows are packed
    once each; null ids are kept; other input columns are ignored. An empty
    table gives no rows.
    """
    key = docs.schema[id_col]
    schema = T.StructType(
        [
            T.StructField(id_col, key.dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    @releasing
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        keys: list = []
        ids: list[np.ndarray] = []
        held = 0

        def emit() -> pd.DataFrame:
            nonlocal first, keys, ids, held
            pieces = pack_block(ids, capacity, linear, quadratic)
            spans = zip(pieces["doc"], pieces["start"], pieces["length"])
            out = pd.DataFrame(
                {
                    id_col: pd.Series([keys[d] for d in pieces["doc"]], dtype=object),
                    "start": pieces["start"],
                    "length": pieces["length"],
                    "ids": [ids[d][s : s + n].tobytes() for d, s, n in spans],
                    "doc_tokens": [len(ids[d]) for d in pieces["doc"]],
                    "sequence_id": first + pieces["sequence"],
                    "offset": pieces["offset"],
                }
            )
            first += int(pieces["sequence"].max()) + 1
            keys, ids, held = [], [], 0
            return out

        for batch in batches:
            for doc, text in zip(batch["id"].astype(object), batch["text"]):
                tokens = token_ids(text.decode("utf-8", "replace"), rank_file)
                tokens.append(end_id)
                keys.append(None if pd.isna(doc) else doc)
                ids.append(np.array(tokens, dtype="<u4"))
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    yield emit()
        if ids:
            yield emit()

    return docs.select(docs[id_col].alias("id"), text_bytes(text_col).alias("text")).mapInPandas(pack, schema)


def rank_file(folder: str | None = None) -> str:
    """The 50k byte-level BPE ranks in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
