"""Token counts of whole texts by finite-state transducers compiled from a byte-level BPE vocabulary.

Two deterministic transducers do the work of the tokenizer without making its tokens:

1. The splitter reads characters and marks where words begin. A block of texts is
   cut into chunks of equal length. Each chunk gives a map from every state it may
   start in to the state it ends in; the maps compose through a parallel prefix
   scan, which gives every chunk its true first state. All chunks then run side by side.
2. The word transducer reads a word's bytes. Every transition carries the number of
   tokens that the new byte adds to the count so far (negative where tokens merge).
   Its states are compiled when a text first needs them.

What the vocabulary's library does with characters and pairs of tokens is asked of
the library itself while compiling, so both always agree.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Characters of a chunk, and of the texts that are split at a time (one longer text is split alone).
CHUNK = 512
BLOCK = 1_000_000
#: Compiled states and counted words that a task keeps before it starts anew.
MAX_STATES = 200_000
MAX_WORDS = 500_000

# Character classes: white space, other signs and digits, then letters, of which some can end a contraction.
END, SPACE, BREAK, SIGN, QUOTE, NUMBER, LETTER, SHORT, R_OR_V, E, L = range(11)
LETTERS = {LETTER, SHORT, R_OR_V, E, L}
CONTRACTED = {"s": SHORT, "t": SHORT, "m": SHORT, "d": SHORT, "r": R_OR_V, "v": R_OR_V, "e": E, "l": L}

# Splitter states, named for what has been read of the current word.
(NOTHING, IN_LETTERS, IN_NUMBER, IN_SIGNS, ONE_SPACE, ONE_BREAK, SPACES, BREAKS, AT_QUOTE, QUOTE_RV, QUOTE_L) = range(11)
# Marks of a transition: a word begins at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _begin(kind: int) -> int:
    """The state after the first character of a word."""
    if kind in LETTERS:
        return IN_LETTERS
    return {END: NOTHING, SPACE: ONE_SPACE, BREAK: ONE_BREAK, SIGN: IN_SIGNS, QUOTE: AT_QUOTE, NUMBER: IN_NUMBER}[kind]


def _move(state: int, kind: int) -> tuple[int, int]:
    """(next state, marks) of the splitter.

    A word is a contraction after an apostrophe, or a run of letters, digits or other
    signs with at most one space before it. White space is one word up to its last
    character, which is left to the word that follows.
    """
    new = _begin(kind), HERE
    if state == IN_LETTERS and kind in LETTERS or state == IN_NUMBER and kind == NUMBER:
        return state, 0
    if state == IN_SIGNS and kind in (SIGN, QUOTE):
        return state, 0
    if state in (ONE_SPACE, ONE_BREAK, SPACES, BREAKS):
        if kind in (SPACE, BREAK):
            return (SPACES if kind == SPACE else BREAKS), 0
        if kind == END:
            return new
        mark = BEFORE if state in (SPACES, BREAKS) else 0
        if state in (ONE_SPACE, SPACES):
            return (IN_SIGNS if kind in (SIGN, QUOTE) else _begin(kind)), mark
        return new[0], mark | HERE
    if state == AT_QUOTE:
        if kind == SHORT:
            return NOTHING, 0
        if kind in (R_OR_V, L):
            return (QUOTE_L if kind == L else QUOTE_RV), 0
        return (IN_SIGNS, 0) if kind in (SIGN, QUOTE) else new
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return NOTHING, 0
        return (IN_LETTERS, BEFORE) if kind in LETTERS else (new[0], BEFORE | HERE)
    return new


STATES = 11
_TABLE = np.array([[_move(state, kind) for state in range(STATES)] for kind in range(11)])
NEXT, MARKS = _TABLE[:, :, 0].ravel(), _TABLE[:, :, 1].ravel().astype(np.uint8)


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """The class of every code point, told by where the library's own splitter cuts next to it."""
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    classes = np.full(sys.maxunicode + 1, BREAK, dtype=np.uint8)
    points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    for some in points.reshape(-1, 256):
        for probe, kind in (("!", SIGN), ("1", NUMBER), ("a", LETTER)):
            if len(cut(probe + "".join(map(chr, some)))) == 1:  # all of one class
                classes[some] = kind
                break
            text = "".join(probe + chr(c) for c in some)
            cuts = np.zeros(len(text), dtype=bool)
            cuts[[start for _, (start, _) in cut(text)]] = True
            classes[some[~cuts[1::2]]] = kind
    classes[ord(" ")], classes[ord("'")] = SPACE, QUOTE
    for letter, kind in CONTRACTED.items():
        classes[ord(letter)] = kind
    return classes


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Where words begin in a row of character classes; texts are kept apart by END."""
    chunks = -(-len(kinds) // CHUNK)
    steps = np.zeros((CHUNK, chunks), dtype=np.int64)  # END fills the last chunk
    padded = np.zeros(chunks * CHUNK, dtype=np.int64)
    padded[: len(kinds)] = kinds
    steps[:] = padded.reshape(chunks, CHUNK).T * STATES

    maps = np.repeat(np.arange(STATES)[:, None], chunks, axis=1)  # maps[s, c]: where chunk c ends from state s
    for step in steps:
        maps = NEXT[step + maps]
    reach = 1
    while reach < chunks:  # after each turn a map covers twice as many chunks
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2

    state = np.r_[NOTHING, maps[NOTHING, :-1]]
    marks = np.empty((CHUNK, chunks), dtype=np.uint8)
    for step, out in zip(steps, marks):
        np.take(MARKS, step + state, out=out)
        state = NEXT[step + state]
    flat = marks.T.ravel()[: len(kinds)]
    begins = (flat & HERE).astype(bool)
    begins[:-1] |= (flat[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordCounter:
    """Token counts of single words, by a transducer over their bytes.

    A state holds the longest end of the word that a further byte could still turn
    into part of a longer token. For each place in it where such a token could
    start, it keeps the token before that place and how many fewer tokens reach it.
    A token may follow another if the vocabulary's merge rules leave the two apart.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.merge = tokenizer.model.tokenize
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self.prefixes = {token[:k] for token in self.vocabulary for k in range(len(token))}
        self.letters = dict(enumerate(_byte_letters()))
        self.counts: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        self.apart: dict[tuple[str, str], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.number(("", ((None, 0),)))

    def number(self, state: tuple) -> int:
        at = self.numbers.setdefault(state, len(self.states))
        if at == len(self.states):
            self.states.append(state)
            self.moves.append({})
        return at

    def follows(self, left: str | None, right: str) -> bool:
        if left is None:
            return True
        known = self.apart.get((left, right))
        if known is None:
            known = self.apart[left, right] = [t.value for t in self.merge(left + right)] == [left, right]
        return known

    def compile(self, at: int, letter: str) -> tuple[int, int]:
        """The transition of a state on a byte: (next state, tokens added)."""
        end, places = self.states[at]
        end += letter
        for place, known in enumerate(places):
            token = end[place:]
            if known and token in self.vocabulary and self.follows(known[0], token):
                added = known[1] + 1
                break
        else:
            raise ValueError(f"the vocabulary has no token for {letter!r}")
        keep = next(k for k in range(len(end) + 1) if end[k:] in self.prefixes)
        places = (*places[keep:], (token, added))
        end = end[keep:]
        live = tuple((p[0], p[1] - added) if p and end[k:] in self.prefixes else None for k, p in enumerate(places))
        if len(self.states) >= MAX_STATES:
            self.reset()
            return self.number((end, live)), added
        self.moves[at][letter] = move = self.number((end, live)), added
        return move

    def count(self, word: str) -> int:
        at = total = 0
        for letter in word.encode().decode("latin-1").translate(self.letters):
            move = self.moves[at].get(letter) or self.compile(at, letter)
            at = move[0]
            total += move[1]
        return total

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.counts) > MAX_WORDS:
            self.counts = {}
        counts = self.counts
        for word in set(words).difference(counts):
            counts[word] = self.count(word)
        return np.fromiter(map(counts.__getitem__, words), dtype=np.int64, count=len(words))


@cache
def _loaded(vocabulary_file: str) -> tuple[WordCounter, re.Pattern | None]:
    tokenizer = Tokenizer.from_file(vocabulary_file)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    found = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    return WordCounter(tokenizer), re.compile(found) if found else None


def count_block(texts: list[str], classes: np.ndarray, vocabulary_file: str) -> np.ndarray:
    """Token counts of some texts. A token that the vocabulary adds, such as the end of a text, splits a text and counts one."""
    counter, added = _loaded(vocabulary_file)
    parts = [added.split(text) if added else [text] for text in texts]
    totals = np.array([len(p) - 1 for p in parts], dtype=np.int64)
    whole = "\n".join(part for p in parts for part in p) + "\n"
    kinds = classes[np.frombuffer(whole.encode("utf-32-le"), dtype="<u4")]
    ends = np.cumsum([len(part) + 1 for p in parts for part in p]) - 1
    kinds[ends] = END
    starts = word_starts(kinds)
    bounds = [*starts.tolist(), len(whole)]
    tokens = counter([whole[a:b] for a, b in zip(bounds, bounds[1:])])
    tokens[np.searchsorted(starts, ends)] = 0  # the separators
    text_ends = ends[np.cumsum([len(p) for p in parts]) - 1]
    running = np.r_[0, np.cumsum(tokens)][np.searchsorted(starts, text_ends, side="right")]
    return totals + np.diff(running, prepend=0)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_tokens``) of every row: the UTF-8 bytes of the whole text and its tokens.

    The counts are those of the library's own ``encode`` without special tokens around
    the text. A null text counts as empty, with 0 tokens; repeated rows and null ids
    are kept; other columns are ignored; an empty table gives no rows.
    """
    tokenizer = Tokenizer.from_file(vocabulary_file)
    if any(t.lstrip or t.rstrip or t.single_word for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("added tokens that take in their surroundings are not supported")
    packed = zlib.compress(character_classes(tokenizer).tobytes())  # a few KB for every vocabulary

    @F.pandas_udf(T.LongType())
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        for batch in batches:
            sizes = batch.str.len().to_numpy(dtype=np.int64)
            block = np.cumsum(sizes) // BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            found = [count_block(batch.iloc[a:b].tolist(), classes, vocabulary_file) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col], F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))


def vocabulary_file(folder: str | None = None) -> str:
    """The 50k byte-level BPE vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
