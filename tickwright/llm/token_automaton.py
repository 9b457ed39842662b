"""Byte-level BPE compiled into a deterministic transducer.

Byte-pair encoding looks sequential: merges run in rank order over a whole piece of text.
Two facts make it a finite-state job. First, a token sequence is the encoding of its text
exactly when every two neighbouring tokens encode to themselves. Second, every prefix of a
piece has one encoding, so it has one last token. A state therefore only has to remember,
for each suffix that some token could still extend, which token ended before that suffix.

``TokenAutomaton`` builds those states on demand (the text decides which ones exist) and
annotates each transition with the number of tokens it emits. That number can be negative:
``hel`` is two tokens, ``hello`` one.

A batch of text is cut into equal chunks that run side by side in numpy. Every chunk first
runs from the start state. A scan over the chunks then hands each one the exit state of its
predecessor, and a chunk is run again only up to the byte where both runs agree; from
there on the result is the same for any entry state. Pieces are short, so that takes a few
bytes, and texts without any boundary still come out exact.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 512
FEW_TOKENS = 12
EMIT_BITS = 8
MOST_STATES = 120_000
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1]) + 1
            kinds[a:b] = kind
    return kinds


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the tokenizer's split pattern begins a piece, as a mask over code points.

    ``codes`` holds the code points of several texts one after the other, ``text_starts``
    the index at which each (non-empty) text begins. The pattern only needs the characters
    next to a boundary, so the whole batch is decided at once.
    """
    n = len(codes)
    kind = _character_kinds()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    before = np.empty(n, np.uint8)
    before[0], before[1:] = 255, kind[:-1]
    start = first[:-1] | (kind != before)
    space = kind == _SPACE
    # The last white-space character before other text stands apart from the run before it,
    # and a plain blank joins the text that follows.
    last_space = space & ~first[1:]
    last_space[:-1] &= ~space[1:]
    if n:
        last_space[-1] = False
    start |= last_space
    joined = np.flatnonzero(last_space & (codes == 0x20)) + 1
    start[joined] = False
    # 's 't 'm 'd 're 've 'll directly after a boundary are pieces of their own.
    quote = np.flatnonzero((codes == 0x27) & start)
    for tail in ("s", "t", "m", "d", "re", "ve", "ll"):
        at = quote[quote + len(tail) < n]
        ok = np.ones(len(at), bool)
        for i, c in enumerate(tail, 1):
            ok &= (codes[at + i] == ord(c)) & ~first[at + i]
        at = at[ok]
        start[at + 1] = False
        after = at + 1 + len(tail)
        start[after[after < n]] = True
    return start


def byte_level_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special strings, each with their ids, of a byte-level BPE ``.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is not a byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = _byte_alphabet()
    tokens = {bytes(alphabet[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges of {path} are not in the order of their ids")
    return tokens, special


def byte_level_encoding(path: str):
    """A ``tiktoken`` encoder that gives the ids of a byte-level BPE ``.json`` file."""
    import tiktoken

    tokens, special = byte_level_vocabulary(path)
    return tiktoken.Encoding("byte-level", pat_str=PIECE_PATTERN, mergeable_ranks=tokens, special_tokens=special)


class TokenAutomaton:
    """A lazily compiled transducer for one byte-level BPE vocabulary (a ``.json`` file)."""

    def __init__(self, path: str):
        tokens, self.special = byte_level_vocabulary(path)
        self._encode = byte_level_encoding(path)._encode_single_piece
        self._text = {i: t for t, i in tokens.items()}
        self.lengths = np.zeros(max(self._text, default=0) + 2, np.int32)
        for i, t in self._text.items():
            self.lengths[i] = len(t)
        # A trie of the vocabulary: _children[node][byte] is a node, _token[node] an id or -1.
        self._children: list[dict[int, int]] = [{}]
        self._token = [-1]
        for t, i in tokens.items():
            node = 0
            for b in t:
                if b not in self._children[node]:
                    self._children[node][b] = len(self._children)
                    self._children.append({})
                    self._token.append(-1)
                node = self._children[node][b]
            self._token[node] = i
        # Tokens below each node, or None where they are many.
        below: list[list[int] | None] = [[] for _ in self._children]
        for node in range(len(self._children) - 1, -1, -1):
            for child in self._children[node].values():
                own = [self._token[child]] if self._token[child] >= 0 else []
                if below[node] is not None:
                    below[node] = None if below[child] is None else below[node] + own + below[child]
                    if below[node] is not None and len(below[node]) > FEW_TOKENS:
                        below[node] = None
        self._below = below
        self._clear()

    def _clear(self) -> None:
        """Forget every compiled state; they are built again as texts need them."""
        # State 0 begins a piece: one open suffix (the empty one) with no token before it.
        self._states = [((0, -1, 0),)]
        self._numbers = {self._states[0]: 0}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._stand_ins: dict[tuple[int, int], int | None] = {}
        self._classes: dict[tuple[int, tuple[bool, ...]], int] = {}
        self.columns = np.full(256, -1, np.int64)
        self._used = 0
        # An entry is the next state and, in its low bits, the tokens emitted; -1 is not compiled yet.
        self.table = np.full((1 << 12, 64), -1, np.int32)
        self.last = np.full(1 << 12, -1, np.int32)

    def _fits(self, a: int, b: int) -> bool:
        """Tokens a and b side by side are the encoding of their joined bytes."""
        if a < 0:
            return True
        key = (a, b)
        if key not in self._pairs:
            self._pairs[key] = self._encode(self._text[a] + self._text[b]) == [a, b]
        return self._pairs[key]

    def _alike(self, node: int, left: int) -> int | None:
        """A stand-in for ``left`` before an open suffix, or None when no token can complete it.

        Only the tokens below the node matter. Where they are few, left tokens that admit the
        same ones share a stand-in, and so share states.
        """
        if self._below[node] is None:
            return left
        key = (node, left)
        if key not in self._stand_ins:
            admitted = tuple(self._fits(left, t) for t in self._below[node])
            self._stand_ins[key] = self._classes.setdefault((node, admitted), left) if any(admitted) else None
        return self._stand_ins[key]

    def _add(self, state: int, byte: int) -> None:
        """Compile one transition. An open suffix is (trie node, token before it, tokens so far less the state's)."""
        moved, token, count = [], None, 0
        for node, left, ahead in self._states[state]:
            after = self._children[node].get(byte)
            if after is None:
                continue
            if token is None and self._token[after] >= 0 and self._fits(left, self._token[after]):
                token, count = self._token[after], ahead + 1
            if self._children[after]:
                left = self._alike(after, left)
                if left is not None:
                    moved.append((after, left, ahead))
        if token is None:
            raise ValueError("the vocabulary does not cover every byte")
        key = (*((n, left, ahead - count) for n, left, ahead in moved), (0, token, 0))
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.last = np.concatenate([self.last, np.full_like(self.last, -1)])
            self.last[number] = token
        self.table[state, self.columns[byte]] = (number << EMIT_BITS) + count + (1 << EMIT_BITS - 1)

    def _admit(self, data: np.ndarray) -> None:
        """Give every byte value of the data a column of the transition table."""
        for b in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns < 0)):
            if self._used == self.table.shape[1]:
                self.table = np.hstack([self.table, np.full_like(self.table, -1)])
            self.columns[b] = self._used
            self._used += 1
        self._bytes = np.zeros(self.table.shape[1], np.int64)
        seen = np.flatnonzero(self.columns >= 0)
        self._bytes[self.columns[seen]] = seen

    def _step(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Table entries of the transitions taken, compiled first where they are new."""
        at = states * self.table.shape[1]
        at += columns
        entries = self.table.ravel().take(at)
        if entries.min() < 0:
            width = self.table.shape[1]
            for key in np.unique(at[entries < 0]).tolist():
                self._add(key // width, int(self._bytes[key % width]))
            entries = self.table.ravel().take(at)
        return entries

    def run(self, data: np.ndarray, starts: np.ndarray, state: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """State after each byte and tokens emitted by it; ``starts`` marks the first byte of each piece.

        ``state`` is the last state of the run before, where the data go on with the same text.
        """
        n = len(data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        if not state and len(self._states) > MOST_STATES:
            self._clear()
        self._admit(data)
        lanes = -(-n // CHUNK_BYTES)
        columns = np.zeros(lanes * CHUNK_BYTES, np.uint8)
        columns[:n] = self.columns[data]
        columns[n:] = columns[0]
        inside = np.zeros(lanes * CHUNK_BYTES, np.uint8)
        inside[:n] = ~starts
        columns = np.ascontiguousarray(columns.reshape(lanes, CHUNK_BYTES).T)
        inside = np.ascontiguousarray(inside.reshape(lanes, CHUNK_BYTES).T)
        taken = np.empty((CHUNK_BYTES, lanes), np.int32)
        now = np.zeros(lanes, np.int32)
        for k in range(CHUNK_BYTES):
            now *= inside[k]
            taken[k] = self._step(now, columns[k])
            now = taken[k] >> EMIT_BITS
        entry = np.zeros(lanes, np.int32)
        while True:
            given = np.concatenate([[state], taken[-1, :-1] >> EMIT_BITS]).astype(np.int32)
            lane = np.flatnonzero(given != entry)
            if not len(lane):
                break
            entry, now = given, given[lane]
            for k in range(CHUNK_BYTES):
                entries = self._step(now * inside[k, lane], columns[k, lane])
                now = entries >> EMIT_BITS
                differs = taken[k, lane] >> EMIT_BITS != now
                taken[k, lane] = entries
                lane, now = lane[differs], now[differs]
                if not len(lane):
                    break
        taken = taken.T.ravel()[:n]
        return taken >> EMIT_BITS, (taken & (1 << EMIT_BITS) - 1) - (1 << EMIT_BITS - 1)


@lru_cache(maxsize=2)
def automaton(path: str) -> TokenAutomaton:
    """One automaton per vocabulary and process, so that later batches reuse its states."""
    return TokenAutomaton(path)
