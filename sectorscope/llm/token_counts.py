"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

The transducer reads bytes, and each transition carries how many tokens the
text gains (or loses, when tokens merge).  Its states are the shortest text ends
that still decide what follows, so long words share states.  They are compiled
when a text first needs them.

Texts are cut into chunks where white space follows another character: there
every state leads to the start state, so the chunks' state maps are constant, all
chunks run side by side, and composing the maps is a running sum of the counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tokenizer import SPLIT, load_encoding, ordinary_ids, vocabulary_path

MAX_TOKENS = 1024
MAX_STATES = 1 << 17  # 67 MB of transitions in each Python worker
COLUMNS = 128  # distinct bytes that have transitions, in the order they are met
LONG_CHUNK = 256  # bytes; the tokenizer itself counts longer chunks, and those that would need more states
START, FULL = 0, 1
SHIFT, ZERO = 64, 32  # a transition is next state * SHIFT + ZERO + gained tokens; 0 is not compiled yet


class TokenCounter:
    """Counts tokens as the tokenizer of ``path`` does, by a transducer compiled on demand."""

    def __init__(self, path: str, max_states: int = MAX_STATES):
        self.encoding = load_encoding(path)
        self.special = regex.compile("|".join(map(regex.escape, self.encoding.special_tokens_set)) or "(?!)")
        self.pieces, self.word = regex.compile(SPLIT), regex.compile(r" ?(\p{L}+|\p{N}+)")
        tokens = self.encoding.token_byte_values()
        self.prefixes = {token[:k] for token in tokens for k in range(1, len(token))}
        self.table = np.zeros((max_states, COLUMNS), np.int32)
        self.table[FULL] = self.table[:, 0] = FULL * SHIFT + ZERO  # column 0 is for bytes beyond the others
        self.column = np.zeros(256, np.uint8)
        self.byte_of = [0]
        self.states: list[tuple[str, bytes]] = [("", b""), ("", b"\xff")]
        self.numbers = {state: k for k, state in enumerate(self.states)}

    def length(self, text: str) -> int:
        return len(ordinary_ids(self.encoding, text))

    def shortened(self, piece: str) -> str:
        """The end of a word that decides how it may go on: one settled token and all after it.

        A later token can only start where the rest is the beginning of some
        token.  A boundary that the encodings up to all these places share is
        settled, and by then only the token before it matters.
        """
        data = piece.encode()
        reach = next((k for k in range(len(data)) if data[k:] in self.prefixes), len(data))
        settled: set[int] | None = None
        for end in range(max(reach, 1), len(data) + 1):
            sizes = [len(self.encoding.decode_single_token_bytes(t)) for t in self.encoding._encode_single_piece(data[:end])]
            ends = {*np.cumsum(sizes).tolist()}
            settled = ends if settled is None else settled & ends
        if reach == 0 or not settled:
            return piece
        common = max(settled)
        last = self.encoding._encode_single_piece(data[:common])[-1]
        try:
            return data[common - len(self.encoding.decode_single_token_bytes(last)) :].decode()
        except UnicodeDecodeError:  # the token starts inside a character
            return piece

    def undecided(self, text: str) -> str:
        """The end of ``text`` whose tokens may still change."""
        pieces = self.pieces.findall(text)
        last = pieces[-1]
        if last in ("r", "v", "l") and pieces[-2:-1] == ["'"]:
            return "'" + last  # may become a contraction
        return self.shortened(last) if self.word.fullmatch(last) else last

    def compile(self, state: int, byte: int) -> int:
        """The transition of ``state`` on ``byte``; part of a character only waits for the rest."""
        text, part = self.states[state]
        part += bytes([byte])
        gained = 0
        try:
            char = part.decode()
        except UnicodeDecodeError:
            after = (text, part)
        else:
            gained = self.length(text + char) - self.length(text)
            after = (self.undecided(text + char), b"")
        number = self.numbers.get(after)
        if number is None:
            if len(self.states) == len(self.table) or abs(gained) >= ZERO:
                return FULL * SHIFT + ZERO
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        return number * SHIFT + ZERO + gained

    def chunk_counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each chunk of ``data``, all chunks advancing one byte at a time."""
        short = np.flatnonzero(lengths <= LONG_CHUNK)
        order = short[np.argsort(-lengths[short].astype(np.int16), kind="stable")]
        at, size = starts[order], lengths[order]
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column == 0)).tolist()[: COLUMNS - len(self.byte_of)]:
            self.column[byte] = len(self.byte_of)
            self.byte_of.append(byte)
        columns = self.column[data]
        state, count = np.zeros(len(order), np.int32), np.zeros(len(order), np.int32)
        flat = self.table.reshape(-1)
        active = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), "left")
        for step, running in enumerate(active.tolist()):
            key = state[:running] * np.int32(COLUMNS) + columns[at[:running] + step]
            move = flat[key]
            missing = np.flatnonzero(move == 0)
            if len(missing):
                for k in np.unique(key[missing]).tolist():
                    flat[k] = self.compile(k // COLUMNS, self.byte_of[k % COLUMNS])
                move[missing] = flat[key[missing]]
            state[:running] = move // SHIFT
            count[:running] += move % SHIFT - ZERO
        counts = np.zeros(len(starts), np.int64)
        counts[order] = count
        direct = np.concatenate((np.flatnonzero(lengths > LONG_CHUNK), order[state == FULL]))
        for k in direct.tolist():
            counts[k] = self.length(data[starts[k] : starts[k] + lengths[k]].tobytes().decode())
        return counts

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token."""
        parts, extra = [], np.zeros(len(texts), np.int64)
        owners = []
        for k, text in enumerate(texts):
            own = self.special.split(text) if self.special.search(text) else [text]
            extra[k] = len(own) - 1
            parts += [part.encode() for part in own if part]
            owners += [k] * sum(map(bool, own))
        data = np.frombuffer(b"".join(parts), np.uint8)
        if not len(data):
            return extra
        first = np.zeros(len(data), bool)
        first[np.cumsum([0, *map(len, parts[:-1])])] = True
        space = (data == 32) | ((data >= 9) & (data <= 13))
        # Sure ends of a word: printable ASCII, or a letter of the Latin-1 block (0xC3 and one byte).
        solid = (data > 32) & (data < 127)
        solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 128)
        cut = first.copy()
        cut[1:] |= space[1:] & solid[:-1]
        starts = np.flatnonzero(cut)
        counts = self.chunk_counts(data, starts, np.diff(np.append(starts, len(data))))
        of_part = np.add.reduceat(counts, np.flatnonzero(first[starts]))
        return extra + np.bincount(owners, of_part, len(texts)).astype(np.int64)


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """One transducer per Python worker, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole ``text``.

    Null texts count as empty; null and repeated ids are carried row by row; an
    empty table gives no rows; other columns are not read.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            counts = counter.counts([text or "" for text in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), pa.array(counts > max_tokens)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), n_bytes, "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
