"""Byte-level BPE token ids from a tokenizer file in the common JSON format."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.json"

# The published split pattern of the 50k byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that the split pattern would have to step through one by one.
LONG_BLANK = 100_000
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary of the folder in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of ``path``; its special strings inside a text become their special ids.

    Ids equal those of the ``tokenizers`` library for the same file: in this
    format a merge's position is its token's id, which is the rank used here.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {
        bytes(symbols[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def ordinary_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of ``text``, in which special strings are plain characters.

    The split pattern takes a run of white space as one piece, but for the last
    blank before another character.  Matching a run of over a million fails, so
    long ones are cut out in the same way first.
    """
    if len(text) < LONG_BLANK:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of ``text``; a special string inside it becomes its special id."""
    if len(text) < LONG_BLANK:
        return encoding.encode_to_numpy(text, allowed_special="all")
    names = sorted(encoding.special_tokens_set, key=len, reverse=True)
    parts = re.split("(" + "|".join(map(re.escape, names)) + ")", text) if names else [text]
    return np.concatenate(
        [[encoding.encode_single_token(part)] if k % 2 else ordinary_ids(encoding, part) for k, part in enumerate(parts)]
    ).astype(np.uint32)
