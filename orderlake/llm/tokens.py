"""Public tokenizers, loaded once in each worker from the folder that holds their vocabularies."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_RANKS, BYTE_TOKENIZER, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"

#: The quick encoder gives up on runs of about a million white-space characters; longer runs than this go to the other one.
LONG_SPACE = 100_000
_SPACE = re.compile(r"\s+")


@lru_cache(maxsize=1)
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of every id of the byte-level vocabulary, without its special token."""
    with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=1)
def _quick_encoder(folder: str):
    import tiktoken

    ranks = {token: rank for rank, token in enumerate(byte_tokens(folder))}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _steady_encoder(folder: str, special: bool):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    encoder.encode_special_tokens = not special
    return encoder


def byte_ids(text: str, folder: str, special: str | None = None) -> list[int]:
    """Byte-level ids of a text of any length.

    The name of the special token is ordinary text, unless it is given as
    `special`: then it becomes that token.
    """
    marked = special is not None and special in text
    if marked or len(text) > LONG_SPACE and max((m.end() - m.start() for m in _SPACE.finditer(text)), default=0) > LONG_SPACE:
        return _steady_encoder(folder, marked).encode(text, add_special_tokens=False).ids
    return _quick_encoder(folder).encode_ordinary(text)


@lru_cache(maxsize=1)
def piece_encoder(folder: str):
    """The tokenizer of word pieces with byte fallback."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))


@lru_cache(maxsize=1)
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes that every word-piece id stands for."""
    pieces = piece_encoder(folder)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
