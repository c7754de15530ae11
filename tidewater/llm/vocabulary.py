"""Tokenizers inside Spark tasks, built from a vocabulary file that the driver has read.

The file's content travels to the tasks as a broadcast value, so executors need no copy
of the file. A task's process keeps what it built for the tasks that follow.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelBpe:
    """A byte-level BPE vocabulary whose ids follow the order of its merges.

    ``encode`` gives the ids of a text, with special tokens recognised in it;
    ``token_bytes`` holds the bytes of every id.
    """

    def __init__(self, content: dict):
        import tiktoken

        self._content = content
        letters = _byte_letters()
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
            self.token_bytes[i] = token

    @staticmethod
    def fits(content: dict) -> bool:
        """Whether the file describes such a vocabulary."""
        before, model = content.get("pre_tokenizer") or {}, content["model"]
        if content.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
            return False
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        ids = [model["vocab"]["".join(pair)] for pair in pairs]
        plain = all(not (x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"]) for x in content["added_tokens"])
        return plain and ids == sorted(ids) and not model.get("ignore_merges") and not model.get("dropout")

    def encode(self, text: str) -> list[int]:
        try:
            return self._encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # its pattern search gives up on white space of half a million characters
            return _library(json.dumps(self._content)).encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _library(content: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def byte_level_bpe(content: bytes) -> ByteLevelBpe:
    described = json.loads(content)
    if not ByteLevelBpe.fits(described):
        raise ValueError("the file holds no byte-level BPE vocabulary with ids in merge order")
    return ByteLevelBpe(described)


@lru_cache(maxsize=2)
def token_counter(content: bytes):
    """A function from a text to its number of tokens, for a tokenizers (JSON) or sentencepiece file."""
    if content.lstrip()[:1] != b"{":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(pieces.encode(text))
    described = json.loads(content)
    if described["model"].get("merges") and ByteLevelBpe.fits(described):
        encode = ByteLevelBpe(described).encode
        return lambda text: len(encode(text))
    tokenizer = _library(content.decode())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def file_content(path: str) -> bytes:
    return Path(path).read_bytes()
