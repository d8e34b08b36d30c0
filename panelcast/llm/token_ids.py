"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary in two forms: a rank file, whose lines hold a token's bytes in base64 and its id, and a tokenizer file in JSON."""

    ranks: bytes
    tokenizer: str

    def added_tokens(self) -> dict[str, int]:
        """Ids of the tokens that stand beside the ranks, by their text."""
        return {token["content"]: token["id"] for token in json.loads(self.tokenizer)["added_tokens"]}

    def id_bits(self) -> int:
        """Bits that hold any id of the vocabulary."""
        highest = max(self.added_tokens().values(), default=0)
        return max(highest, len(self.ranks.splitlines()) - 1, 1).bit_length()


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a rank file, by default the one in the folder that TOKENIZER_DIR names.

    The tokenizer file lies beside it and has the same name but for its ending ``.json``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        return Vocabulary(ranks.read(), tokenizer.read())


class TextEncoder:
    """Encodes whole texts; an added token of the vocabulary inside a text gets its own id."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=vocabulary.added_tokens())
        self._vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids of a text; a null text has none.

        The fast encoder gives up on a run of about a million spaces; such a
        text goes through the tokenizer file, which gives the same ids at a
        fourth of the speed.
        """
        try:
            return self._encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            self._tokenizer = self._tokenizer or Tokenizer.from_str(self._vocabulary.tokenizer)
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
