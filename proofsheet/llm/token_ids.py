"""Encode text to the same token ids as the ``tokenizers`` library, without adding special tokens."""

import json
from contextlib import suppress
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenizer regex for byte-level vocabularies. The group lets the common cases match without backtracking.
_BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Encode texts using a ``tokenizers`` JSON file, which is only needed on the driver.

    Plain byte-level BPE vocabularies use tiktoken, which produces the same ids about eight times as fast.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._general = Tokenizer.from_str(tokenizer_json)
        self._general.no_truncation()
        self._general.no_padding()
        self._fast = _as_tiktoken(json.loads(tokenizer_json))
        self.n_ids = max(self._general.get_vocab().values()) + 1

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``. Special token strings in the text are encoded as those tokens."""
        if self._fast is not None:
            # Fall back if tiktoken's regex engine fails, which happens at about a million consecutive spaces.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """Build an equivalent tiktoken encoding, or return None if the tokenizer uses features that tiktoken lacks."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    is_byte_level = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
    )
    if not is_byte_level or any(unsupported_options):
        return None
    # tiktoken applies merges in token id order.
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        return None

    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_to_byte = dict(enumerate(unprintable_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
