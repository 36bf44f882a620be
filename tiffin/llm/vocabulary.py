"""A byte-level BPE vocabulary loaded from a Hugging Face `tokenizers` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"

# Tokenizer files map these bytes to their own code points, and all others to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. Their size depends on the tokenizer file, not on the corpus."""

    spellings: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id of each single byte
    merges: np.ndarray  # (left id, right id, merged id), indexed by rank
    pair_keys: np.ndarray  # sorted `encode_pair` keys of all merges
    pair_ranks: np.ndarray  # merge rank of each entry in `pair_keys`
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a vocabulary from `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        keys = encode_pair(merges[:, 0], merges[:, 1])
        ranks = np.argsort(keys).astype(np.min_scalar_type(len(keys)))

        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        token_to_id = {
            token.translate(to_latin1).encode("latin-1"): i
            for token, i in vocab.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            i: token for token, i in [*token_to_id.items(), *special_ids.items()]
        }
        return cls(
            pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
                pa.large_binary(),
            ),
            np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32),
            merges,
            keys[ranks],
            ranks,
            special_ids,
        )


def encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two token ids into one int64 key, which is negative if either id is negative."""
    return left.astype(np.int64) << 32 | right


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
