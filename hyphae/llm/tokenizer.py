"""A batched byte-level BPE tokenizer, loaded from a file in the `tokenizers` format."""

import json
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from hyphae.llm.arrays import lengths_to_offsets, take_lists
from hyphae.llm.bpe import MergeTable
from hyphae.llm.words import Words, flatten_words, join_words, split_at_spaces

# Normalisers and pre-tokenizers used by vocabularies with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches anything except the printable Latin characters whose category and single-character
# lowercase mapping are the same in all Unicode versions.
_NOT_PLAIN_LATIN = r"[^\x{21}-\x{7E}\x{A1}-\x{12F}\x{131}-\x{24F}]"


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from 256."""
    fallbacks = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(byte if byte in printable else next(fallbacks)) for byte in range(256)]


class BpeTokenizer:
    """Encodes and decodes like the `tokenizers` library, without adding or skipping special tokens.

    Merging and decoding are implemented here. Texts are split into words by the file's normaliser
    and pre-tokenizer, which pins the Unicode version; plain Latin words use a vectorised fast path.
    """

    def __init__(self, spec: Mapping):
        _require_supported(spec)
        model, alphabet = spec["model"], _byte_alphabet()
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, int), max(map(len, vocabulary)))
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        rules_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(rules_spec))
        self._drops_spaces = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._specials))
        )

        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = self._bytes_of if self._decodes_bytes else str.encode
        tokens = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        tokens |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._tokens = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Load a tokenizer file, which only needs to exist on the calling machine."""
        return cls(json.loads(Path(path).read_text("utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids, running BPE once per distinct word."""
        words = self._words(texts)
        ids, offsets = take_lists(*self._ids_of(words.vocabulary), words.codes)
        return pa.ListArray.from_arrays(offsets[words.offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids to text, skipping null and unknown ids."""
        empty_id = len(self._tokens) - 1
        indices = np.minimum(
            ids.flatten().fill_null(empty_id).to_numpy().astype(np.uint32), empty_id
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        token_bytes = pa.ListArray.from_arrays(offsets, self._tokens.take(indices))
        tokens, offsets = flatten_words(token_bytes)
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        encoded = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._byte_of).encode("latin-1")

    def _cut(self, text: str) -> Iterator[str]:
        """Normalise and pre-tokenize one text, yielding its words and special tokens."""
        normalizer = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        for part in self._special_pattern.split(text):
            if part in self._specials:
                yield part
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                    yield self._bytes_of(word).decode()

    def _words(self, texts: pa.Array) -> Words:
        if not self._drops_spaces:
            word_lists = [list(self._cut(text)) for text in texts.to_pylist()]
            return Words.of(pa.array(word_lists, pa.list_(pa.string())))
        raw_words = Words.of(split_at_spaces(texts))
        chunks = raw_words.vocabulary
        delimited = pc.utf8_lower(chunks)
        non_alpha = pc.invert(pc.utf8_is_alpha(delimited))
        segmented = pc.replace_substring_regex(
            delimited.filter(non_alpha), _WORD_PATTERN, r"\0 "
        )
        delimited = pc.replace_with_mask(delimited, non_alpha, segmented)

        fallback_pattern = "|".join([_NOT_PLAIN_LATIN, *map(re.escape, self._specials)])
        use_fallback = pc.match_substring_regex(chunks, fallback_pattern)
        fallback = [
            " ".join(self._cut(chunk))
            for chunk in chunks.filter(use_fallback).to_pylist()
        ]
        delimited = pc.replace_with_mask(
            delimited, use_fallback, pa.array(fallback, delimited.type)
        )
        return raw_words.replaced(split_at_spaces(delimited))

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, returning the flattened token ids and per-word offsets."""
        data = np.frombuffer(join_words(words, ""), np.uint8)
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]

        is_symbol = np.ones(len(symbols), bool)
        for token, token_id in self._specials.items():
            if (word_idx := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[word_idx]] = token_id
                is_symbol[offsets[word_idx] + 1 : offsets[word_idx + 1]] = False
        return self._merges.merge(
            symbols[is_symbol], lengths_to_offsets(is_symbol)[offsets]
        )


def _require_supported(spec: Mapping) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]["type"]
        != "ByteLevel"
        or (spec["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(model.get(option) for option in model_options)
        or any(token[flag] for token in spec["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
