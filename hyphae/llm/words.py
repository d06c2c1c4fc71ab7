"""Tokenize text batches, using dictionary encoding to store and process each distinct word once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hyphae.llm.arrays import lengths_to_offsets, take_lists


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text `i` has `vocabulary` indices `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode an array containing one word list per text."""
        words, offsets = flatten_words(word_lists)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def replaced(self, replacement_lists: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry expanded to its list of replacement words."""
        replacements = self.of(replacement_lists)
        codes, offsets = take_lists(
            replacements.codes, replacements.offsets, self.codes
        )
        return Words(replacements.vocabulary, codes, offsets[self.offsets])


def flatten_words(word_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten word lists, dropping empty strings, and return the words and list offsets."""
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if is_non_empty.all():
        return words, offsets
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def join_words(words: pa.Array, separator: str) -> bytes:
    """Join the words with `separator` and return UTF-8 bytes."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words)
    joined = pc.binary_join(word_list, pa.scalar(separator, words.type))
    return joined[0].as_buffer().to_pybytes()


def split_at_spaces(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return pc.ascii_split_whitespace(texts)


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    raw_words = Words.of(split_at_spaces(texts))
    cleaned_vocabulary = pc.replace_substring_regex(
        raw_words.vocabulary, r"[^\pL\pM\pN]+", " "
    )
    return raw_words.replaced(split_at_spaces(pc.utf8_lower(cleaned_vocabulary)))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each word in a uint64 array of shape `(2, len(words))`."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def hash_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate odd pseudorandom 64-bit multipliers that are deterministic across machines."""
    values = [xxhash.xxh64_intdigest(salt.encode(), seed) | 1 for seed in range(count)]
    return np.array(values, np.uint64)
