"""Term extraction for batches of texts: lowercase words, plus prefix stems as a fallback for rare words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    offsets_to_row_indices,
)

STEM_LENGTHS = (7, 6, 5, 4)
STEM_MARKER = "*"

_NON_ASCII_PUNCTUATION = "¡¿«»‘’‚“”„…–—。、！？"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on whitespace and punctuation. Return each occurrence's row index and word id, and the word dictionary."""
    data, offsets = flatten_binary_array(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    ).cast(pa.string())
    tokens, offsets = flatten_list_array(pc.ascii_split_whitespace(normalized))
    encoded_tokens = tokens.dictionary_encode()
    words = pc.utf8_trim(
        pc.utf8_lower(encoded_tokens.dictionary), _NON_ASCII_PUNCTUATION
    ).dictionary_encode()
    word_ids = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
    is_word = word_ids != pc.index(words.dictionary, "").as_py()
    return offsets_to_row_indices(offsets)[is_word], word_ids[is_word], words.dictionary


def expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their prefix stems from longest to shortest, marked so they cannot collide with words."""
    lengths = pc.utf8_length(words).to_numpy()

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
        )
        return pc.if_else(lengths >= length, stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def compute_term_stats(texts: pa.Array, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency (`texts`) and label sum (`positives`) of each word and stem (`term`)."""
    rows, word_ids, words = split_words(texts)
    rows, word_ids, _ = _count_row_term_pairs(rows, word_ids)
    for form in expand_with_stems(words):
        terms = form.dictionary_encode(null_encoding="encode")
        pair_rows, pair_terms, _ = _count_row_term_pairs(
            rows, terms.indices.to_numpy()[word_ids]
        )
        doc_freqs, positives = (
            np.bincount(pair_terms, weights, len(terms.dictionary))
            for weights in (None, labels[pair_rows])
        )
        stats = {
            "term": terms.dictionary,
            "texts": doc_freqs,
            "positives": positives.astype(np.float64),
        }
        yield pa.record_batch(stats).filter(doc_freqs > 0).drop_null()


class Vocabulary:
    """Selected terms with ids from 1. A word maps to the lowest id matching it or a stem, or 0 if out of vocabulary."""

    def __init__(self, terms: Sequence[str]):
        self.names = pa.array(["", *terms], pa.string())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted `terms` and their `counts`. Term 0 gets one extra count, so no vector is empty."""
        rows, word_ids, words = split_words(texts)
        word_to_term = (
            pc.min_element_wise(
                *(pc.index_in(form, self.names) for form in expand_with_stems(words))
            )
            .fill_null(0)
            .to_numpy()
        )
        term_ids = word_to_term[word_ids]
        all_rows = np.arange(len(texts))
        pair_rows, pair_terms, counts = _count_row_term_pairs(
            np.append(all_rows, rows[term_ids > 0]),
            np.append(np.zeros_like(all_rows), term_ids[term_ids > 0]),
        )
        counts[pair_terms == 0] += np.bincount(
            rows[term_ids == 0], minlength=len(texts)
        )
        offsets = np.searchsorted(pair_rows, np.arange(len(texts) + 1))
        fields = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pair_terms, counts)
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])


def _count_row_term_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
