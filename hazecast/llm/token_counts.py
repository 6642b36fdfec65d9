"""Exact SentencePiece token counts, computed by a compiled transducer without materializing tokens.

Texts are split into fixed-length chunks, which the transducer processes in parallel. Each chunk yields a map from
its possible entry states to an exit state and a token count. A prefix scan composes these maps in a
logarithmic number of steps, so one very long text is counted as fast as many short ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.columns import column, sanitize_text, with_struct_fields
from hazecast.llm.tasks import make_model_udf, read_tokenizer_file
from hazecast.llm.transducer import PADDING, START, Transducer

CHUNK_LENGTH = 128
_FIRST_LOOKBACK = 32
_VALIDATION_TEXTS = [
    " Two  spaces,\ta ﬁne Ｗide ① line\nof unbelievably tokenizable text. ",
    "東京 🧿 é <s>",
]


def with_token_counts(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (excluding BOS and EOS tokens) for each full text.

    `model_file` must be a SentencePiece BPE model with byte fallback and no normalization; others are rejected.
    As in SentencePiece, tied pairs merge left to right and special token strings are treated as plain text.
    Both counts are 0 for null or empty text. All rows, including duplicates, and all columns are preserved;
    existing columns with these two names are replaced. Empty input returns no rows. No shuffle is required.
    """
    counter = TokenCounter(read_tokenizer_file(model_file))
    count_udf = make_model_udf(docs.sparkSession, counter, TokenCounter.count, "long")
    n_bytes = F.coalesce(F.octet_length(column(text_column)), F.lit(0)).cast("long")
    return with_struct_fields(
        docs,
        F.struct(
            n_bytes.alias("n_bytes"),
            count_udf(sanitize_text(text_column)).alias("n_tokens"),
        ),
    )


class TokenCounter:
    """Counts tokens for batches of texts."""

    def __init__(self, model: bytes, chunk_length: int = CHUNK_LENGTH):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        self._transducer = Transducer(
            dict(
                zip(
                    processor.id_to_piece(normal_ids),
                    map(processor.get_score, normal_ids),
                )
            )
        )
        self._chunk_length = chunk_length
        if self.count(pa.array(_VALIDATION_TEXTS)).to_pylist() != [
            len(processor.encode(text)) for text in _VALIDATION_TEXTS
        ]:
            raise ValueError(
                "only BPE models with byte fallback and without normalisation can be compiled"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        self._transducer.trim()
        chunks, chunk_offsets = self._cut(texts.to_pylist())
        lookback = _FIRST_LOOKBACK
        while (counts := self._compose(chunks, chunk_offsets, lookback)) is None:
            lookback *= 2
        return pa.array(counts)

    def _cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of symbols per chunk and each text's row offset. Padding flushes a text's final tokens."""
        chunk_counts = [(len(text) + 1) // self._chunk_length + 1 for text in texts]
        chunk_offsets = lengths_to_offsets(np.array(chunk_counts))
        symbols = np.full(
            chunk_offsets[-1] * self._chunk_length,
            PADDING,
            self._transducer.symbol_of.dtype,
        )
        for text, start in zip(texts, (chunk_offsets * self._chunk_length).tolist()):
            if text:
                code_points = np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
                symbols[start : start + len(code_points)] = (
                    self._transducer.symbol_of.take(code_points)
                )
        return symbols.reshape(-1, self._chunk_length), chunk_offsets

    def _entries(
        self, chunks: np.ndarray, lookback: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (chunk id, candidate entry state) pairs.

        A state represents a suffix of the preceding text. A barrier in the lookback window determines the state
        uniquely; otherwise, every suffix of up to `lookback` symbols is tried.
        """
        padded = np.pad(chunks.ravel(), (lookback + 1, 0), constant_values=PADDING)
        windows = np.lib.stride_tricks.sliding_window_view(padded, lookback + 1)[
            : chunks.size : self._chunk_length
        ]
        has_barrier = self._transducer.is_barrier(windows[:, :-1], windows[:, 1:]).any(
            axis=1
        )
        positions = np.arange(lookback + 1)
        chunk_ids, skip_counts = np.nonzero(~has_barrier[:, None] | (positions == 0))
        suffixes = np.where(
            positions > skip_counts[:, None], windows[chunk_ids], PADDING
        )
        states, _ = self._transducer.run(
            np.full(len(chunk_ids), START, np.int32), suffixes[:, 0], suffixes[:, 1:]
        )
        entry_keys = np.unique(chunk_ids << 32 | states)
        return entry_keys >> 32, entry_keys.astype(np.int32)

    def _compose(
        self, chunks: np.ndarray, chunk_offsets: np.ndarray, lookback: int
    ) -> np.ndarray | None:
        """Return each text's token count, or None if `lookback` was too short to find a required entry state."""
        chunk_ids, entry_states = self._entries(chunks, lookback)
        exit_states, counts = self._transducer.run(
            entry_states, chunks[chunk_ids - 1, -1], chunks[chunk_ids]
        )

        # Pointer jumping: each entry links to its successor in the next chunk, or to one of two self-looping sentinels.
        entry_keys = chunk_ids << 32 | entry_states
        next_keys = (chunk_ids + 1) << 32 | exit_states
        end_sentinel = len(entry_keys)
        unmatched_sentinel = len(entry_keys) + 1
        successor = np.searchsorted(entry_keys, next_keys)
        successor[entry_keys.take(successor, mode="clip") != next_keys] = (
            unmatched_sentinel
        )
        successor[np.isin(chunk_ids + 1, chunk_offsets)] = end_sentinel
        successor = np.append(successor, [end_sentinel, unmatched_sentinel])
        counts = np.append(counts, [0, 0])
        while successor.min() < end_sentinel:
            counts = counts + counts[successor]
            successor = successor[successor]

        first_entries = np.searchsorted(entry_keys, chunk_offsets[:-1] << 32)
        return (
            counts[first_entries]
            if (successor[first_entries] == end_sentinel).all()
            else None
        )
