"""Tokenize documents and split them into chunks that fit in a training sequence."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callsift.llm.batches import concat_ranges, slice_by_bytes
from callsift.llm.encoding import (
    SLICE_BYTES,
    TextEncoder,
    Vocabulary,
    pack_token_ids,
    prepare_texts,
)

SEQUENCE_TOKENS = 2048
END_OF_TEXT_ID = 0
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT_ID,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split documents over `max_tokens` into chunks of that size.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). Null text is treated as empty and yields only `end_id`. Duplicate and null document ids are
    handled as in `deduplicate_by_doc_id`, and other columns are ignored. `tokenizer_file` is resolved as in
    `Vocabulary.read`.
    """
    return prepare_texts(docs).mapInArrow(
        partial(
            _pieces,
            vocabulary=Vocabulary.read(tokenizer_file),
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _pieces(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(vocabulary)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            ids, token_counts = encoder.encode(batch["text"][row_slice], end_id)
            n_chunks = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(token_counts)), n_chunks)
            chunk_indices = concat_ranges(n_chunks)
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": pack_token_ids(ids, lengths),
                }
            )
