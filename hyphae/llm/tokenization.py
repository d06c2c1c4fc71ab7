"""Encode documents to token ids and decode them again, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from hyphae.llm.batches import BATCH_BYTES, map_texts, null_to_empty, slice_by_size
from hyphae.llm.tokenizer import BpeTokenizer

_ID_BYTES = 4


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, and_decode: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, returning `doc_id`, `token_ids` and `n_tokens`.

    With `and_decode`, a `decoded` column holds the round-tripped text. This shows what the
    tokenizer loses and is cheaper than a separate `decode`.

    Null and empty texts have no tokens, and ties between merges go to the leftmost pair. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = tokenizer.encode(batch["text"])
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        columns = {"doc_id": batch["doc_id"], "token_ids": ids, "n_tokens": n_tokens}
        return pa.record_batch(
            columns | ({"decoded": tokenizer.decode(ids)} if and_decode else {})
        )

    schema = "doc_id long, token_ids array<int>, n_tokens long"
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    # BPE runs once per distinct word in a batch, so larger batches avoid more repeated work.
    return map_texts(
        texts, encode_batch, schema + ", decoded string" * and_decode, 2 * BATCH_BYTES
    )


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null list decodes to an empty string; null and unknown token ids are skipped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_ids = pc.list_value_length(batch["token_ids"]).to_numpy()
            for row_slice in slice_by_size(n_ids, BATCH_BYTES // _ID_BYTES):
                texts = tokenizer.decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = coalesce("token_ids", array()).cast("array<int>").alias("token_ids")
    token_lists = encoded.select(col("doc_id").cast("long"), ids)
    return token_lists.mapInArrow(decode_batches, "doc_id long, text string")
