"""Assemble packed pieces into fixed-length training sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)

TOKEN_ID_BYTES = 4


def training_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per ``sequence_id``; the sequence length bounds each group.

    ``token_ids`` holds exactly ``capacity`` little-endian unsigned 32-bit ids: ``n_tokens`` text tokens padded
    with ``pad_id``. ``offsets`` holds the start of each piece, for masking attention between documents, and
    ``doc_ids`` its source document. A sequence over ``capacity`` fails the job. Empty input produces empty output.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        TOKEN_ID_BYTES * capacity,
        lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    overflow_error = raise_error(
        f"the pieces were packed for more than {capacity} tokens"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(col("n_tokens") <= capacity, padded)
        .otherwise(overflow_error)
        .alias("token_ids"),
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )
