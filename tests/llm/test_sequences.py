import numpy as np
import pytest

from funnelcast.llm.sequences import training_sequences
from funnelcast.operators.frames import create_small_dataframe
from tests.support import assert_same_rows

SCHEMA = "sequence_id long, offset long, doc_id long, length long, token_ids binary"


def ids(*token_ids: int) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


PIECES = [
    (7, 3, None, 1, ids(1)),
    (7, 0, 5, 3, ids(70_000, 0, 1)),
    (8, 0, 6, 2, ids(4, 1)),
]


def test_pieces_are_concatenated_in_order_and_padded(spark):
    expected = [
        (7, 4, ids(70_000, 0, 1, 1), [0, 3], [5, None]),
        (8, 2, ids(4, 1, 300, 300), [0], [6]),
    ]
    assert_same_rows(
        training_sequences(
            create_small_dataframe(spark, PIECES, SCHEMA), 4, pad_id=300
        ),
        expected,
    )


def test_oversized_sequence_raises_instead_of_truncating(spark):
    with pytest.raises(Exception, match="more than 3 tokens"):
        training_sequences(create_small_dataframe(spark, PIECES, SCHEMA), 3).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        training_sequences(create_small_dataframe(spark, [], SCHEMA), 4).collect() == []
    )
