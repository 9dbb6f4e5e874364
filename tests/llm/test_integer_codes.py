"""Round-trip tests for integer encoding and compression."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.arrays import sizes_to_offsets
from gaugebook.llm.integer_codes import compress, decompress, from_varints, to_varints


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 16_384])))
)
def test_varints_and_compression_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = sizes_to_offsets([len(row) for row in rows])
    decoded, decoded_offsets = from_varints(to_varints(values, offsets))
    assert decoded.tolist() == decompress(compress(values)).tolist() == values.tolist()
    assert decoded_offsets.tolist() == offsets.tolist()
