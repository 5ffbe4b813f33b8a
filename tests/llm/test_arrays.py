import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm.arrays import stable_argsort

# Include large, nearly equal keys: they differ only in the low bits that are dropped to make room for the indices.
KEYS = st.integers(0, 5) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)


@settings(deadline=None, database=None)
@given(st.lists(KEYS, max_size=70))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
