"""Tests for the NumPy helpers and workspace cleanup."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.arrays import (
    lengths_to_bounds,
    distinct,
    from_binary,
    from_byte_planes,
    pack,
    row_sums,
    to_binary,
    to_byte_planes,
    unpack,
)
from loadloom.llm.words import lower_ascii, word_hashes
from loadloom.llm.workspace import Workspace
from tests.llm import brute_force


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aAÉé\0 \t\x0b\x1c", max_size=12)
        | st.text("ab", min_size=7, max_size=40)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = from_binary(pa.array(["sliced away", *texts], pa.string())[1:])
    hashes, bounds = word_hashes(lower_ascii(data), offsets)
    expected = [brute_force.lower_words(text) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    words = sum(expected, [])
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
@pytest.mark.parametrize("mask", [0, 0xFF, 0xC00000000000FFFF, 2**64 - 1])
def test_distinct_matches_numpy_unique_across_bit_masks(dtype, mask):
    values = (
        np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64) & np.uint64(mask)
    ).view(dtype)
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    np.testing.assert_equal(distinct(values), (first_indices, inverse))


def test_arrays_round_trip_through_packing_and_binary_columns():
    arrays = [
        np.array([2**64 - 1, 0], np.uint64),
        np.array([], np.int32),
        np.array([True, False]),
        np.arange(9)[::2],
    ]
    for restored, array in zip(unpack(pack(*arrays)), arrays, strict=True):
        np.testing.assert_array_equal(restored, array, strict=True)
    values, bounds = from_binary(
        to_binary(np.arange(5), np.array([0, 2, 2, 5])), np.int64
    )
    assert row_sums(values, bounds).tolist() == [1, 0, 9]


@given(
    st.lists(
        st.lists(
            st.integers(-(2**63), 2**63 - 1) | st.sampled_from([0, 1, 2**16]),
            max_size=5,
        ),
        max_size=5,
    )
)
@settings(deadline=None, derandomize=True, database=None)
def test_byte_plane_rows_decode_in_any_order(rows):
    column = to_byte_planes(
        np.array(sum(rows, []), np.int64), lengths_to_bounds(list(map(len, rows)))
    )
    values, bounds = from_byte_planes(column[::-1], np.int64)
    assert [
        values[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == rows[::-1]


def test_workspace_deletes_only_temporary_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark, "probe") as workspace:
        retained_df = workspace.keep(workspace.store(spark.range(3)))
        temp_df = workspace.store(spark.range(3))
        raise ZeroDivisionError
    assert retained_df.count() == 3
    assert not any(
        os.path.exists(path.removeprefix("file://")) for path in temp_df.inputFiles()
    )
