"""Totals of arrays that many tasks produce."""

import numpy as np
import pytest

from scorewright.llm.totals import total


def arrays_of(spark, arrays):
    rows = [(None if a is None else bytearray(a.tobytes()),) for a in arrays]
    return spark.createDataFrame(rows, "sums binary").repartition(12)


@pytest.mark.parametrize("length", [0, 1, 7, 8, 1001])
def test_totals_of_any_length(spark, length):
    arrays = [np.arange(length) * k for k in range(20)]
    found = total(arrays_of(spark, [None, *arrays]), "sums", np.int64)
    assert found.tolist() == sum(arrays).tolist()


def test_totals_by_another_function(spark):
    arrays = [np.array([1, 0, 4], np.uint8), np.array([2, 0, 4], np.uint8)]
    assert total(arrays_of(spark, arrays), "sums", np.uint8, np.bitwise_or).tolist() == [3, 0, 4]


def test_no_array_has_no_total(spark):
    assert total(arrays_of(spark, [None]), "sums", np.int64) is None


def test_driver_receives_one_array_only(spark, monkeypatch):
    arrays = [np.full(1000, k) for k in range(40)]
    rows = arrays_of(spark, arrays)
    collect, received = type(rows).collect, []

    def collect_and_note(self):
        found = collect(self)
        received.extend(len(row["value"]) for row in found)
        return found

    monkeypatch.setattr(type(rows), "collect", collect_and_note)
    assert total(rows, "sums", np.int64).tolist() == sum(arrays).tolist()
    assert sum(received) == arrays[0].nbytes
