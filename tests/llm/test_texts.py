"""Cutting batches of texts into slices of bounded size."""

import pyarrow as pa

from tessera.llm.texts import cut_by_size, measure_texts


def test_slices_hold_all_rows_in_order_and_bounded_bytes():
    texts = [b"ab", None, b"", b"x" * 25, b"abc", b"abcd", b"abcdef", None, b"z" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())],
                                       names=["id", "text"])
    slices = [part.column(1).to_pylist() for part in cut_by_size(batch, 1, at_once=10)]
    assert [t for part in slices for t in part] == texts
    longest = max(len(t or b"") for t in texts)
    assert all(sum(len(t or b"") for t in part) <= 10 + longest for part in slices)
    assert len(slices) > 2


def test_slices_of_an_empty_batch_and_of_empty_texts():
    def cut(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
        return [part.num_rows for part in cut_by_size(batch, 0)]

    assert cut([]) == []
    assert cut([None, b"", None]) == [3]


def test_measures_texts_longer_than_a_slice(spark):
    long = "word " * 1_000_000
    docs = spark.createDataFrame([(1, long), (2, None), (2, "a"), (None, long)], "doc_id long, text string")
    out = measure_texts(docs.coalesce(1), lambda: lambda texts: ((len(t),) for t in texts), "size long")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, len(long)), (2, 0), (2, 1), (None, len(long))], key=str)
