"""Objects that Python workers keep between tasks, and the batches they get."""

import weakref

import pyarrow as pa

from barsight.llm.common import BATCH_ROWS, for_worker, saved


class Memo(dict):
    pass


def test_a_new_memo_replaces_the_last_one():
    first = for_worker("first model", Memo)
    assert for_worker("first model", Memo) is first
    gone = weakref.ref(first)
    del first
    for_worker("second model", Memo)
    assert gone() is None


def test_saved_hands_python_few_rows_at_once(spark):
    usual = spark.conf.get(BATCH_ROWS)
    sizes = spark.range(0, 100, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    assert {r.n for r in saved(sizes, "sizes", 20).collect()} == {20}
    assert [r.n for r in saved(sizes, "sizes").collect()] == [100]
    assert spark.conf.get(BATCH_ROWS) == usual
