"""Steps of the near-duplicate join."""

from __future__ import annotations

import pyarrow as pa

from loanrisk.llm import near_duplicates
from loanrisk.llm.near_duplicates import DOCUMENTS_TOGETHER, whole_sets
from loanrisk.llm.words import WordHashes
from loanrisk.sources.staging import Workspace


def test_a_task_holds_the_sets_of_a_few_documents_at_a_time():
    n = 5 * DOCUMENTS_TOGETHER + 1
    texts = [None, "", *[" ".join(str(i + j) for j in range(i % 9 + 1)) for i in range(2, n)]]
    parts = list(whole_sets(pa.RecordBatch.from_pydict({"id": list(range(n)), "text": texts}), WordHashes()))
    assert max(len(part) for part in parts) == DOCUMENTS_TOGETHER
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["id"] for row in rows] == list(range(n))
    assert [row["size"] for row in rows] == [0, 0, *[max(1, i % 9 - 3) for i in range(2, n)]]
    assert all(len(row["set"]) == 5 * row["size"] for row in rows)


def test_sets_to_compare_are_written_without_an_exchange(spark, monkeypatch):
    plans, keep = {}, Workspace.keep

    def kept(work, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(work, df, name)

    monkeypatch.setattr(Workspace, "keep", kept)
    # Made up for the test: two long texts that differ in one word, and one of their own.
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" in plans["likely-pairs"]
    assert "Exchange" not in plans["sets-to-compare"]
