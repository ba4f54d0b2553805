"""Made-up rows without an id, or with a repeated one, change nothing for the others."""

from __future__ import annotations

import pytest

from strata.llm import disclosure, fm_index, suffix_array

PASSAGE = " ".join(f"shared{i}" for i in range(80))
DOCUMENTS = "doc_id long, text string"


@pytest.mark.parametrize("unnamed", [0, 1, 2])
def test_a_copy_without_id_does_not_hide_other_copies(spark, unnamed):
    rows = [(1, PASSAGE), (2, PASSAGE), *[(None, PASSAGE)] * unnamed, (3, "alone")]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    words = {r.doc_id: r.n_removed for r in fm_index.remove_repeated_passages(docs).collect() if r.doc_id}
    assert words == {1: 0, 2: 80, 3: 0}
    size = len(PASSAGE)
    spans = [(r.doc_id, r.n_removed) for r in suffix_array.remove_repeated_strings(docs).collect()]
    assert sorted(spans, key=str) == sorted([(1, size), (2, size), (3, 0), *[(None, 0)] * unnamed], key=str)


def test_a_string_shared_only_with_an_unnamed_row_goes(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (None, PASSAGE)], DOCUMENTS)
    assert {r.doc_id: r.n_removed for r in suffix_array.remove_repeated_strings(docs).collect()} == {1: len(PASSAGE), None: 0}


def test_disclosures_keep_every_row_once(spark):
    """The made-up name Zorblatt stands in every text that names one address, and nowhere else."""
    told = [(i, f"{'abcdefgh'[i]} Zorblatt writes from zb@example.org about {'pqrstuvw'[i] * 5}") for i in range(5)]
    plain = [(10 + i, f"somebody writes about {'pqrstuvw'[i % 8] * 5} from home") for i in range(30)]
    rows = [*told, told[0], (None, told[1][1]), (None, told[1][1]), *plain, (40, None)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, DOCUMENTS).repartition(3)).collect()
    assert len(found) == len(rows)
    terms = [[s.value for s in r.spans if s.kind == "term"] for r in found if any(s.kind == "email" for s in r.spans)]
    assert terms == [["Zorblatt"]] * 8
    assert all(not r.spans for r in found if r.doc_id is not None and r.doc_id >= 10)
