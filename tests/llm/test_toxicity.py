"""Toxicity scores on held-out documents, and the learner's risk estimate."""

from __future__ import annotations

import random

import numpy as np

from shoplens.llm import toxicity

INSULTS = ["grobnik", "smerd", "vraxol"]  # made up for the test


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def insulting(text, seed):
    words = text.split()
    for word in INSULTS[seed % 3:]:
        words[seed % len(words)] = word
    return " ".join(words)


def test_held_out_toxic_documents_are_found(spark, documents, prose):
    rows = [(i, insulting(prose(i, 80), i) if i % 5 == 0 else prose(i, 80)) for i in range(900)]
    rows += [(2000, None), (2001, ""), (2002, "  \n"), (2003, " ".join([insulting(prose(1, 80), 3), prose(2, 20_000)]))]
    # Only confirmed documents have labels, so the rate is given.
    labels = labelled(spark, [(i, 1) for i in range(0, 600, 5)])
    docs = documents(rows).selectExpr("*", "0 as toxic", "0.5D as score")
    result = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels, prior=0.2).collect()}
    assert len(result) == len(rows)
    assert all(result[i].predicted == (i % 5 == 0) for i in range(600, 900))
    assert all(result[i].predicted == 0 for i in (2000, 2001, 2002)) and result[2003].predicted == 1


def test_labels_that_confirm_nothing(spark, documents, prose):
    docs = documents([(1, prose(1, 50)), (1, prose(1, 50))])
    for rows in ([], [(1, 0)], [(None, 1)], [(7, 1)]):
        assert [row.score for row in toxicity.score_toxicity(docs, labelled(spark, rows)).collect()] == [0.0, 0.0]
    assert toxicity.score_toxicity(documents([]), labelled(spark, [(1, 1)])).count() == 0


def test_unlabelled_toxic_text_does_not_count_as_clean():
    source = random.Random(4)

    def rows(toxic, n):
        return [np.array(sorted({source.randrange(100, 200) for _ in range(9)} | ({7} if toxic else set()))) for _ in range(n)]

    columns, weights, offset = toxicity.fit(rows(True, 400), rows(True, 300) + rows(False, 700), prior=0.3)
    score = toxicity.sigmoid(offset + weights[list(columns).index(7)])
    assert score > 0.8 and toxicity.sigmoid(np.array(offset)) < 0.1
    # With every unlabelled document toxic, the risk on clean text would fall below zero without bound.
    assert toxicity.clean_risk(np.full(5, 4.0), np.full(5, -4.0), 0.5) < 0
