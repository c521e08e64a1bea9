"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline


def test_near_copies_are_removed_by_row(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (2, two), (2, one), (3, two), (4, three), (None, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for given, want in ((docs, [(1, one), (2, two), (4, three), (None, None)]), (docs.where("doc_id > 2"), [(3, two), (4, three)])):
        found = [tuple(r) for r in corpus_pipeline.keep_distinct(spark, given, "").collect()]
        assert sorted(found, key=str) == sorted(want, key=str)


def test_repeated_ids_leave_other_columns_as_they_are(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, 10), (1, "another text under the same id", 20), (2, text, 30), (None, "a text without an id", 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.row_number for r in kept.collect()) == [10, 20, 40]
