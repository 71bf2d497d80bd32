from collections import Counter

from pyspark.sql import functions as F

from skytally.llm.row_marks import mark_records
from tests.llm.corpus import make_documents_df, with_clashing_columns


def test_assigns_unique_marks_only_to_rows_with_skewed_ids(spark, either_method):
    rows = [
        (1, "alone"),
        (2, "twice"),
        (2, "twice"),
        (None, None),
        (None, ""),
        (None, "x"),
        *[(3, "often")] * 50,
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "tags", F.create_map(F.lit("a"), "text")
    )
    marked_rows = mark_records(docs, rows_per_id=2).collect()
    assert Counter(row.record[:2] for row in marked_rows) == Counter(rows)
    assert sorted(row.record.doc_id for row in marked_rows if row.mark is None) == [
        1,
        2,
        2,
    ]
    assert len({row.mark for row in marked_rows} - {None}) == 53


def test_preserves_all_rows_of_heavily_duplicated_id(spark):
    marked_df = mark_records(spark.range(100_001).select(F.lit(1).alias("doc_id")))
    assert tuple(marked_df.agg(F.count("*"), F.count_distinct("mark")).first()) == (
        100_001,
        100_001,
    )
