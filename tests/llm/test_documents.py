"""Test dropping documents within their partitions, without a shuffle."""

import pytest
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from metercast.llm.documents import drop_documents, select_keyed_text
from tests.llm.corpus import documents, edge_case_documents, collect_dicts


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "documents")
    documents(spark, edge_case_documents() * 2).withColumn(
        "place", monotonically_increasing_id()
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("drop_repeats", [False, True])
def test_preserves_partitions_and_row_order_with_broadcast_disabled(
    stored, configure, drop_repeats
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_df = drop_documents(
        stored,
        select_keyed_text(stored.filter("doc_id IN (3, 12) OR text IS NULL")),
        drop_repeats,
    )

    expected, seen = [], set()
    for row in collect_dicts(stored.withColumn("partition", spark_partition_id())):
        document = row["doc_id"], row["text"]
        if (
            row["doc_id"] not in (3, 12)
            and row["text"] is not None
            and not (drop_repeats and document in seen)
        ):
            expected.append(row)
        seen.add(document)
    assert (
        collect_dicts(filtered_df.withColumn("partition", spark_partition_id()))
        == expected
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_nondeterministic_input_fails_the_job(spark):
    nondeterministic_df = spark.range(4).selectExpr(
        "id AS doc_id", "reflect('java.util.UUID', 'randomUUID') AS text"
    )
    with pytest.raises(Exception, match="another order"):
        drop_documents(
            nondeterministic_df, select_keyed_text(nondeterministic_df).limit(0)
        ).count()
