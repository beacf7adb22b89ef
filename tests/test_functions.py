"""Tests for column expressions and sketches against pure-Python reference results."""

import json
import random
from datetime import date

import numpy as np
import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, lit

from metercast.functions.dates import time_index
from metercast.functions.holidays import easter_sunday
from metercast.functions.numbers import two_decimals
from metercast.functions.selections import listed_items
from metercast.operators.evaluation import QUANTILES, compute_score_quantiles
from metercast.operators.measures import select_measures
from metercast.operators.readings import estimate_entity_counts
from tests.building import table
from tests.comparing import to_sorted_pandas


def evaluate(spark, column_fn, values: list, data_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_easter_sunday_matches_dateutil(spark):
    years = list(range(1583, 4100))
    assert evaluate(spark, easter_sunday, years, "int") == [
        easter(year) for year in years
    ]


def test_two_decimals_rounds_half_to_even(spark):
    actual = evaluate(
        spark, two_decimals, [0.125, 0.375, 1.005, None, -0.001], "double"
    )
    assert list(map(repr, actual)) == ["0.12", "0.38", "1.0", "0.0", "0.0"]


def test_time_index_counts_thirty_day_periods(spark):
    months = [date(2023, month, 1) for month in range(1, 6)]
    assert evaluate(
        spark, lambda date_col: time_index(date_col, lit(months[0])), months, "date"
    ) == [0, 1, 1, 3, 4]


def reference_items(text: str) -> set[str]:
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return set()
    lists = (
        [value for value in document.values() if isinstance(value, list)]
        if isinstance(document, dict)
        else []
    )
    return {
        str(item)
        for items in lists
        for item in items
        if type(item) in (str, int) and item
    }


def test_listed_items_matches_json_parser_on_malformed_documents(spark):
    # Generate synthetic JSON documents and deliberately corrupt about half of them.
    rng = random.Random(0)
    literals = '0 -0 7 -7 7.0 7e0 123456789012345678901234567890123456789012 null true NaN "" "0" "7" "s" "[1]"'.split()
    literals += [r'"a\"b\\"', r'"é\n"', '" x "', '{"k":1,"k":[2]}', "[3]", '"end"']

    def generate_document() -> str:
        values = [
            f"[{' , '.join(rng.choices(literals, k=rng.randrange(5)))}]"
            for _ in range(3)
        ] + literals[:9:4]
        keys = rng.choices(["a", "b", "end"], k=3)
        text = "{" + ",".join(f'"{key}":\n{rng.choice(values)}' for key in keys) + "}"
        offset = rng.choice([0, len(text), rng.randrange(len(text))])
        corrupted_prefix = text[:offset] + rng.choice(
            ["", " ", ",", "]", "}", '"', "\\", "'", "0", "\t", "[", ",{}"]
        )
        return rng.choice([text, corrupted_prefix + text[offset + rng.randrange(2) :]])

    texts = [generate_document() for _ in range(4000)]
    texts += [
        "",
        "null",
        '{"a":[1]},{"end":""}',
        '{"a":"[1]"}',
        json.dumps({"a": ["\n" * 50_000, *range(50_000)]}),
    ]
    for text, items in zip(texts, evaluate(spark, listed_items, texts, "string")):
        assert sorted(items) == sorted(reference_items(text)), text


def test_select_measures_projects_columns_and_rejects_unknown_names(spark):
    readings_df = table(spark, "actual_data", [])
    selected_df = select_measures(readings_df, ["pod_id"], ["nontou_kwh", "peak_kwh"])
    assert selected_df.columns == ["pod_id", "peak_kwh", "nontou_kwh"]
    assert len(select_measures(readings_df, []).columns) == 8
    with pytest.raises(ValueError, match="PEAK"):
        select_measures(readings_df, [], ["PEAK"])


def test_entity_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    readings_df = spark.range(1, 200_000).selectExpr(
        "DATE '2025-01-09' AS reporting_month",
        "nullif(string(length(id)), '1') AS tariff_id",
        "'' AS customer_id",
        "string(id) AS pod_id",
    )
    baseline = to_sorted_pandas(
        estimate_entity_counts(readings_df.coalesce(1)), "line_count"
    )
    duplicated = to_sorted_pandas(
        estimate_entity_counts(readings_df.union(readings_df).repartition(5)),
        "line_count",
    )
    np.testing.assert_allclose(
        baseline.pods, [9, 90, 900, 9000, 90_000, 100_000], rtol=0.03
    )
    assert list(duplicated.pods) == list(baseline.pods) and set(baseline.customers) == {
        1
    }
    assert list(duplicated.line_count) == list(2 * baseline.line_count)


def test_quantiles_have_low_rank_error_and_ignore_duplicates_and_non_finite_scores(
    spark,
):
    folds_df = spark.range(1, 50_001).selectExpr(
        "id AS request_id",
        *[
            f"'x' AS {name}"
            for name in ("customer_id", "pod_id", "measure_name", "fold_no")
        ],
        "double(id) AS mae",
        "double('NaN') AS rmse",
        "double('-inf') AS r2",
    )
    (actual,) = compute_score_quantiles(
        folds_df.union(folds_df.where("request_id < 20000"))
    ).collect()
    assert (actual.metric, actual.scores) == ("mae", 50_000)
    assert [actual[name] for name in QUANTILES] == pytest.approx(
        [q * 50_000 for q in QUANTILES.values()], abs=100
    )
