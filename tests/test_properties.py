"""Laws of the generic operators on small generated inputs."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span
from tessera.operators.relational import with_global_rank

SETTINGS = settings(max_examples=8, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 3)), min_size=0, max_size=40),
       st.integers(1, 6))
def test_global_rank_is_the_sorted_position(spark, rows, parts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id int, a int, b int") \
        .repartition(parts)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in with_global_rank(df, order).collect()}
    expected = sorted(range(len(rows)), key=lambda i: (-rows[i][0], rows[i][1], i))
    assert got == {i: pos + 1 for pos, i in enumerate(expected)}


@pytest.mark.parametrize("months, first, after", [
    (["2024-12"], (2024, 12, 1), (2025, 1, 1)),
    (["2024-05", "2023-11"], (2023, 11, 1), (2024, 6, 1)),
    (["2024-02", "2024-02"], (2024, 2, 1), (2024, 3, 1)),
])
def test_month_span_with_december_gaps_and_any_order(months, first, after):
    assert month_span(months) == (dt.datetime(*first), dt.datetime(*after))


@SETTINGS
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=30))
def test_round_decimal_is_half_away_from_zero_on_written_values(spark, thousandths):
    from decimal import ROUND_HALF_UP, Decimal

    from tessera.functions.scalars import round_decimal

    df = spark.createDataFrame([(k / 1000,) for k in thousandths], "x double")
    got = [r[0] for r in df.select(round_decimal(F.col("x"), 14, 2)).collect()]
    expected = [(Decimal(k) / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for k in thousandths]
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 9)), min_size=1, max_size=20))
def test_payment_labels_cover_every_code(spark, codes):
    from tessera.functions.scalars import OTHER_PAYMENT, PAYMENT_LABELS, payment_label

    df = spark.createDataFrame([(c,) for c in codes], "code int")
    got = [r[0] for r in df.select(payment_label(F.col("code"))).collect()]
    assert got == [PAYMENT_LABELS.get(c, OTHER_PAYMENT) for c in codes]
