"""Pivot each territory's monthly and quarterly indicators into a wide quarterly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import quarter_end
from gridseries.operators.series.points import get_series_points

# Topics defined in the data dictionary.
TOPICS = (
    "empleo",
    "inversion",
    "obras_total",
    "obras_caminos",
    "obras_rieles",
    "obras_aguas",
    "obras_canteras",
    "obras_varias",
)


def build_quarterly_wide_table(
    tidy: DataFrame,
    dictionary: DataFrame,
    topics: Sequence[str] = TOPICS,
    counted_topics: Sequence[str] = ("empleo",),
) -> DataFrame:
    """Compute the mean value per territory and quarter, with one column per topic.

    Each of ``counted_topics`` also gets a point count, which shows whether a monthly topic's quarter is complete.
    """
    topic, date = F.col("topic"), F.col("date")
    entries = dictionary.filter(F.col("territory").isNotNull() & topic.isin(*topics))
    points = get_series_points(tidy).join(
        entries.select("indicator", "territory", "topic"), "indicator"
    )
    return points.groupBy(
        "territory", quarter_end(F.year(date), F.quarter(date)).alias("date")
    ).agg(
        *(F.avg(F.when(topic == name, F.col("value"))).alias(name) for name in topics),
        *(F.count_if(topic == name).alias(f"n_{name}") for name in counted_topics),
    )
