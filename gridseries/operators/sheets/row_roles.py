"""Classify rows as titles, headers, data or notes using a model trained on manually labelled sheets.

Features describe the structure of a row and its neighbours rather than their wording, so the model generalises to
other publishers and labels.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_number
from gridseries.functions.periods import MONTH_LABELS, QUARTER_LABELS
from gridseries.functions.text import strip_text
from gridseries.operators.sheets.cells import BAND_ROWS
from gridseries.schemas import ROW_KEY

ROLES = ("title", "header", "subheader", "data", "note")

# Maximum distance, in either direction, at which a non-blank row counts as a neighbour.
_HEADER_LOOKBACK_ROWS = 6
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_YEAR_PATTERN = r"\A(?:19|20)\d\d(?:\.0\z|(?![\d.,-]))"
_ROW_FEATURE_COLUMNS = (
    "n_cells",
    "first_col",
    "n_words",
    "longest",
    "number_share",
    "year_share",
    "period_share",
)

# Fallback used when there are no labelled rows to train a model on.
_HEURISTIC_ROLE_EXPR = """CASE WHEN period_share > 0.5 THEN 'subheader'
                         WHEN year_share >= 0.3 AND n_words > 0 THEN 'header'
                         WHEN number_share > 0 THEN 'data'
                         WHEN row_idx < 10 THEN 'title'
                         ELSE 'note' END"""


def build_row_features(cells: DataFrame) -> DataFrame:
    """Compute structural features per non-blank row. The ``features`` array also covers its four nearest neighbours."""
    label = F.col("label")
    typed_cells = cells.filter("text IS NOT NULL").withColumn(
        "label", strip_text(F.col("text"))
    )
    typed_cells = typed_cells.withColumns(
        {
            "is_number": is_number(label),
            "is_year": label.rlike(_YEAR_PATTERN),
            "is_period": label.isin(*MONTH_LABELS, *QUARTER_LABELS),
        }
    )
    row_stats = typed_cells.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_cells"),
        F.min("col_idx").alias("first_col"),
        F.expr("count_if(NOT (is_number OR is_year OR is_period)) AS n_words"),
        F.max(F.length(label)).alias("longest"),
        *(
            F.expr(f"avg(int(is_{kind})) AS {kind}_share")
            for kind in ("number", "year", "period")
        ),
    )

    # Replicate rows near a band boundary into the adjacent band so that no window has to span a whole sheet.
    bands_expr = f"sequence((bigint(row_idx) - {_HEADER_LOOKBACK_ROWS}) DIV {BAND_ROWS}, (bigint(row_idx) + {_HEADER_LOOKBACK_ROWS}) DIV {BAND_ROWS})"
    band_window = "OVER (PARTITION BY path, sheet, band ORDER BY row_idx)"
    feature_struct = f"struct(row_idx, {', '.join(_ROW_FEATURE_COLUMNS)})"
    neighbours = {
        f"near{i}": F.expr(f"lead({feature_struct}, {offset}) {band_window}")
        for i, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }
    rows = row_stats.withColumn("band", F.expr(f"explode({bands_expr})")).withColumns(
        neighbours
    )

    feature_exprs = ["row_idx", *_ROW_FEATURE_COLUMNS]
    for name in neighbours:
        distance = f"abs({name}.row_idx - row_idx)"
        neighbour_features = [
            distance,
            *(f"{name}.{feature}" for feature in _ROW_FEATURE_COLUMNS),
        ]
        feature_exprs += [
            f"if({distance} <= {_HEADER_LOOKBACK_ROWS}, {feature}, -1)"
            for feature in neighbour_features
        ]
    deduplicated_rows = rows.filter(f"band = row_idx DIV {BAND_ROWS}")
    return deduplicated_rows.selectExpr(
        *ROW_KEY,
        *_ROW_FEATURE_COLUMNS,
        f"array({', '.join(feature_exprs)}) AS features",
    )


def train_role_model(
    features: DataFrame, labels: DataFrame
) -> RandomForestClassificationModel | None:
    """Fit a random forest to the labelled rows, or return None if there are none.

    A row with conflicting labels contributes one training example per distinct label.
    """
    examples = features.join(
        labels.filter(F.col("role").isin(*ROLES)).distinct(), [*ROW_KEY]
    )
    # Deterministic partitioning and ordering make the random sampling, and therefore the model, reproducible.
    partitioned = examples.repartition(
        features.sparkSession.sparkContext.defaultParallelism, *ROW_KEY
    )
    target = (F.array_position(F.lit([*ROLES]), F.col("role")) - 1).cast("double")
    training_df = partitioned.sortWithinPartitions(*ROW_KEY, "role").select(
        array_to_vector(F.col("features")).alias("features"),
        target.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": [*ROLES]}}
        ),
    )
    training_df.persist()
    try:
        if training_df.count() == 0:
            return None
        return RandomForestClassifier(
            numTrees=12, maxDepth=8, featureSubsetStrategy="0.4", seed=1
        ).fit(training_df)
    finally:
        training_df.unpersist()


def predict_roles(
    features: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Predict the ``role`` of each row, falling back to a heuristic if ``model`` is None."""
    if model is None:
        return features.selectExpr(*ROW_KEY, f"{_HEURISTIC_ROLE_EXPR} AS role")
    predictions = model.transform(
        features.withColumn("features", array_to_vector(F.col("features")))
    )
    return predictions.select(
        *ROW_KEY, F.lit([*ROLES])[F.col("prediction").cast("int")].alias("role")
    )


def evaluate_roles(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``recall`` per role, excluding rows with conflicting labels. The null-role row holds overall accuracy."""
    row_labels = labels.groupBy(*ROW_KEY).agg(
        F.min("role").alias("truth"), F.max("role").alias("other")
    )
    labelled_predictions = predictions.join(
        row_labels.filter("truth = other"), [*ROW_KEY]
    )
    outcomes = labelled_predictions.selectExpr(
        "truth AS role", "int(role = truth) AS correct"
    )
    return outcomes.rollup("role").agg(
        F.count("*").alias("n_rows"), F.avg("correct").alias("recall")
    )
