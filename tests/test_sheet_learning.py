from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from gridseries.jobs.models import write_role_model
from gridseries.layouts import PRESETS, build_layout_table
from gridseries.operators.sheets import row_roles
from gridseries.operators.sheets.cells import BAND_ROWS
from gridseries.operators.sheets.extract import extract
from gridseries.operators.sheets.layout_inference import infer_layouts
from gridseries.plans import learning
from gridseries.schemas import ROW_KEY
from gridseries.sources.tables import read_tables
from gridseries.storage.workspace import materialize
from tests.support import create_df, grid_to_cells, collect_sorted_rows, run_sql
from tests.workbooks import EMPLOYMENT_GRID, INVESTMENT_GRID, PANEL_GRID

HELD_OUT_LABELS_SQL = """
SELECT path, sheet, row_idx, list(DISTINCT role) AS roles FROM row_roles
WHERE role IS NOT NULL AND path NOT IN (SELECT path FROM workbook_releases WHERE published_at < '2025-07-01')
GROUP BY ALL"""


def test_role_model_is_accurate_on_held_out_workbooks_and_can_be_reloaded(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    predictions = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            learning.classify_sheet_rows(spark, str(data_dir), str(tmp_path))
        )
    }
    non_blank_rows = run_sql(
        "SELECT DISTINCT path, sheet, row_idx FROM sheet_cells WHERE text IS NOT NULL",
        data_dir,
    )
    assert predictions.keys() == {
        tuple(row.values()) for row in non_blank_rows.to_pylist()
    }

    labels = {
        tuple(row.values())[:3]: row["roles"]
        for row in run_sql(HELD_OUT_LABELS_SQL, data_dir).to_pylist()
    }
    assert {
        key for key, (_, held_out) in predictions.items() if held_out
    } == labels.keys()
    matches_by_role = defaultdict(list)
    for key, roles in labels.items():
        if len(roles) == 1:
            matches_by_role[roles[0]].append(predictions[key][0] == roles[0])
    recalls = {role: np.mean(matches) for role, matches in matches_by_role.items()}
    accuracy = np.concatenate(list(matches_by_role.values())).mean()
    assert accuracy >= 0.93 and np.mean(list(recalls.values())) >= 0.85
    reported_recalls = {
        row["role"]: row["recall"]
        for row in pq.read_table(tmp_path / "evaluation").to_pylist()
    }
    assert reported_recalls == pytest.approx({**recalls, None: accuracy})

    model = RandomForestClassificationModel.load(str(tmp_path / "model"))
    features_df = row_roles.build_row_features(
        *read_tables(spark, str(data_dir), "sheet_cells")
    )
    assert collect_sorted_rows(row_roles.predict_roles(features_df, model)) == [
        (*key, role) for key, (role, _) in predictions.items()
    ]


def test_held_out_labels_do_not_influence_predictions(spark, tmp_path):
    paths = ("early", "late", "undated", "unregistered")
    cells_df = create_df(
        spark,
        "sheet_cells",
        [cell for path in paths for cell in grid_to_cells(path, "S", EMPLOYMENT_GRID)],
    )
    releases = [
        ("early", None, None, datetime(2025, 6, 30)),
        ("late", None, None, datetime(2025, 7, 1)),
        ("undated",),
    ]
    labels = [
        (path, "S", row_idx, "data" if path == "early" else "note")
        for path in paths
        for row_idx in range(7)
    ]
    labels.append(("early", "S", 0, None))
    input_dfs = (
        cells_df,
        create_df(spark, "row_roles", labels),
        create_df(spark, "workbook_releases", releases),
    )
    roles_df = write_role_model(*input_dfs, datetime(2025, 7, 1), str(tmp_path))
    assert set(collect_sorted_rows(roles_df, "path", "role", "held_out")) == {
        (path, "data", path != "early") for path in paths
    }


def test_role_prediction_falls_back_to_heuristic_without_labels(spark):
    features_df = row_roles.build_row_features(
        create_df(spark, "sheet_cells", grid_to_cells("book", "S", INVESTMENT_GRID[:7]))
    )
    model = row_roles.train_role_model(features_df, create_df(spark, "row_roles", []))
    roles = [
        role
        for _, role in collect_sorted_rows(
            row_roles.predict_roles(features_df, model), "row_idx", "role"
        )
    ]
    assert roles == ["title", "title", "header", "subheader", "data", "data"]


def test_row_features_include_adjacent_rows_across_band_boundaries(spark):
    cells = grid_to_cells("inside", "S", INVESTMENT_GRID, 50) + grid_to_cells(
        "across", "S", INVESTMENT_GRID, BAND_ROWS - 4
    )
    features_df = row_roles.build_row_features(create_df(spark, "sheet_cells", cells))
    features_without_position = [
        row[-1][1:] for row in collect_sorted_rows(features_df, *ROW_KEY, "features")
    ]
    assert features_without_position[:9] == features_without_position[9:]


def test_inferred_layouts_extract_values_from_unknown_sheets(spark):
    sheets = {
        "Cuadro 5": INVESTMENT_GRID,
        "Anexo A3": [row[:6] for row in PANEL_GRID],
        "assets": [
            ["Title"],
            ["Code", "Item", 2020],
            [None, None, "I", "II"],
            ["A1", "Sheds", 1, 2],
            ["Source: none"],
        ],
        "trades": [["Trade", 2021], [None, "Ene", "Feb"], ["Masons", 3, 4]],
        "sectors": [["Sector", 2022], [None, "III", "IV"], ["Mining", 5, "-"]],
        "works": [
            [None, "Year", "Term", "All", "Kind"],
            [None, None, None, None, "Roads"],
            [None, 2023, "I", 6, 7],
        ],
        "contents": [["Contents"], ["works", "A list of works"]],
    }
    cells = [
        cell
        for path in "ab"
        for sheet, grid in sheets.items()
        for cell in grid_to_cells(path, sheet, grid)
    ]
    cells = create_df(spark, "sheet_cells", cells)
    manual_labels = [
        ("a", "trades", 0, "header"),
        ("b", "trades", 0, "note"),
        ("a", "works", 0, None),
    ]
    labels_df = create_df(spark, "row_roles", manual_labels)
    proposals_df = materialize(
        infer_layouts(cells, [build_layout_table(spark, PRESETS)], labels_df)
    )

    assert collect_sorted_rows(
        proposals_df,
        "indicator",
        "kind",
        "header_labels",
        "row_label",
        "value_col",
        "last_date",
    ) == [
        (
            "assets - A1 - Sheds",
            "quarterly_crosstab",
            ["Code", "Item"],
            "A1",
            None,
            date(2020, 6, 30),
        ),
        (
            "sectors - Mining",
            "labelled_quarterly_crosstab",
            ["Sector"],
            "Mining",
            None,
            date(2022, 9, 30),
        ),
        (
            "trades - Masons",
            "monthly_crosstab",
            ["Trade"],
            "Masons",
            None,
            date(2021, 2, 1),
        ),
        (
            "works - All",
            "quarterly_panel",
            ["Year", "Term"],
            None,
            3,
            date(2023, 3, 31),
        ),
        (
            "works - Roads",
            "quarterly_panel",
            ["Year", "Term"],
            None,
            4,
            date(2023, 3, 31),
        ),
    ]
    labeled_proposals_df = proposals_df.filter("n_confirmed + n_contradicted > 0")
    assert collect_sorted_rows(
        labeled_proposals_df, "sheet", "n_confirmed", "n_contradicted", "n_workbooks"
    ) == [("trades", 1, 1, 2)]
    extracted_df = extract(
        cells.filter(F.col("path") == "a"), proposals_df
    ).figures.dropna(subset="value")
    assert collect_sorted_rows(extracted_df, "value") == [
        (value,) for value in range(1, 8)
    ]


def test_layout_inference_scopes_rows_and_periods_to_each_block(spark):
    trades_grid = [["Trade", 2020], [None, "Ene", "Feb"], ["Masons", 1, 2], []]
    works_grid = [[None, "Year", "Term", "All"], [], [None, 2023, "I", 6]]
    sheets = {
        "two kinds": [
            *trades_grid,
            ["Sector", 2023],
            [None, "III", "IV"],
            ["Mining", 5, 6],
        ],
        "same header": [
            *trades_grid,
            ["Trade", 2021],
            [None, "Ene", "Feb"],
            ["Masons", 3, 4],
            ["Roofers", 7, 8],
        ],
        "two panels": [
            *works_grid,
            [None, "Period", "Part", "Paid"],
            [],
            [None, 2024, "I", 9],
        ],
    }
    # One month is not enough to detect a header, but the layout inferred from the other workbook still extracts it.
    cells = grid_to_cells(
        "b", "two kinds", [["Trade", 2020], [None, "Ene"], ["Masons", 1]]
    )
    cells = create_df(
        spark,
        "sheet_cells",
        cells + [cell for item in sheets.items() for cell in grid_to_cells("a", *item)],
    )
    inferred_df = materialize(
        infer_layouts(
            cells,
            [build_layout_table(spark, PRESETS)],
            create_df(spark, "row_roles", []),
        )
    )

    proposals_df = inferred_df.filter("layout_id IS NOT NULL")
    assert collect_sorted_rows(
        proposals_df, "indicator", "status", "first_date", "last_date", "first_missed"
    ) == [
        ("same header - Masons", "proposed", date(2020, 1, 1), date(2020, 2, 1), "a:4"),
        ("two kinds - Masons", "proposed", date(2020, 1, 1), date(2020, 2, 1), None),
        ("two kinds - Mining", "proposed", date(2023, 9, 30), date(2023, 12, 31), None),
        ("two panels - Paid", "proposed", date(2024, 3, 31), date(2024, 3, 31), None),
    ]
    assert collect_sorted_rows(
        inferred_df.filter("layout_id IS NULL"),
        "indicator",
        "status",
        "n_blocks_missed",
    ) == [
        ("same header - Roofers", "crosses_blocks", 1),
        ("two panels - All", "crosses_blocks", 0),
    ]
