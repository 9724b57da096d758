"""Feature definitions and table schemas."""

KEY = "id"
PRICE = "sale_price"

# Features in column order. Ints are numeric; strings are categorical, even if they contain digits.
FEATURE_SCHEMA = """
    ms_sub_class string, ms_zoning string, lot_frontage int, lot_area int, street string,
    alley string, lot_shape string, land_contour string, utilities string, lot_config string,
    land_slope string, neighborhood string, condition1 string, condition2 string,

    bldg_type string, house_style string, overall_qual int, overall_cond int, year_built int,
    year_remod_add int, roof_style string, roof_matl string, exterior1st string,
    exterior2nd string, mas_vnr_type string, mas_vnr_area int, exter_qual string,
    exter_cond string, foundation string,

    bsmt_qual string, bsmt_cond string, bsmt_exposure string, bsmt_fin_type1 string,
    bsmt_fin_sf1 int, bsmt_fin_type2 string, bsmt_fin_sf2 int, bsmt_unf_sf int, total_bsmt_sf int,

    heating string, heating_qc string, central_air string, electrical string, first_flr_sf int,
    second_flr_sf int, low_qual_fin_sf int, gr_liv_area int, bsmt_full_bath int,
    bsmt_half_bath int, full_bath int, half_bath int, bedroom_abv_gr int, kitchen_abv_gr int,
    kitchen_qual string, tot_rms_abv_grd int, functional string, fireplaces int,
    fireplace_qu string,

    garage_type string, garage_yr_blt int, garage_finish string, garage_cars int, garage_area int,
    garage_qual string, garage_cond string, paved_drive string,

    wood_deck_sf int, open_porch_sf int, enclosed_porch int, three_ssn_porch int,
    screen_porch int, pool_area int, pool_qc string, fence string, misc_feature string,
    misc_val int,

    mo_sold int, yr_sold int, sale_type string, sale_condition string
"""

FEATURE_TYPES = dict(field.split() for field in FEATURE_SCHEMA.split(","))
FEATURES = tuple(FEATURE_TYPES)
NUMERIC_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "int")
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if FEATURE_TYPES[name] == "string"
)
SOLD_COLUMN_TYPES = {KEY: "bigint", **FEATURE_TYPES, PRICE: "bigint"}

# Right-skewed size features, log1p-transformed for scale-sensitive models.
SKEWED_FEATURES = ("lot_frontage", "lot_area", "first_flr_sf", "gr_liv_area")

# Near-constant or redundant features, used only by the neural network.
EXCLUDED_FEATURES = (
    "street",
    "alley",
    "utilities",
    "condition2",
    "bldg_type",
    "house_style",
    "roof_matl",
    "exterior2nd",
    "mas_vnr_area",
    "bsmt_unf_sf",
    "heating",
    "low_qual_fin_sf",
    "bedroom_abv_gr",
    "tot_rms_abv_grd",
    "fireplaces",
    "garage_yr_blt",
    "garage_qual",
    "pool_qc",
)
SELECTED_FEATURES = tuple(name for name in FEATURES if name not in EXCLUDED_FEATURES)

TABLE_SCHEMAS = {
    "homes_sold": f"id bigint, {FEATURE_SCHEMA}, sale_price bigint",
    "homes_unpriced": f"id bigint, {FEATURE_SCHEMA}",
    "home_csv_lines": "file_name string, line_no bigint, exported_at timestamp, line_text string",
    "outlier_lists": "list_name string, id bigint, note string",
    "saved_oof": """
        experiment string, id bigint, neighborhood string, sale_price bigint, fold int,
        actual_log double, prediction_log double
    """,
    "saved_holdout": "experiment string, id bigint, sale_price bigint, prediction_log double",
    "training_histories": "experiment string, saved_at timestamp, history_json string",
    "trial_log": """
        study string, trial_no bigint, trial_state string, logged_at timestamp, budget int,
        settings_json string, params_json string, fold_scores array<double>
    """,
    "linear_checkpoints": """
        fold int,
        intercept double,
        numbers array<struct<
            feature string, fill double, center double, spread double, weight double>>,
        categories array<struct<
            feature string, fill string, levels array<string>, weights array<double>>>
    """,
    "tree_checkpoints": """
        fold int,
        bias double,
        trees_used int,
        nodes array<struct<
            tree int, node int, feature string, threshold double, levels array<string>,
            left_node int, right_node int, cover bigint, gain double, leaf_value double>>
    """,
    "network_checkpoints": """
        fold int,
        target_mean double,
        target_std double,
        numbers array<struct<feature string, fill double, center double, spread double>>,
        categories array<struct<
            feature string, levels array<string>, vectors array<array<double>>>>,
        layers array<struct<weights array<array<double>>, biases array<double>>>
    """,
}
