"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each statement runs over the base tables registered as views under their own
names; the tests compare the Spark jobs with them.  The statements live next
to their jobs; this module only gathers them by job name.
"""

from __future__ import annotations

from . import listings, panel, requests, rules, tables


def _collect(module, names: list[str]) -> dict[str, str]:
    return {n: getattr(module, n.upper() + "_SQL") for n in names}


LIBRARY_SQL: dict[str, str] = {
    **_collect(
        listings,
        ["listing_features", "ensemble_features", "listing_ingest", "date_year", "days_since", "months_since", "floor_bucket",
         "product_feature", "category_cross", "log_target", "restore_target"],
    ),
    **_collect(
        tables,
        ["null_profile", "scoring_drift", "value_counts", "cardinality", "drop_columns", "cast_keys", "missing_flag", "fill_constant",
         "pack_training_rows", "target_encode", "count_encode", "apply_statistics", "group_stat_features",
         "ordinal_encode", "inverse_transform", "scale_min_max", "scale_standard", "scale_robust", "holdout_split",
         "kfold_shuffled", "kfold_contiguous", "sequence_ids"],
    ),
    **_collect(
        panel,
        ["filter_short_series", "filter_active_series", "lookup_labels", "fill_group_mean", "fill_group_median",
         "fill_group_mode", "fill_zero", "fill_forward", "fill_backward", "calendar_features", "group_scale",
         "group_unscale", "state_roundtrip", "hotel_panel_prepare", "panel_calendar_features", "panel_coverage"],
    ),
    **_collect(requests, ["labelled_text_clean", "rule_confusion", "unmatched_requests"]),
    **_collect(
        rules,
        ["rule_catalogue_load", "join_rules_inner", "join_rules_left", "prepare_text", "pool_embeddings",
         "l2_normalize", "cosine_similarity", "similarity_join", "best_rule_match", "rule_prediction",
         "rule_prediction_stream", "micro_f1", "abstention_f1", "stratified_split", "shuffle_rows", "rule_matching",
         "negative_sample", "training_pairs", "smooth_labels", "threshold_sweep"],
    ),
}
