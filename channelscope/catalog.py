"""Registry of queries and jobs by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from channelscope.jobs import (
    incremental,
    ingestion,
    promotion,
    publishing,
    registration,
    release,
    retraining,
    scoring,
    training,
)
from channelscope.models import (
    baseline,
    deployments,
    diagnostics,
    drift,
    evaluation,
    features,
    segments,
    tracking,
    validation,
)
from channelscope.plans import (
    audits,
    cities,
    competitors,
    consumers,
    demand,
    estimates,
    panel,
    recommendations,
    sales,
    scores,
)
from channelscope.streaming import market as market_streams
from channelscope.streaming import sales as sales_streams
from channelscope.streaming import serving as serving_streams

QUERY_GROUPS = {
    "Main jobs": (
        publishing.channel_panel_job,
        publishing.channel_panel_from_files,
        publishing.channel_panel_from_exports,
        publishing.channel_panel_from_blocks,
        publishing.open_category_panel,
        training.train_channel_model,
        training.train_from_raw_inputs,
        training.train_from_labelled_csv,
        registration.register_best_run,
        promotion.promote_candidate_model,
        scoring.score_files_job,
        scoring.serve_batch_request,
        release.weekly_release_cycle,
        retraining.drift_triggered_retraining,
    ),
    "Uploads": (
        ingestion.landing_file_status,
        ingestion.landing_column_types,
        ingestion.ingest_retail_files,
        ingestion.ingest_city_files,
        scoring.scoring_signature_check,
    ),
    "Input audits": (
        audits.input_quality_report,
        audits.join_key_audit,
        audits.channel_spelling_audit,
        audits.panel_coverage_gaps,
    ),
    "Steps of the panel": (
        sales.weekly_sales_panel,
        cities.income_quartiles,
        cities.city_income_brackets,
        consumers.consumer_profile,
        consumers.channel_affinity,
        competitors.competitor_impact,
        competitors.weekly_brand_impact,
        panel.panel_features,
        panel.panel_scaling_bounds,
        scores.channel_scores,
    ),
    "Recommendations": (
        scores.channel_ranking,
        scores.weight_sensitivity,
        scores.frozen_bounds_scoring,
        scores.label_restatements,
        recommendations.city_best_channel,
        recommendations.channel_streaks,
        recommendations.channel_transitions,
        recommendations.winner_share_by_tier,
        recommendations.recommended_vs_top_selling,
    ),
    "Sales, consumers and competitors": (
        sales.weekly_channel_sales,
        sales.weekly_sales_trend,
        consumers.flavor_shares,
        consumers.top_flavor,
        consumers.price_sensitivity_crosstab,
        competitors.competitor_leaders,
        demand.preference_vs_sales_share,
        demand.flavor_demand_gap,
        demand.top_skus_per_channel,
        demand.market_factor_correlation,
        segments.city_segments,
    ),
    "Estimates": (
        estimates.approx_unique_customers,
        estimates.approx_median_income,
        estimates.approx_feature_quantiles,
        estimates.approx_sku_reach,
    ),
    "Building models": (
        features.label_codes,
        features.holdout_split,
        features.feature_matrix,
        validation.tune_channel_model,
        validation.cross_validate_model,
        validation.walk_forward_backtest,
        validation.next_week_channel_forecast,
        baseline.softmax_baseline,
        tracking.run_leaderboard,
    ),
    "Judging models": (
        diagnostics.predict_with_probabilities,
        diagnostics.prediction_reasons,
        diagnostics.boosting_round_accuracy,
        diagnostics.permutation_importance,
        evaluation.confusion_matrix,
        evaluation.classification_report,
        evaluation.evaluation_metric_rows,
        evaluation.paired_version_comparison,
        evaluation.accuracy_by_segment,
        deployments.deployment_track_record,
        drift.feature_drift,
        drift.prediction_drift,
    ),
    "Incremental updates": (
        incremental.weekly_sales_upsert,
        incremental.market_factor_upsert,
        incremental.channel_scores_refresh,
    ),
    "Streams": (
        sales_streams.stream_weekly_sales,
        sales_streams.stream_current_recommendation,
        sales_streams.stream_sales_with_factors,
        market_streams.stream_consumer_counts,
        market_streams.stream_brand_impact,
        serving_streams.stream_score_files,
        serving_streams.stream_model_accuracy,
    ),
}

QUERIES = {query.__name__: query for group in QUERY_GROUPS.values() for query in group}
