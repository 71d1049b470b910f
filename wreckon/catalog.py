"""Registry of queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

from wreckon.jobs import (
    amendments,
    case_files,
    deliveries,
    exports,
    incremental,
    monthly_counts,
    public_release,
)
from wreckon.models import (
    charge_classes,
    damage_topics,
    forecast,
    unit_risks,
    zip_segments,
)
from wreckon.plans.estimates import audit_sample, sketched
from wreckon.plans.listings import records
from wreckon.plans.networks import hotspots, linkage, rings
from wreckon.plans.quality import cleaning, drift, identities, keys, profile
from wreckon.plans.report import answers, background, confidence, editions
from wreckon.plans.statistics import casualties, patterns, risks, vehicles
from wreckon.plans.timelines import backlog, histories, survival, trends
from wreckon.streaming import bursts, counts, ingest, matches

_ALL_QUERIES = (
    answers.male_fatality_crashes,
    answers.two_wheeler_vins,
    answers.top_state_female_crashes,
    answers.injury_makes_rank_5_to_15,
    answers.top_ethnicity_per_body_style,
    answers.top_alcohol_zips,
    answers.insured_heavy_damage_crashes,
    answers.top_speeding_makes,
    answers.headline_counts,
    background.top_plate_states,
    background.top_vehicle_colors,
    background.keyword_text_lists,
    background.injury_make_scorecard,
    background.speeding_make_funnel,
    background.heavy_damage_without_property_loss,
    editions.crash_report_by_year,
    editions.crash_report_as_of,
    confidence.ranking_confidence,
    deliveries.delivery_schema_inference,
    deliveries.delivery_quarantine,
    deliveries.delivery_units_ingest,
    deliveries.crash_report_from_deliveries,
    incremental.incremental_delivery_load,
    amendments.units_merge_amendments,
    amendments.unit_version_history,
    amendments.make_rank_shift_after_amendments,
    monthly_counts.late_report_refresh,
    exports.charges_csv_export,
    exports.crash_summary_table,
    case_files.crash_document_export,
    public_release.person_public_release,
    records.distinct_unit_rows,
    records.person_unit_full_join,
    records.unit_damage_pairs,
    records.charged_person_vehicles,
    records.units_with_injured_person,
    vehicles.make_style_counts,
    vehicles.vin_crash_ranking,
    vehicles.top_make_per_zip,
    vehicles.uninsured_share_by_state,
    casualties.severity_by_body_style,
    casualties.casualty_cube,
    casualties.two_vehicle_injury_matrix,
    casualties.county_alcohol_rates,
    patterns.charge_pair_lift,
    patterns.frequent_injury_patterns,
    risks.belt_risk_ratios,
    risks.fault_ratio_by_age,
    risks.road_injury_screening,
    profile.column_profile,
    keys.orphan_key_audit,
    keys.conflicting_unit_records,
    keys.duplicate_crash_reports,
    identities.vin_validity_audit,
    identities.vin_identity_conflicts,
    identities.make_spelling_map,
    cleaning.report_changes_after_cleaning,
    drift.delivery_code_drift,
    trends.monthly_casualty_trend,
    trends.county_rolling_crashes,
    backlog.report_backlog_nowcast,
    histories.vin_crash_history,
    histories.secondary_crashes,
    survival.repeat_crash_survival,
    rings.vehicle_crash_components,
    rings.vehicle_hops_from_repeat_pairs,
    rings.collision_ring_core,
    hotspots.crash_hotspot_clusters,
    linkage.driver_record_linkage,
    sketched.approx_crashes_per_make,
    sketched.approx_vins_by_period,
    sketched.approx_report_delay_quantiles,
    sketched.approx_frequent_charges,
    audit_sample.stratified_crash_sample,
    ingest.stream_person_ingest,
    ingest.stream_latest_amendments,
    counts.stream_female_crashes_by_state,
    counts.stream_alcohol_zip_counts,
    counts.stream_daily_county_crashes,
    matches.stream_male_fatality_alerts,
    matches.stream_speeding_charge_match,
    bursts.stream_road_crash_bursts,
    unit_risks.injury_risk_model,
    unit_risks.alcohol_result_imputation,
    charge_classes.charge_class_model,
    zip_segments.zip_profile_clusters,
    forecast.county_crash_forecast,
    damage_topics.damage_text_topics,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
