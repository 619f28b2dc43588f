"""Catalog of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitelens.plans import area, deals, model, proximity, reports, sample, vendor
from sitelens.sources import sites
from sitelens.streaming import deal_stream, vendor_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # vendor records and the sample
    "latest_vendor_match": vendor.latest_vendor_match,
    "building_profile": vendor.building_profile,
    "landlord_profile": vendor.landlord_profile,
    "pricing_tier_encoding": vendor.pricing_tier_encoding,
    "vendor_match_tie_audit": vendor.vendor_match_tie_audit,
    # deals
    "deal_application_claim_rows": deals.deal_application_claim_rows,
    "deal_counts": deals.deal_counts,
    "deal_means": deals.deal_means,
    "applicant_means": deals.applicant_means,
    "employment_shares": deals.employment_shares,
    "rent_over_income": deals.rent_over_income,
    "deal_tenure_rates": deals.deal_tenure_rates,
    "positive_tenure_rates": deals.positive_tenure_rates,
    "deal_features": sample.deal_features,
    "hot_building_deal_audit": deals.hot_building_deal_audit,
    "landlord_deal_exposure": deals.landlord_deal_exposure,
    "deal_features_by_month": deals.deal_features_by_month,
    # metro and ZIP statistics
    "unemployment_period_rows": area.unemployment_period_rows,
    "unemployment_features": area.unemployment_features,
    "zip_cbsa_crosswalk": area.zip_cbsa_crosswalk,
    "income_features": area.income_features,
    "rent_features": area.rent_features,
    "zip_poi_counts": area.zip_poi_counts,
    "poi_per_zip": area.poi_per_zip,
    "zip_income_parsing": area.zip_income_parsing,
    "building_metro_enrichment": area.building_metro_enrichment,
    "building_zip_enrichment": area.building_zip_enrichment,
    "population_per_poi": area.population_per_poi,
    "zip_crosswalk_audit": area.zip_crosswalk_audit,
    "income_duplicate_audit": area.income_duplicate_audit,
    "rent_area_audit": area.rent_area_audit,
    "metro_market_snapshot": area.metro_market_snapshot,
    # sites and proximity
    "poi_source_load": sites.poi_source_load,
    "school_directory": proximity.school_directory,
    "college_size_setting": proximity.college_size_setting,
    "hospital_flags": proximity.hospital_flags,
    "nearest_college_km": proximity.nearest_college_km,
    "college_radius_counts": proximity.college_radius_counts,
    "college_size_counts": proximity.college_size_counts,
    "college_cost_means": proximity.college_cost_means,
    "college_features": proximity.college_features,
    "hospital_features": proximity.hospital_features,
    "law_enforcement_features": proximity.law_enforcement_features,
    "school_features": proximity.school_features,
    "elementary_school_nearest_split": proximity.elementary_school_nearest_split,
    "college_pairs_within_75km": proximity.college_pairs_within_75km,
    "school_pairs_within_10km": proximity.school_pairs_within_10km,
    "proximity_features": proximity.proximity_features_all,
    "nearest_site_km": proximity.nearest_site_km,
    "nearest_site_by_zip": proximity.nearest_site_by_zip,
    "claim_vintages": deals.claim_vintages,
    "sample_feature_report": reports.sample_feature_report,
    "unmatched_building_classes": model.unmatched_building_classes,
    # state medians and the sample
    "walk_scores_clean": sample.walk_scores_clean,
    "state_medians": sample.state_medians,
    "walkability_state_ratios": sample.walkability_state_ratios,
    "approx_state_medians": sample.approx_state_medians,
    "typed_source_read": sample.typed_source_read,
    "building_feature_table": sample.building_feature_table,
    "state_median_ratios": sample.state_median_ratios,
    "sample_state_medians": sample.sample_state_medians,
    "development_sample": sample.development_sample,
    "building_class_model": model.building_class_model,
    "class_model_evaluation": model.class_model_evaluation,
    # streams
    "building_deal_stream_counts": deal_stream.building_deal_stream_counts,
    "vendor_match_upsert": vendor_stream.vendor_match_upsert,
}
