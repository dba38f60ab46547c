"""Job registry by subject. Each job is called as ``job(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from reelcare.models import embeddings, film_models, patient_models, shelves
from reelcare.plans.claims import (
    audits,
    code_sets,
    cohort_sql,
    cohorts,
    coverage,
    eligibility,
    estimates,
    evidence,
    history,
    intake,
    journeys,
    payers,
    reports,
    reruns,
    validated,
)
from reelcare.plans.films import (
    browse,
    catalog,
    credits,
    extension,
    lineage,
    lookup,
    masters,
    match_keys,
    nested,
    network,
    profiles,
    recommend,
    reconciliation,
    scraped,
    titles,
    trends,
    updates,
    validation,
)
from reelcare.streaming import film_streams, patient_streams, payer_streams

SUBJECTS = {
    "Film catalog": (
        catalog.film_catalog_flat,
        nested.film_catalog_nested,
        catalog.film_catalog_merged,
        scraped.film_catalog_scraped,
        catalog.film_catalog_final,
        lineage.film_catalog_lineage,
        extension.film_catalog_extension,
        nested.film_country_labels,
        scraped.film_page_tables,
        scraped.title_genre_lookup,
        updates.film_catalog_upsert,
        masters.film_master_records,
        browse.catalog_by_year,
        browse.film_row_preview,
        lookup.catalog_lookup,
        browse.film_feature_text,
        match_keys.film_user_functions,
    ),
    "Film data quality": (
        profiles.film_filter_attrition,
        profiles.film_missing_values,
        profiles.film_value_counts,
        profiles.films_per_year,
        profiles.film_numeric_summary,
        profiles.film_key_summary,
        profiles.genre_vocabulary,
        validation.film_source_validation,
        nested.film_unreadable_cells,
        scraped.film_page_gaps,
        titles.film_source_conflicts,
        titles.film_title_collisions,
        titles.catalog_source_mix,
        titles.film_title_fuzzy_matches,
        reconciliation.film_catalog_reconciliation,
    ),
    "Film analysis and recommendations": (
        recommend.similar_films,
        recommend.similar_films_all,
        credits.film_credit_members,
        credits.director_actor_pairs,
        trends.genre_year_trends,
        network.film_series_groups,
        network.actor_influence,
        network.actor_separation,
        network.approx_similar_casts,
    ),
    "Monthly eligibility job": (
        code_sets.cohort_code_sets,
        code_sets.diagnosis_type_labels,
        code_sets.comorbidity_code_sets,
        cohorts.claim_cohort_flags,
        cohort_sql.cohort_sql_calls,
        cohorts.patient_cohort_flags,
        cohorts.patient_comorbidity_flags,
        payers.best_guess_plan,
        payers.resolved_plan,
        payers.plan_opt_in,
        coverage.formulary_status,
        eligibility.patient_profile,
        eligibility.patient_eligibility,
        evidence.eligibility_evidence,
        validated.validated_eligibility,
    ),
    "Claims reports": (
        reports.eligibility_funnel_counts,
        reports.plan_access_summary,
        reports.effective_access_summary,
        reports.eligibility_segments,
        reports.cohort_overlap,
        reports.profile_fanout_audit,
        history.cohort_monthly_backfill,
        history.cohort_flags_monthly_merge,
        coverage.formulary_status_spells,
        coverage.fills_with_coverage,
        coverage.coverage_change_impact,
        reruns.effective_access_history,
        reruns.eligibility_feed_impact,
        journeys.patient_plan_years,
        journeys.diagnosis_to_treatment,
        journeys.brand_switches,
        journeys.treatment_persistence,
        journeys.frequent_diagnosis_sets,
        estimates.approx_plan_patients,
        estimates.approx_claim_lag_quantiles,
        estimates.approx_heavy_keys,
        estimates.approx_brand_overlap,
    ),
    "Claims data quality": (
        intake.claims_load_validation,
        validated.quarantine_impact,
        intake.claims_upsert,
        audits.claims_window_coverage,
        audits.claims_feed_overlap,
        audits.unlisted_claim_codes,
        audits.code_set_usage,
        audits.patient_id_match_audit,
        audits.plan_guess_agreement,
        audits.patient_identity_clusters,
    ),
    "Streams": (
        patient_streams.stream_patient_cohorts,
        patient_streams.stream_fills_after_diagnosis,
        patient_streams.stream_treatment_episodes,
        payer_streams.stream_distinct_claims,
        payer_streams.stream_plan_activity,
        payer_streams.stream_best_guess_plan,
        payer_streams.stream_formulary_status,
        film_streams.stream_film_pages,
    ),
    "Models": (
        film_models.film_rating_model,
        film_models.film_genre_model,
        shelves.film_genre_clusters,
        embeddings.film_embedding_neighbours,
        patient_models.bmi_band_model,
        patient_models.treatment_start_model,
    ),
}

JOBS = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
