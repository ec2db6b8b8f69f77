"""Every named question of the library, as a function of (spark, data_dir).

Used by the command line (``python -m flightlens.plans.run NAME DATA_DIR``)
and by the tests.
"""

from __future__ import annotations

from flightlens.plans import (
    corrections,
    distributions,
    flights,
    ingest,
    models,
    network,
    operations,
    publish,
    reports,
    results,
    sketches,
)

QUESTIONS = {
    "clean_flight_records": flights.clean_flight_records,
    "dedupe_flight_records": flights.dedupe_flight_records,
    "airport_popularity": flights.airport_popularity,
    "top_airports": flights.top_airports,
    "carrier_arrival_delay": flights.carrier_arrival_delay,
    "top_carriers_by_arrival_delay": flights.top_carriers_by_arrival_delay,
    "origin_carrier_departure_delay": flights.origin_carrier_departure_delay,
    "top_carriers_by_origin": flights.top_carriers_by_origin,
    "route_departure_delay": flights.route_departure_delay,
    "top_destinations_by_origin": flights.top_destinations_by_origin,
    "route_carrier_arrival_delay": flights.route_carrier_arrival_delay,
    "top_carriers_by_route": flights.top_carriers_by_route,
    "best_flights": flights.best_flights,
    "two_leg_trips": flights.two_leg_trips,
    "plan_trips": flights.plan_trips,
    "trip_itinerary_text": flights.trip_itinerary_text,
    "parse_trip_requests": flights.parse_trip_requests,
    "unanswered_trip_requests": flights.unanswered_trip_requests,
    "hub_connection_counts": flights.hub_connection_counts,
    "earliest_arrivals": flights.earliest_arrivals,
    "empirical_ccdf": distributions.empirical_ccdf,
    "fit_power_law": distributions.fit_power_law,
    "fit_lognormal": distributions.fit_lognormal,
    "compare_distributions": distributions.compare_distributions,
    "power_law_goodness_of_fit": distributions.power_law_goodness_of_fit,
    "fitted_ccdf": distributions.fitted_ccdf,
    "fit_power_law_by_year": distributions.fit_power_law_by_year,
    "route_popularity_fit": distributions.route_popularity_fit,
    "delay_tail_fit_by_carrier": distributions.delay_tail_fit_by_carrier,
    "ingest_monthly_csv": ingest.ingest_monthly_csv,
    "ingest_line_counts": ingest.ingest_line_counts,
    "quarantine_bad_lines": ingest.quarantine_bad_lines,
    "top_airports_from_csv": ingest.top_airports_from_csv,
    "import_result_text": results.import_result_text,
    "export_result_text": results.export_result_text,
    "validate_flight_fields": reports.validate_flight_fields,
    "invalid_airport_codes": reports.invalid_airport_codes,
    "unlisted_airport_codes": reports.unlisted_airport_codes,
    "yearly_flight_counts": reports.yearly_flight_counts,
    "load_lag_by_month": reports.load_lag_by_month,
    "normalize_departure_times": reports.normalize_departure_times,
    "preview_flights": reports.preview_flights,
    "flights_with_airport_names": reports.flights_with_airport_names,
    "carrier_depart_delay_table": reports.carrier_depart_delay_table,
    "routes_touching_airport": reports.routes_touching_airport,
    "route_delays_from_origin": reports.route_delays_from_origin,
    "lookup_best_flight": reports.lookup_best_flight,
    "monthly_carrier_delay": reports.monthly_carrier_delay,
    "airport_daily_traffic": reports.airport_daily_traffic,
    "airport_rank_by_year": reports.airport_rank_by_year,
    "carrier_share_by_origin": reports.carrier_share_by_origin,
    "route_delay_rollup": reports.route_delay_rollup,
    "hourly_departure_delay": reports.hourly_departure_delay,
    "cancellation_rates": reports.cancellation_rates,
    "route_direction_asymmetry": reports.route_direction_asymmetry,
    "carrier_route_counts": reports.carrier_route_counts,
    "carrier_on_time_share": reports.carrier_on_time_share,
    "cancellation_reasons": reports.cancellation_reasons,
    "hub_delay_propagation": operations.hub_delay_propagation,
    "missed_connections": operations.missed_connections,
    "carrier_delay_like_for_like": operations.carrier_delay_like_for_like,
    "reliable_carriers_by_route": operations.reliable_carriers_by_route,
    "route_service_periods": operations.route_service_periods,
    "flight_version_history": operations.flight_version_history,
    "reconcile_earlier_results": results.reconcile_earlier_results,
    "export_cleaned_csv": ingest.export_cleaned_csv,
    "merge_flight_corrections": corrections.merge_flight_corrections,
    "reachable_airports": network.reachable_airports,
    "airport_pagerank": network.airport_pagerank,
    "approx_delay_quantiles_by_carrier": sketches.approx_delay_quantiles_by_carrier,
    "approx_distinct_aircraft": sketches.approx_distinct_aircraft,
    "approx_route_heavy_hitters": sketches.approx_route_heavy_hitters,
    "arrival_delay_model": models.arrival_delay_model,
    "cancellation_model": models.cancellation_model,
    "predict_best_flights": models.predict_best_flights,
    "publish_all_results": publish.publish_all_results,
    "publication_changes": publish.publication_changes,
}
