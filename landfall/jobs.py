"""Registry of the jobs exposed by the CLI, grouped by subject area."""

from landfall.plans.daily.feeds import daily_feed_run
from landfall.plans.events.catalog import (
    format_event_descriptions,
    map_event_taxonomy,
    subcategory_vocabulary,
    unmatched_event_cities,
    upsert_event_archive,
)
from landfall.plans.events.community import (
    assign_events_to_cities,
    conform_community_events,
    publish_events,
)
from landfall.plans.events.ticketed import conform_ticketed_events
from landfall.plans.events.translations import (
    exchange_translation_files,
    translate_new_events,
)
from landfall.plans.exchange.exports import (
    export_listings_xml,
    flatten_listings_indexed,
    land_nested_feed,
    landed_file_manifest,
    quoted_csv_round_trip,
    read_weather_tree,
)
from landfall.plans.extraction.backlog import (
    gazetteer_fetch_backlog,
    paging_audit,
    price_fetch_backlog,
    weather_fetch_backlog,
)
from landfall.plans.extraction.census import payload_field_census
from landfall.plans.extraction.deliveries import (
    extract_nested_listings,
    extract_ticket_catalog,
)
from landfall.plans.extraction.gazetteer import (
    extract_city_details,
    extract_country_details,
    extract_country_list,
)
from landfall.plans.extraction.item_maps import item_map_documents
from landfall.plans.extraction.partner_feeds import (
    extract_community_events,
    extract_listing_xml,
)
from landfall.plans.extraction.payloads import classify_payloads
from landfall.plans.extraction.raw_tables import assemble_raw_tables
from landfall.plans.extraction.scraping import (
    scrape_cost_rankings,
    scrape_item_catalog,
    scrape_item_prices,
    scrape_rate_tables,
    select_html_elements,
)
from landfall.plans.extraction.series import (
    extract_daily_weather,
    extract_hourly_readings,
    extract_indicator_series,
)
from landfall.plans.housing.documents import listing_documents
from landfall.plans.housing.feeds import conform_flat_listings, conform_nested_listings
from landfall.plans.housing.market import (
    city_rent_summary,
    listing_availability_by_month,
    listing_price_history,
)
from landfall.plans.housing.matching import (
    cross_feed_listing_matches,
    events_near_listings,
    same_home_clusters,
)
from landfall.plans.housing.publishing import listing_change_log, publish_listings
from landfall.plans.loading.feeds import load_feed_day
from landfall.plans.loading.places import load_place_snapshot
from landfall.plans.models.categories import suggest_event_categories
from landfall.plans.models.climate import climate_zones, similar_climate_cities
from landfall.plans.models.prices import estimate_missing_prices
from landfall.plans.models.rents import rent_estimates
from landfall.plans.places.cities import (
    city_master,
    metro_areas,
    near_cities,
    preview_near_cities,
)
from landfall.plans.places.costs import (
    best_city_match,
    city_cost_index,
    city_costs,
    cost_match_report,
    country_costs,
)
from landfall.plans.places.documents import (
    city_documents,
    city_index_document,
    country_documents,
)
from landfall.plans.places.figures import (
    country_indicators,
    country_taxes,
    latest_country_figures,
)
from landfall.plans.places.publishing import place_publish_run
from landfall.plans.places.refresh import place_refresh_run
from landfall.plans.places.tags import (
    city_tags,
    country_tags,
    relocation_shortlist,
    tag_frequencies,
)
from landfall.plans.places.weather import (
    air_quality_episodes,
    approx_air_percentiles,
    approx_reading_coverage,
    monthly_weather,
    yearly_weather_months,
)
from landfall.plans.quality.audits import (
    duplicate_feed_ids,
    resolve_country_codes,
    table_profile,
)
from landfall.streaming.listings import stream_listing_state
from landfall.streaming.prices import stream_price_pages
from landfall.streaming.readings import (
    stream_latest_readings,
    stream_monthly_readings,
    stream_weather_with_air,
)

JOBS_BY_SUBJECT = {
    "Places": (
        city_master,
        near_cities,
        city_costs,
        country_costs,
        country_indicators,
        country_taxes,
        monthly_weather,
        city_tags,
        country_tags,
        place_refresh_run,
        place_publish_run,
        city_documents,
        city_index_document,
        country_documents,
        latest_country_figures,
        cost_match_report,
        best_city_match,
        tag_frequencies,
        preview_near_cities,
        yearly_weather_months,
        air_quality_episodes,
        city_cost_index,
        relocation_shortlist,
        metro_areas,
        approx_air_percentiles,
        approx_reading_coverage,
    ),
    "Housing": (
        conform_nested_listings,
        conform_flat_listings,
        listing_documents,
        publish_listings,
        listing_change_log,
        listing_price_history,
        city_rent_summary,
        cross_feed_listing_matches,
        events_near_listings,
        listing_availability_by_month,
        same_home_clusters,
    ),
    "Events": (
        conform_community_events,
        conform_ticketed_events,
        translate_new_events,
        publish_events,
        upsert_event_archive,
        unmatched_event_cities,
        map_event_taxonomy,
        subcategory_vocabulary,
        format_event_descriptions,
        assign_events_to_cities,
        exchange_translation_files,
    ),
    "Daily workflow": (daily_feed_run,),
    "Loading": (
        load_feed_day,
        load_place_snapshot,
    ),
    "Extraction": (
        item_map_documents,
        weather_fetch_backlog,
        price_fetch_backlog,
        paging_audit,
        classify_payloads,
        extract_country_list,
        extract_country_details,
        extract_city_details,
        extract_hourly_readings,
        extract_daily_weather,
        extract_indicator_series,
        extract_community_events,
        extract_listing_xml,
        extract_nested_listings,
        extract_ticket_catalog,
        scrape_cost_rankings,
        scrape_item_prices,
        scrape_item_catalog,
        scrape_rate_tables,
        select_html_elements,
        payload_field_census,
        assemble_raw_tables,
        gazetteer_fetch_backlog,
    ),
    "Exports": (
        land_nested_feed,
        flatten_listings_indexed,
        read_weather_tree,
        quoted_csv_round_trip,
        export_listings_xml,
        landed_file_manifest,
    ),
    "Audits": (
        resolve_country_codes,
        duplicate_feed_ids,
        table_profile,
    ),
    "Models": (
        similar_climate_cities,
        climate_zones,
        rent_estimates,
        suggest_event_categories,
        estimate_missing_prices,
    ),
    "Streams": (
        stream_monthly_readings,
        stream_latest_readings,
        stream_weather_with_air,
        stream_listing_state,
        stream_price_pages,
    ),
}
