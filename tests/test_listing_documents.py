"""End-to-end test of one listing per partner, from landed file to stored document."""

import json

from landfall.plans.housing.publishing import ListingStore, publish_listings
from landfall.schemas import PUBLISHED_FACILITIES
from landfall.sources.lake import Lake
from tests.helpers import MONDAY, write_text_files

# Both listings are synthetic.
NESTED_LISTING = {
    "id": 41,
    "title": "Attic by the river",
    "description": "a" * 249 + "🔑 and much more",
    "originalLink": "https://rooms.example/41",
    "kindLabel": "entire place",
    "typeLabel": "studio",
    "published": "2023-05-02",
    "rank": 3,
    "somethingNew": {"ignored": True},
    "available": [{"from": "2024-07-01", "to": "9999-12-31"}],
    "costsFormatted": {"price": "725.00", "currency": "EUR"},
    "facilities": {
        "totalSize": {"value": "31"},
        "washingMachine": {"value": "no"},
        "roomFurniture": {"value": "yes"},
    },
    "images": [
        {"sizes": {"640x480": {"link": "one.jpg"}}},
        {"sizes": {}},
        {"sizes": {"640x480": {"link": "two.jpg"}}},
    ],
    "location": {
        "countryCode": "ES",
        "postalCode": "08001",
        "neighborhood": "Old Town",
        "coordinates": {"latitude": "41.38", "longitude": "2.17"},
    },
}
FLAT_FEED = """<?xml version="1.0" encoding="utf-8"?>
<feed>
  <ad>
    <id> 007 </id><url>https://stays.example/7</url><title><![CDATA[Bed & <b>board</b>]]></title><type>Beds</type>
    <price>450.5</price><currency_code>EUR</currency_code><rooms>3</rooms><postcode>08002</postcode>
    <country>Spain</country><latitude>41.4</latitude><longitude>n/a</longitude><is_furnished>Yes</is_furnished>
    <availability>2024-09-01</availability><created_at>2024-01-05</created_at>
    <pictures>
      <picture><picture_url> a.jpg </picture_url></picture>
      <picture><picture_url>b.jpg</picture_url></picture>
    </pictures>
    <requisites><conditions><minimum_stay>30</minimum_stay></conditions></requisites>
  </ad>
  <ad><id>8</id><postcode>08002</postcode><country>Spain</country><pictures> </pictures><requisites/></ad>
</feed>
"""


def test_publish_listings_builds_expected_documents_from_landed_files(
    spark, tmp_path, output
):
    files = {
        "nested_listings/04-03-2024/feed.json": json.dumps([NESTED_LISTING], indent=2),
        "flat_listings/04-03-2024/feed.xml": FLAT_FEED,
        "lookup_maps/cities_to_show.csv": "city_id,two_digit_postal_code\n5,08\n",
        "city_details/ES.csv": "geonameid,country_2_code,country_3_code\n5,ES,ESP\n",
        "country_details/countries.csv": "geonameid,name,country_2_code,country_3_code\n1,Spain,ES,ESP\n",
    }
    publish_listings(spark, write_text_files(tmp_path / "landed", files), output)
    store = ListingStore(Lake(spark, output))
    nested_doc, flat_doc = (
        row.asDict(recursive=True)
        for row in store.listings.read().orderBy("housing_id").collect()
    )
    common_fields = {
        "city_id": 5,
        "first_published": MONDAY,
        "last_written": MONDAY,
        "is_furnished": True,
    }

    assert nested_doc == {
        **common_fields,
        "housing_id": "ha41",
        "partner": "nested",
        "title": "Attic by the river",
        "description": "a" * 249 + "🔑",
        "link": "https://rooms.example/41",
        "kind_label": "entire place",
        "type_label": "studio",
        "created_at": "2023-05-02",
        "location": {
            "neighborhood": "Old Town",
            "coordinates": {"latitude": 41.38, "longitude": 2.17},
        },
        "costs_formatted": {"price": "725.00", "currency": "EUR"},
        "availability": [{"date_from": "2024-07-01", "date_to": "9999-12-31"}],
        "facilities": {
            **dict.fromkeys(PUBLISHED_FACILITIES),
            "total_size": "31",
            "washing_machine": "no",
        },
    }
    assert flat_doc == {
        **common_fields,
        "housing_id": "un007",
        "partner": "flat",
        "title": "Bed & <b>board</b>",
        "description": "",
        "link": "https://stays.example/7/?mtm_campaign=site&mtm_source=Affiliate",
        "kind_label": "private room",
        "type_label": None,
        "created_at": "2024-01-05",
        "location": {
            "neighborhood": None,
            "coordinates": {"latitude": 41.4, "longitude": None},
        },
        "costs_formatted": {"price": "450.50", "currency": "EUR"},
        "availability": [{"date_from": "2024-09-01", "date_to": None}],
        "facilities": {**dict.fromkeys(PUBLISHED_FACILITIES), "bedrooms": "3"},
    }
    images = dict(store.images.read().select("housing_id", "images").collect())
    assert images == {"ha41": ["one.jpg", "two.jpg"], "un007": ["a.jpg", "b.jpg"]}
