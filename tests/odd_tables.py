"""Small raw tables with a high rate of nulls, duplicates, ties and unparseable values.

All data is synthetic, including the intentionally malformed responses.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from landfall.schemas import FACILITIES, IMAGE_SIZES
from tests.helpers import MONDAY, THURSDAY, TUESDAY

FEED_DATES = [MONDAY, TUESDAY, THURSDAY]
NAMES = [
    "York",
    "New York",
    "york",
    "León",
    "León",
    "Shefﬁeld",
    "Straße",
    "東京",
    " ",
    "",
    None,
    "Palma",
    "A/B",
]
COORDINATES = [
    (40.0, -3.0),
    (40.1, -3.0),
    (40.25, -3.0),
    (89.95, 10.0),
    (89.95, -170.0),
    (0.0, 179.95),
    (0.0, -179.95),
]
COORDINATES += [(999.0, 0.0), (None, 1.0), (10.0, 10.0), (20.0, 20.0)]
NUMBERS = [
    "400",
    "420",
    "420.01",
    "441.00",
    " 399.995\xa0",
    "0.00",
    "-5",
    "1,204.50",
    "?",
    "",
    None,
]
TEXTS = [
    "**a\r\nb** & <c> **",
    'say "hi", \\',
    "Descripción x 🎻 Opiniones 💬",
    "é" * 249 + "🎻🎻",
    " ",
    "",
    None,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def make_rows(count, **choices):
        """Generate rows by sampling each column from a sequence or calling its factory function."""
        return [
            {
                name: pool() if callable(pool) else rng.choice(pool)
                for name, pool in choices.items()
            }
            for _ in range(count)
        ]

    def struct_of(**choices):
        return lambda: make_rows(1, **choices)[0] if rng.random() < 0.9 else None

    def array_of(make_element):
        return lambda: rng.choice(
            [None, [], *([make_element() for _ in range(size)] for size in (1, 2, 3))]
        )

    return {
        **_make_places(rng, make_rows),
        **_make_readings(rng, make_rows),
        **_make_feeds(rng, make_rows, struct_of, array_of),
        "landed_payloads": _make_payloads(rng),
        "pages": [
            {"page_id": 1},
            {
                "page_id": 2,
                "html": "<NAV><li><a href=x> &amp;</a><li><a>b</nav><div class=ad>",
            },
        ],
    }


def _make_places(rng, make_rows):
    spain = {
        "name": "Spain",
        "country_2_code": "ES",
        "country_3_code": "ESP",
        "continent_name": "Europe",
    }
    countries = [
        *[
            {
                **spain,
                "languages": "{'gl': 'Galician language', 'ca': \"l'altra\"}",
                "area_size": "1000 sq. km",
            }
        ]
        * 2,
        {
            "name": "Namibia",
            "country_2_code": "NA",
            "country_3_code": "NAM",
            "languages": "{}",
            "area_size": "?",
        },
        {
            "name": "NAMIBIA",
            "country_2_code": "NA",
            "country_3_code": "NAB",
            "languages": "{'a': 'b', ",
        },
    ]
    cities = make_rows(
        90,
        geonameid=range(1, 60),
        name=NAMES,
        population=[None, 5, 100_000, 100_000, 10**6, 10**6],
    )
    for city in cities:
        city["latitude"], city["longitude"] = rng.choice(COORDINATES)
        city["country_2_code"], city["country_3_code"] = rng.choice(
            [("ES", "ESP"), ("NA", "NAM"), ("X", "XXX")]
        )
    for city_id, (latitude, longitude) in enumerate(
        [*COORDINATES[:2], COORDINATES[3], COORDINATES[5], COORDINATES[7]], start=1
    ):
        large_city = {
            "geonameid": city_id,
            "population": 10**6 + 1,
            "latitude": latitude,
            "longitude": longitude,
        }
        cities.append({**spain, **large_city, "name": NAMES[city_id]})

    metric_paths = [
        f"indicators/{name}.csv"
        for name in ("inflation", "unemployment_rate", "job_vacancies", "other")
    ]
    metric_paths += [
        f"taxes/{name}.csv"
        for name in (
            "income_tax_rate",
            "sales_tax_rate",
            "social_security_rate",
            "toll",
        )
    ]
    series = [
        "{'2022': 2, '2023': None, '2024': 9.5}",
        "{'2023': -0.5}",
        "{'2028': 1.0}",
        "{'2020': 1, ",
        "{}",
        None,
    ]
    price_paths = [f"cities/costs_by_id/{item}.csv" for item in range(5, 30)] + [
        "countries/costs_by_id/7.csv",
        "x/7.csv",
    ]
    postal_prefixes = [
        (1, "28"),
        (1, "28"),
        (2, "08"),
        (3, "08"),
        (999, "44"),
        (None, "28"),
        (4, None),
    ]
    lookups = [
        {"map_name": "cities_to_show", "city_id": key, "two_digit_postal_code": code}
        for key, code in postal_prefixes
    ]
    lookups += [{"map_name": "cities_to_show", "city_name": name} for name in NAMES[1:]]
    lookups += make_rows(
        12,
        map_name=["community_links"],
        city_id=[1, 2, None],
        link_name=["a", None],
        link_url=TEXTS,
    )
    lookups += make_rows(
        9,
        map_name=["subcategories"],
        source_subcategory="abé",
        mapped_subcategory=["X", "Y'", "", None],
    )
    lookups += make_rows(
        6,
        map_name=["country_aliases"],
        country_name=["España", ""],
        country_code=["ESP", "NAM", None],
    )
    return {
        "country_details": [{"geonameid": 1, **country} for country in countries],
        "city_details": cities,
        "lookup_maps": lookups,
        "country_figures": make_rows(
            80,
            file_path=metric_paths,
            country_code=["ESP", "NAM", "EURO", "XXX"],
            values_per_year=series,
            last_figure=["10", "20.0", "n/a", None],
            reference_period=["Dec/23", "Jun/09", "Jan/24", "2023", None],
            unit=["%", "Percent", None],
        ),
        "place_prices": make_rows(
            1500,
            file_path=price_paths,
            city_name=NAMES,
            country_name=["ESP", "España"],
            country_code=["ESP", "NAM"],
            cost=NUMBERS,
        ),
    }


def _make_readings(rng, make_rows):
    # The first hour of 2022-09-11 falls in a DST gap in the session time zone.
    days = [date(2022, 9, 11), date(2023, 9, 30), date(2022, 12, 31), date(2023, 1, 1)]
    keys = {"city_id": [*range(1, 14), 777], "timezone": ["A", "A", "A", "B"]}
    daily = make_rows(
        400,
        **keys,
        reading_date=days,
        mean_temperature_celsius=[
            1.0,
            1.01,
            -1.0,
            -1.01,
            20.005,
            39.5,
            39.5,
            39.5,
            None,
        ],
        precipitation_hours=[0.0, 0.125, 7.0, None],
    )
    for row in daily:
        midnight = datetime.combine(row["reading_date"], time())
        row["sunrise"] = rng.choice(
            [None, *(midnight + timedelta(seconds=s) for s in (1800, 25_201))]
        )
        row["sunset"] = rng.choice(
            [None, *(midnight + timedelta(hours=h) for h in (13, 24.5))]
        )
    hourly = make_rows(
        2500,
        **keys,
        series=["hourly_weather", "air_quality", "air_quality", "pollen"],
        reading_time=[
            datetime.combine(day, time(hour))
            for day in days
            for hour in (0, 1, 2, 22, 23)
        ],
        cloud_cover_percent=[0, 24, 25, None],
        humidity_percent=[-3, 40, 99, None],
        european_aqi=[0, 5, 39, 60, 61, None],
        fetched_at=[datetime(2023, 10, 1), datetime(2023, 10, 2)],
    )
    return {"daily_weather": daily, "hourly_readings": hourly + hourly[:50]}


def _make_feeds(rng, make_rows, struct_of, array_of):
    postcodes = ["28001", "28002", "08001", "44001", " 2800", "2", None]
    latitudes = ["40.0", "40.0001", "40.0003", "40.0003", "n/a", None]
    longitudes = ["-3.0", "-3.0001"]
    availability_dates = [
        "2024-03-31",
        "2024-06-01",
        "9999-12-31",
        "2024-02-30",
        "soon",
        None,
    ]
    make_image_size = struct_of(
        height=[1, None], width=[2], link=["a.jpg", "b.jpg", None]
    )
    nested = make_rows(
        200,
        feed_date=FEED_DATES,
        id=range(60),
        title=["t", "t", None],
        description=TEXTS,
        kind_label=["private room", "private room", "all", None],
        available=array_of(
            struct_of(date_from=availability_dates, date_to=availability_dates)
        ),
        costs=struct_of(
            price=[0, 400, 400, 500, None], currency=["EUR", "EUR", "USD", None]
        ),
        costs_formatted=struct_of(price=NUMBERS, currency=["EUR", "EUR", None]),
        facilities=struct_of(
            **dict.fromkeys(FACILITIES, struct_of(value=["yes", "12", None]))
        ),
        images=array_of(
            struct_of(
                categories=[None, [], ["a", None]],
                sizes=struct_of(**dict.fromkeys(IMAGE_SIZES, make_image_size)),
            )
        ),
        location=struct_of(
            country=["spain", "España", "Nowhere", None],
            country_code=["ES", "ES", "ES", "na", None],
            postal_code=postcodes,
            coordinates=struct_of(latitude=latitudes, longitude=longitudes),
        ),
    )
    flat = make_rows(
        150,
        feed_date=FEED_DATES[:2],
        id=[*map(str, range(60)), "", None],
        url=["u", None],
        ad_type=["Rooms", "Beds", "Flats", "rooms", None],
        content=[*TEXTS, "bell\x07"],
        price=NUMBERS,
        currency_code=["EUR", "EUR", None],
        postcode=postcodes,
        country=["Spain", "Spain", "Spain", "spain", None],
        latitude=latitudes,
        longitude=longitudes,
        is_furnished=[" TRUE", "0", "semi", None],
        availability=availability_dates,
        picture_urls=["a;;b", "a", ";", "", None],
    )
    community = make_rows(
        60,
        feed_date=[MONDAY, THURSDAY, date(2024, 4, 1)],
        event_id=list("abcdefghijklmno"),
        title=["", None],
        description=TEXTS,
        going_count=[0, None],
    )
    for event in community:
        event["latitude"], event["longitude"] = rng.choice(COORDINATES)
    ticketed = make_rows(
        90,
        feed_date=FEED_DATES,
        country=["Spain", "Spain", "Spain", "Côte d'Ivoire", "", None],
        city=[*NAMES, "Majorca", "A-B", "Tenerife"],
        coordinates=[
            "(40.0;-3.0)",
            "( 40.002 ; -3.0 )",
            "(n/a;1)",
            "(999;0)",
            "40.0",
            None,
        ],
        event_id=[*range(30), None],
        plan_name_es=TEXTS,
        description=TEXTS,
        start_date=["6/15/2024", "06/05/2024", "2/30/2024", "2024-06-15", None],
        minimum_price=[1.5, None],
        subcategory=["a", "b, a,,a", "é,z", "z", " ", None],
    )
    feeds = dict(
        nested_listings=nested,
        flat_listings=flat,
        community_events=community,
        ticketed_events=ticketed,
    )
    return {name: feed + feed[:10] for name, feed in feeds.items()}


def _make_page(table_attrs, *rows):
    body = "".join(
        "<tr>" + "".join(f"<TD>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<!-- <table id=t2> --><p>x<table {table_attrs}><tr><th>Place</th></tr><tbody>{body}</tbody></table>"


def _make_payloads(rng):
    city = {
        "geonameid": 1,
        "name": "León",
        "latitude": 1,
        "longitude": 2.5,
        "country": {"code": "es"},
    }
    malformed_city = {
        "geonameid": "1",
        "name": 5,
        "population": 1.5,
        "latitude": "x",
        "country": [],
        "division": None,
    }
    timestamps = ["2022-09-11T00:00", "never", None, "2022-09-11T03:00"]
    event = {
        "node": {
            "id": "1",
            "title": "",
            "description": TEXTS[0],
            "venue": None,
            "going": "3",
            "image": {},
        }
    }
    places_html = _make_page(
        "id=t2",
        ["", "León (old), Spain", "1.5", "-"],
        ["", "A, B, España", "2"],
        ["", "na (x)", "3"],
        [],
    )
    options = [
        "<option value=7>A: b (c, d), e</option><option>Plain</option><option value=7>A: again</option>"
    ]
    bodies_by_source = {
        "country_list": [
            {
                "data": [
                    {"code": "na", "currencyCodes": ["A", 1]},
                    {"name": "x"},
                    None,
                ],
                "links": [{"rel": "next"}],
            },
            {
                "data": [{"code": "ES"}, {"code": "ES", "name": "Last"}],
                "links": [{"rel": "next", "href": "/2"}],
            },
        ],
        "country_detail": [
            {
                "code": "zz",
                "name": "España",
                "languages": {"b": "B", "a": None},
                "territories": {},
                "capital": None,
            },
            {
                "code": "na",
                "population": "many",
                "total_cities": 2**40,
                "languages": [],
            },
        ],
        "city_list": [
            {"cities": [city, malformed_city, city], "links": {"next": "/more"}},
            {"cities": city, "links": {"next": "/more"}},
            {"cities": [], "links": {"next": ""}},
        ],
        "weather": [
            {
                "timezone": "A",
                "hourly": {
                    "time": timestamps,
                    "cloudcover": [1, "2"],
                    "european_aqi": [9],
                },
                "daily": {
                    "time": ["2022-09-11", "x"],
                    "sunset": timestamps,
                    "temperature_2m_mean": [1, 2.5, 3],
                },
            },
            {"hourly": None},
        ],
        "air_quality": [
            {
                "hourly": {
                    "time": timestamps[:2],
                    "european_aqi": [None, 2, 3],
                    "cloudcover": [1],
                }
            }
        ],
        "indicator_series": [
            {
                "values": {
                    "LUR": {"ESP": {"2020": 1, "2021": None, "x": 2}, "A": None},
                    "": None,
                }
            }
        ],
        "community_events": [
            {
                "data": {
                    "groupByUrlname": {
                        "pastEvents": {"edges": [event]},
                        "upcomingEvents": {"edges": [{}, event]},
                    }
                }
            },
            {"data": {"groupByUrlname": None}},
        ],
        "listing_xml": [
            "<feed><ad><id> 007 </id><id>8</id><type><![CDATA[a<b]]></type><title>\xa0</title><pictures><picture>"
            "<picture_url> </picture_url></picture><picture><picture_url>p&amp;</picture_url></picture></pictures>"
            "<requisites><conditions><minimum_stay>3</minimum_stay></conditions></requisites></ad>"
            "<more><ad/></more><ad/></feed>",
            "<feed><ad></feed>",
            "<feed/><feed/>",
        ],
        "item_index": [
            _make_page("class='x table_for_selecting_items'", options),
            "<p>nothing",
        ],
        "rate_table": [
            _make_page(
                "class='table table-hover table-heatmap'",
                ["<a>Spain</a><sup>1</sup>", "21", " ", "Dec/23", "%", "extra"],
                ["Teurovia", "1"],
                [""],
            )
        ],
        **dict.fromkeys(
            ["city_prices", "country_prices", "city_ranking", "country_ranking"],
            [places_html],
        ),
    }
    error_bodies = [
        {"error": True, "reason": "Limit exceeded"},
        {"error": None},
        {"status": "failed", "error": {"message": "No data found"}},
        {"status": "failed"},
        '{"data": [',
        "{} {}",
        "[]",
        "\xa0",
        None,
    ]
    request_keys = {
        "indicator_series": ["LUR", "LUR", "GDP"],
        "item_index": ["cities", "countries", "planets"],
    }
    payloads = [
        {
            "source": source,
            "request_key": rng.choice(request_keys.get(source, ["7", "8", "9"])),
            "city_id": rng.choice([1, None]),
            "page": rng.choice([1, 1, 2, 3]),
            "http_status": rng.choice([200, 200, 200, 200, 404, None]),
            "fetched_at": rng.choice(
                [datetime(2022, 9, 11, 0, 30), datetime(2024, 3, 4, 23, 59)]
            ),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for source, source_bodies in bodies_by_source.items()
        for body in source_bodies * 6 + error_bodies
    ]
    return [
        {"payload_id": payload_id, **payload}
        for payload_id, payload in enumerate(payloads)
    ]
