"""Pure Python reference implementations of the decoding jobs, used to verify the Spark versions.

Payloads are decoded one at a time. HTML is parsed with regular expressions, which is sufficient for the test data.
"""

import html
import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from landfall.plans.extraction.payloads import JSON_SOURCES
from landfall.schemas import FLAT_LISTINGS
from tests.helpers import read_table_rows


def get_nested_value(value, path, expected_type=None):
    """Return the value at a dotted path, or None if it is missing or not of the expected type."""
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float and type(value) is int:
        return float(value)
    return value if expected_type is None or type(value) is expected_type else None


def item(values, index):
    return values[index] if values and index < len(values) else None


def moment(text, layout="%Y-%m-%dT%H:%M"):
    try:
        return datetime.strptime(text, layout)
    except (TypeError, ValueError):
        return None


def find_elements(markup, tag):
    """Return (attributes, content) for each element with the given tag.

    An unclosed element extends to the next element with the same tag, or to the end of the markup.
    """
    cleaned = re.sub(r"(?is)<!--.*?-->|<(script|style).*?</\1>", "", markup or "")
    return re.findall(
        rf"(?is)<{tag}(\s[^>]*|)>(.*?)(?=</{tag}>|<{tag}[\s>]|$)", cleaned
    )


def attribute(attributes, name):
    match = re.search(rf"""\b{name}=(?:"([^"]*)"|'([^']*)'|(\S*))""", attributes)
    return match and html.unescape(match.group(match.lastindex))


def text_of(markup):
    return (
        None
        if markup is None
        else html.unescape(re.sub(r"<[^>]*>", "", markup)).strip()
    )


def get_first_content(elements):
    return next((content for _, content in elements), None)


def number(text):
    return float(text) if re.fullmatch(r"[+-]?\d{1,15}(\.\d+)?", text or "") else None


def clean_label(label):
    return label and re.sub(r"(?s)\(.*?\)", "", label).strip()


def parse_json_object(body):
    try:
        return get_nested_value(json.loads(body or ""), "", dict)
    except ValueError:
        return None


def parse_xml_root(body):
    try:
        return minidom.parseString(body).documentElement
    except ExpatError:
        return None


def status_of(payload):
    delivered = payload["http_status"] == 200 and bool((payload["body"] or "").strip())
    if payload["source"] not in JSON_SOURCES:
        return (
            "ok"
            if delivered
            and (payload["source"] != "listing_xml" or parse_xml_root(payload["body"]))
            else "error"
        )
    body = parse_json_object(payload["body"])
    if body is None:
        return "error"
    if "error" in body and "exceeded" in (get_nested_value(body, "reason", str) or ""):
        return "rate_limited"
    if body.get("status") == "failed":
        return (
            "empty"
            if get_nested_value(body, "error.message") == "No data found"
            else "error"
        )
    return "ok" if delivered and "error" not in body else "error"


class PlainDecoding:
    """Compute the expected rows for each decoding job in a method of the same name."""

    def __init__(self, source):
        self.source = source
        self.payloads = sorted(
            read_table_rows(source, "landed_payloads"),
            key=lambda p: (p["fetched_at"], p["payload_id"]),
        )
        self.countries = read_table_rows(source, "country_details")
        lookup_rows = sorted(
            read_table_rows(source, "lookup_maps"), key=lambda row: row["row_no"]
        )
        aliases = (
            row
            for row in lookup_rows
            if row["map_name"] == "country_aliases" and row["country_code"]
        )
        self.aliases = {
            row["country_name"]: row["country_code"]
            for row in aliases
            if row["country_name"]
        }

    def good(self, *sources):
        for payload in self.payloads:
            if payload["source"] in sources and status_of(payload) == "ok":
                yield payload, (
                    parse_json_object(payload["body"])
                    if payload["source"] in JSON_SOURCES
                    else payload["body"]
                )

    def code_of(self, name=None, alpha_2=None):
        def min_matching_code(predicate):
            return min(
                (
                    country["country_3_code"]
                    for country in self.countries
                    if predicate(country)
                ),
                default=None,
            )

        match_columns = ("name", "country_2_code", "country_3_code")
        by_name = min_matching_code(
            lambda country: (name or "").lower()
            in [country[key].lower() for key in match_columns]
        )
        by_code = min_matching_code(
            lambda country: country["country_2_code"] == (alpha_2 or "").upper()
        )
        return by_name or by_code or self.aliases.get(name)

    def classify_payloads(self):
        return [
            (p["payload_id"], p["source"], p["request_key"], status_of(p))
            for p in self.payloads
        ]

    def paging_audit(self):
        payloads_by_request = defaultdict(list)
        for payload in self.payloads:
            if payload["source"] in ("city_list", "country_list"):
                payloads_by_request[payload["source"], payload["request_key"]].append(
                    payload
                )
        for key, payloads in payloads_by_request.items():
            pages = {
                p["page"]: parse_json_object(p["body"])
                for p in payloads
                if status_of(p) == "ok"
            }
            pages_read, has_next = 0, True
            while has_next and pages_read + 1 in pages:
                pages_read += 1
                links = get_nested_value(pages[pages_read], "links", list) or []
                hrefs = [
                    get_nested_value(link, "href", str)
                    for link in links
                    if get_nested_value(link, "rel") == "next"
                ]
                has_next = (
                    get_nested_value(pages[pages_read], "links.next", str)
                    if key[0] == "city_list"
                    else any(hrefs)
                )
            if not has_next:
                yield *key, pages_read, "complete", None
            elif not pages_read and any(
                p["page"] == 1 and status_of(p) == "empty" for p in payloads
            ):
                yield *key, 0, "empty", None
            else:
                yield *key, pages_read, "broken", pages_read + 1

    def gazetteer_fetch_backlog(self):
        city_audits = [row for row in self.paging_audit() if row[0] == "city_list"]
        for code, *_ in self.extract_country_list():
            attempts = [
                p
                for p in self.payloads
                if (p["source"], p["request_key"]) == ("country_detail", code)
            ]
            next_pages = {
                ("country_detail", ""): [
                    None if status_of(p) in ("ok", "empty") else 1 for p in attempts
                ],
                ("city_list", "/city/list"): [
                    row[4] for row in city_audits if row[1].split("/")[0] == code
                ],
            }
            for (source, suffix), pages in next_pages.items():
                state = (
                    ("done", None)
                    if None in pages
                    else ("failed", max(pages)) if pages else ("pending", 1)
                )
                yield code, source, f"/location/country/{code}{suffix}", *state

    def payload_field_census(self):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }

        def walk(value, path):
            yield path, json_types.get(type(value), "number")
            for key, member in (get_nested_value(value, "", dict) or {}).items():
                yield from walk(member, f"{path}.{key}")
            for element in get_nested_value(value, "", list) or []:
                yield from walk(element, f"{path}[]")

        payload_fields = [
            [(p["source"], *field) for field in walk(body, "$")]
            for p, body in self.good(*JSON_SOURCES)
        ]
        value_counts = Counter(f for fields in payload_fields for f in fields)
        payload_counts = Counter(f for fields in payload_fields for f in set(fields))
        return [
            (*field, value_counts[field], payload_counts[field])
            for field in value_counts
        ]

    def extract_country_list(self):
        countries = {
            "PR": {
                "name": "Puerto Rico",
                "currencyCodes": ["USD"],
                "wikiDataId": "Q1183",
            }
        }
        for _, body in self.good("country_list"):
            countries |= {
                c["code"]: c
                for c in get_nested_value(body, "data", list) or []
                if get_nested_value(c, "code", str)
            }
        for code, country in countries.items():
            currencies = get_nested_value(country, "currencyCodes", list)
            currencies = currencies and [
                get_nested_value(currency, "", str) for currency in currencies
            ]
            yield code, self.code_of(alpha_2=code), get_nested_value(
                country, "name"
            ), currencies, get_nested_value(country, "wikiDataId")

    def extract_country_details(self):
        for payload, body in self.good("country_detail"):
            name = get_nested_value(body, "name", str)
            code = get_nested_value(body, "code", str)
            city_count = get_nested_value(body, "total_cities", int)
            maps = [
                get_nested_value(body, key, dict)
                for key in ("languages", "territories")
            ]
            yield (
                *(
                    payload["payload_id"],
                    get_nested_value(body, "geonameid", int),
                    name,
                    get_nested_value(body, "population", int),
                ),
                *(
                    code,
                    self.code_of(name, code),
                    get_nested_value(body, "capital.name"),
                    get_nested_value(body, "capital.geonameid"),
                ),
                *(
                    get_nested_value(body, "area_size"),
                    city_count if (city_count or 0) < 2**31 else None,
                ),
                *(
                    get_nested_value(body, path)
                    for path in ("currency.code", "timezone.code", "continent.name")
                ),
                *(None if names is None else sorted(names.items()) for names in maps),
            )

    def extract_city_details(self):
        field_types = {
            "geonameid": int,
            "name": str,
            "population": int,
            "latitude": float,
            "longitude": float,
        }
        for payload, body in self.good("city_list"):
            cities = body.get("cities")
            for position, city in enumerate(
                [cities] if isinstance(cities, dict) else cities or []
            ):
                values = [
                    get_nested_value(city, *field) for field in field_types.items()
                ]
                code = get_nested_value(city, "country.code")
                division = get_nested_value(city, "division.geonameid")
                yield payload["payload_id"], position, *values, code, self.code_of(
                    alpha_2=code
                ), division

    def extract_hourly_readings(self):
        for payload, body in self.good("weather", "air_quality"):
            is_weather = payload["source"] == "weather"
            array_fields = (
                ["cloudcover", "relativehumidity_2m", "-"]
                if is_weather
                else ["-", "-", "european_aqi"]
            )
            keys = payload["city_id"], "hourly_weather" if is_weather else "air_quality"
            for position, time in enumerate(
                get_nested_value(body, "hourly.time") or []
            ):
                measures = [
                    get_nested_value(
                        item(get_nested_value(body, f"hourly.{name}"), position),
                        "",
                        int,
                    )
                    for name in array_fields
                ]
                yield payload["payload_id"], position, *keys, moment(time), body.get(
                    "timezone"
                ), *measures

    def extract_daily_weather(self):
        array_fields = (
            "sunrise",
            "sunset",
            "temperature_2m_mean",
            "precipitation_hours",
        )
        for payload, body in self.good("weather"):
            for position, time in enumerate(get_nested_value(body, "daily.time") or []):
                day = moment(time, "%Y-%m-%d")
                values = [
                    item(get_nested_value(body, f"daily.{name}"), position)
                    for name in array_fields
                ]
                keys = (
                    payload["payload_id"],
                    position,
                    payload["city_id"],
                    day and day.date(),
                    body.get("timezone"),
                )
                yield *keys, *map(moment, values[:2]), *(
                    get_nested_value(value, "", float) for value in values[2:]
                )

    def extract_indicator_series(self):
        indicator_names = {
            "PCPIPCH": "inflation",
            "LUR": "unemployment_rate",
            "PPPPC": "purchasing_power_parity",
        }
        return [
            (
                payload["payload_id"],
                country,
                int(year),
                indicator_names[payload["request_key"]],
                get_nested_value(value, "", float),
            )
            for payload, body in self.good("indicator_series")
            if payload["request_key"] in indicator_names
            for country, years in (
                get_nested_value(body, f"values.{payload['request_key']}") or {}
            ).items()
            for year, value in (years or {}).items()
            if re.fullmatch(r"\d{4}", year)
        ]

    def extract_community_events(self):
        field_types = dict.fromkeys(
            ["id", "title", "description", "venue.name", "venue.address"], str
        )
        field_types |= {
            "venue.lat": float,
            "venue.lng": float,
            "eventUrl": str,
            "image.source": str,
            "dateTime": str,
        }
        for payload, body in self.good("community_events"):
            group = get_nested_value(body, "data.groupByUrlname")
            edges = (get_nested_value(group, "upcomingEvents.edges") or []) + (
                get_nested_value(group, "pastEvents.edges") or []
            )
            for position, edge in enumerate(edges):
                fields = [
                    get_nested_value(edge, f"node.{path}", field_type)
                    for path, field_type in {**field_types, "going": int}.items()
                ]
                yield payload["payload_id"], position, payload[
                    "fetched_at"
                ].date(), *fields

    def extract_listing_xml(self):
        def find_nodes(nodes, *tags):
            for tag in tags:
                nodes = [
                    child
                    for node in nodes
                    for child in node.childNodes
                    if child.nodeName == tag
                ]
            return nodes

        def get_texts(ad, *tags):
            return [
                "".join(part.data for part in node.childNodes).strip() or None
                for node in find_nodes([ad], *tags)
            ]

        for payload, body in self.good("listing_xml"):
            for position, ad in enumerate(find_nodes([parse_xml_root(body)], "ad")):
                yield (
                    *(payload["payload_id"], position, payload["fetched_at"].date()),
                    *(
                        item(get_texts(ad, name.replace("ad_type", "type")), 0)
                        for name in FLAT_LISTINGS.names[2:-4]
                    ),
                    ";".join(
                        filter(
                            None, get_texts(ad, "pictures", "picture", "picture_url")
                        )
                    )
                    or None,
                    *(
                        item(get_texts(ad, "requisites", "conditions", name), 0)
                        for name in FLAT_LISTINGS.names[-3:]
                    ),
                )

    def place_rows(self, page_type):
        for payload, body in self.good(f"city_{page_type}", f"country_{page_type}"):
            table = get_first_content(
                t for t in find_elements(body, "table") if attribute(t[0], "id") == "t2"
            )
            for position, (_, row_html) in enumerate(
                find_elements(get_first_content(find_elements(table, "tbody")), "tr")
            ):
                cells = [
                    text_of(content) for _, content in find_elements(row_html, "td")
                ]
                level = "countries"
                city = None
                country = clean_label(item(cells, 1))
                if payload["source"].startswith("city"):
                    parts = (
                        [clean_label(part) for part in cells[1].split(",")]
                        if len(cells) > 1
                        else []
                    )
                    level = "cities"
                    city = item(parts, 0)
                    country = item(parts, 1 if len(parts) == 2 else 2)
                numbers = [number(item(cells, index)) for index in range(2, 8)]
                yield payload, position, level, (
                    city,
                    country,
                    self.code_of(country),
                ), numbers

    def scrape_cost_rankings(self):
        for payload, position, level, place, numbers in self.place_rows("ranking"):
            yield payload["payload_id"], position, level, *place, *numbers

    def scrape_item_prices(self):
        for payload, position, level, place, numbers in self.place_rows("prices"):
            yield payload["payload_id"], position, level, payload[
                "request_key"
            ], *place, numbers[0]

    def stream_price_pages(self):
        latest_prices = {
            (level, payload["request_key"], code, city or ""): (
                cost,
                payload["payload_id"],
                payload["fetched_at"],
            )
            for payload, _, level, (city, _, code), (cost, *_) in self.place_rows(
                "prices"
            )
            if code is not None and cost is not None
        }
        return [(*key, *price) for key, price in latest_prices.items()]

    def scrape_rate_tables(self):
        table_class = "table table-hover table-heatmap"
        for payload, body in self.good("rate_table"):
            table = get_first_content(
                t
                for t in find_elements(body, "table")
                if attribute(t[0], "class") == table_class
            )
            for position, (_, row_html) in enumerate(find_elements(table, "tr")):
                cells = [
                    text_of(get_first_content([*find_elements(cell[1], "a"), cell]))
                    for cell in find_elements(row_html, "td")
                ]
                if cells and not re.search("euro|micronesia", cells[0].lower()):
                    name, *values = [item(cells, index) or None for index in range(5)]
                    yield payload["payload_id"], position, payload[
                        "request_key"
                    ], name, self.code_of(name), *values

    def scrape_item_catalog(self):
        for payload, body in self.good("item_index"):
            table = get_first_content(
                t
                for t in find_elements(body, "table")
                if "table_for_selecting_items" in t[0]
            )
            options = find_elements(
                get_first_content(find_elements(table, "tr")[1:]), "option"
            )
            for position, (attributes, content) in enumerate(options):
                label = html.unescape(content)
                name = re.sub(
                    r"\s+",
                    "_",
                    re.sub(r"\s*[-,:/]\s*", "_", re.sub(r"\(.*?\)", "", label.lower())),
                )
                category, details, *_ = [*label.split(":"), ""]
                parts = (
                    re.sub("[()]", "", part or "").strip()
                    for part in re.split(r",|(\(.*?\))", details)
                )
                keys = (
                    payload["payload_id"],
                    position,
                    payload["request_key"],
                    attribute(attributes, "value"),
                )
                yield *keys, name.removeprefix("_").removesuffix(
                    "_"
                ), category.strip(), list(filter(None, parts))

    def item_map_documents(self):
        for level in ("cities", "countries"):
            if rows := [row for row in self.scrape_item_catalog() if row[2] == level]:
                entries = {
                    row[3]: row[3:]
                    for row in rows
                    if row[0] == rows[-1][0] and row[3] is not None
                }
                yield f"{level}_cost_map", sorted(entries.values())

    def price_fetch_backlog(self):
        for document, entries in self.item_map_documents():
            level, place = (
                ("cities", "city")
                if document.startswith("cities")
                else ("countries", "country")
            )
            for cost_id, *_ in entries:
                attempts = [
                    p
                    for p in self.payloads
                    if (p["source"], p["request_key"]) == (f"{place}_prices", cost_id)
                ]
                status = (
                    "done"
                    if "ok" in map(status_of, attempts)
                    else "failed" if attempts else "pending"
                )
                request = f"cost-of-living/prices_by_{place}.jsp?itemId={cost_id}&displayCurrency=USD"
                yield level, cost_id, request, f"{level}/costs_by_id/{cost_id}.csv", len(
                    attempts
                ), status

    def select_html_elements(self):
        for page in read_table_rows(self.source, "pages"):
            menu = get_first_content(find_elements(page["html"], "nav"))
            divs = find_elements(page["html"], "div")
            chains = {
                "menu_links": find_elements(menu, "a"),
                "second_entry": find_elements(
                    get_first_content(find_elements(menu, "li")[1:]), "a"
                )[:1],
                "advert": [
                    div
                    for div in divs
                    if "ad" in (attribute(div[0], "class") or "").split()
                ][:1],
            }
            for chain, elements in chains.items():
                for position, (attributes, content) in enumerate(elements):
                    yield page["page_id"], chain, position, text_of(content), attribute(
                        attributes, "href"
                    )
