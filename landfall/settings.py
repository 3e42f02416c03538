"""Business defaults. Jobs receive these as arguments and never read the system clock."""

from dataclasses import dataclass
from datetime import date

SNAPSHOT_DATE = date(2023, 10, 11)
# Yearly figures after this year are forecasts.
CUTOFF_YEAR = 2023
# A smaller town is a satellite if it lies within this radius of a city above this population.
BIG_CITY_POPULATION = 1_000_000
SATELLITE_RADIUS_KM = 20.0


@dataclass(frozen=True)
class Market:
    """The country that the site serves, with the identifiers used by each feed."""

    name: str
    alpha_2: str
    alpha_3: str
    currency: str
    home_postal_prefix: str
    # (ticket catalog name, gazetteer name)
    city_aliases: tuple[tuple[str, str], ...] = ()


SPAIN = Market(
    name="Spain",
    alpha_2="ES",
    alpha_3="ESP",
    currency="EUR",
    home_postal_prefix="28",
    city_aliases=(("Tenerife", "Santa Cruz de Tenerife"), ("Majorca", "Palma")),
)
