"""Registry of all jobs, keyed by name."""

from airside import streaming
from airside.plans import (
    cases,
    companies,
    deliveries,
    flights,
    marts,
    prices,
    quality,
    steps,
    traffic,
)

PACKAGES = (
    companies,
    flights,
    traffic,
    prices,
    cases,
    deliveries,
    quality,
    marts,
    streaming,
    steps,
)

JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
