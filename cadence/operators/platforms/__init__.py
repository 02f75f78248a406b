"""Platform normalisers and their registry.

A platform contributes activity records (and optionally sleep, HRV and body rows) through a
function from its landed records to the common shape.  A platform added to the registry reaches every table and query
without any other change: the registry says where its records lie, which of them have an id, and what they become.

Every function takes either a landing table or the result of its parse (`parsed_landing`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.platforms import garmin, google_fit, strava, suunto
from cadence.plans.defaults import AS_OF
from cadence.sources.landing import ID_RULES, LANDING_META, RECORD_LOCATIONS, Rules, is_parsed, parsed_landing

# Columns of a normalised activity version before the sync window drops its helper column.
ACTIVITY_VERSION_COLUMNS = schemas.ACTIVITY_RECORD_COLUMNS + ["start_instant"]


@dataclass(frozen=True)
class DailyKind:
    """Sleep, HRV or body rows of a platform: the datasets they come from, and the function from their records to
    rows with the columns of that table (without ``created_at``) and ``fetched_at``, ``seq`` and ``pos``."""

    datasets: tuple[str, ...]
    normalise: Callable[[DataFrame], DataFrame]


@dataclass
class Platform:
    """How one platform's landed activity records become activity versions.

    ``datasets`` are the datasets the normaliser reads; ``normalise`` receives the records of those
    datasets (a DataFrame with a VARIANT ``rec`` and the landing columns, id-less records already
    rejected) and the ``as_of`` date, and returns rows with ``ACTIVITY_VERSION_COLUMNS``.
    ``window_by_day`` says whether the sync window tests the day instead of the start instant.
    """

    name: str
    datasets: tuple[str, ...]
    normalise: Callable[[DataFrame, object], DataFrame]
    window_by_day: bool = False
    # Where the records sit in each dataset's responses, for datasets the landing reader does not know.
    locations: dict[str, Callable] = field(default_factory=dict)
    # Whether a record of a dataset has what identifies it; one without is rejected.
    id_rules: dict[str, Callable] = field(default_factory=dict)
    # What it delivers besides activities, by table: ``sleep``, ``hrv``, ``body_metrics``.
    daily: dict[str, DailyKind] = field(default_factory=dict)


def _google_fit_activities(records: DataFrame, as_of) -> DataFrame:
    sessions = records.where(F.col("dataset") == "sessions")
    totals = google_fit.session_totals(sessions, records.where(F.col("dataset").isin("distance", "calories")), every_session=False)
    return google_fit.activities(sessions, totals, as_of)


PLATFORMS: dict[str, Platform] = {
    "garmin": Platform("garmin", ("activities",), garmin.activities, window_by_day=True),
    "strava": Platform("strava", ("activities",), strava.activities),
    "google_fit": Platform("google_fit", ("sessions", "distance", "calories"), _google_fit_activities),
    "suunto": Platform("suunto", ("workouts",), suunto.activities),
}


def with_platform(platform: Platform, registry: dict[str, Platform] | None = None) -> dict[str, Platform]:
    """A registry with one more platform; the default registry is left as it is."""
    return {**(PLATFORMS if registry is None else registry), platform.name: platform}


def register_platform(platform: Platform) -> None:
    """Add a platform to the default registry used by every job of this process."""
    PLATFORMS[platform.name] = platform


def record_locations(registry: dict[str, Platform] | None = None) -> Rules:
    """Where the records of every registered dataset lie in its responses."""
    own = (PLATFORMS if registry is None else registry).values()
    return RECORD_LOCATIONS | {(p.name, dataset): location for p in own for dataset, location in p.locations.items()}


def id_rules(registry: dict[str, Platform] | None = None) -> Rules:
    """How the records of every registered dataset show that they have an id."""
    own = (PLATFORMS if registry is None else registry).values()
    return ID_RULES | {(p.name, dataset): rule for p in own for dataset, rule in p.id_rules.items()}


def parse(landing: DataFrame, registry: dict[str, Platform] | None = None, only=None) -> DataFrame:
    """`parsed_landing` with the rules of all registered platforms."""
    return parsed_landing(landing, only, record_locations(registry), id_rules(registry))


def records_of(landing: DataFrame, platform: str, datasets, registry: dict[str, Platform] | None = None) -> DataFrame:
    """Usable records of one platform's datasets, those without an id left out."""
    if is_parsed(landing):
        rows = landing.where((F.col("platform") == platform) & F.col("dataset").isin(*datasets))
    else:
        rows = parse(landing, registry, [(platform, d) for d in datasets])
    return rows.where("pos is not null and reason is null").select(*LANDING_META, "pos", "rec")


def platform_activities(landing: DataFrame, name: str, as_of=AS_OF, registry: dict[str, Platform] | None = None) -> DataFrame:
    p = (PLATFORMS if registry is None else registry)[name]
    return p.normalise(records_of(landing, p.name, p.datasets, registry), as_of).select(*ACTIVITY_VERSION_COLUMNS)


def activity_versions(landing: DataFrame, as_of=AS_OF, platforms=None,
                      registry: dict[str, Platform] | None = None) -> DataFrame:
    """Every platform's activity versions in one table, with the helper ``start_instant``."""
    registry = PLATFORMS if registry is None else registry
    names = list(registry) if platforms is None else [p for p in platforms if p in registry]
    return reduce(DataFrame.unionByName, [platform_activities(landing, n, as_of, registry) for n in names])


def union_platforms(landing: DataFrame, as_of=AS_OF, registry: dict[str, Platform] | None = None) -> DataFrame:
    """All platforms' normalised activity records in one schema, every version kept.

    ``registry`` (default: the built-in platforms) decides which platforms take part, so a
    caller-supplied platform joins the union without touching the others.
    """
    return activity_versions(landing, as_of, registry=registry).select(*schemas.ACTIVITY_RECORD_COLUMNS)


# -- daily kinds ---------------------------------------------------------------------------------

SLEEP_VERSION_COLUMNS = [c for c in schemas.columns("sleep") if c != "created_at"] + ["fetched_at", "seq", "pos"]
HRV_VERSION_COLUMNS = [c for c in schemas.columns("hrv") if c != "created_at"] + ["fetched_at", "seq", "pos"]
BODY_VERSION_COLUMNS = [c for c in schemas.columns("body_metrics") if c != "created_at"] + ["fetched_at", "seq", "pos"]


def _wanted(platforms, name: str) -> bool:
    return platforms is None or name in platforms


def _registered(landing: DataFrame, kind: str, columns: list[str], platforms, registry) -> list[DataFrame]:
    """The rows of one table that registered platforms deliver through ``Platform.daily``."""
    return [
        p.daily[kind].normalise(records_of(landing, name, p.daily[kind].datasets, registry)).select(*columns)
        for name, p in (PLATFORMS if registry is None else registry).items() if kind in p.daily and _wanted(platforms, name)
    ]


def _empty(landing: DataFrame, columns: list[str], like: DataFrame) -> DataFrame:
    return like.where(F.lit(False)).select(*columns)


def sleep_versions(landing: DataFrame, platforms=None, registry: dict[str, Platform] | None = None) -> DataFrame:
    """Garmin nights, Google Fit sleep sessions and other platforms' nights as sleep row versions."""
    parts = _registered(landing, "sleep", SLEEP_VERSION_COLUMNS, platforms, registry)
    if _wanted(platforms, "garmin"):
        parts.append(garmin.sleep(records_of(landing, "garmin", ["sleep"])).select(*SLEEP_VERSION_COLUMNS))
    if _wanted(platforms, "google_fit"):
        recs = records_of(landing, "google_fit", ["sessions", "sleep_segments"])
        sessions = recs.where(F.col("dataset") == "sessions")
        stages = google_fit.sleep_stage_minutes(sessions, recs.where(F.col("dataset") == "sleep_segments"), every_session=False)
        parts.append(google_fit.sleep(sessions, stages).select(*SLEEP_VERSION_COLUMNS))
    if not parts:
        return _empty(landing, SLEEP_VERSION_COLUMNS, garmin.sleep(records_of(landing, "garmin", ["sleep"])))
    return reduce(DataFrame.unionByName, parts)


def hrv_versions(landing: DataFrame, platforms=None, registry: dict[str, Platform] | None = None) -> DataFrame:
    """Garmin HRV days combined with same-fetch body-battery levels."""
    df = garmin.hrv(records_of(landing, "garmin", ["hrv"]), records_of(landing, "garmin", ["body_battery"]))
    df = df.select(*HRV_VERSION_COLUMNS)
    own = df if _wanted(platforms, "garmin") else df.where(F.lit(False))
    return reduce(DataFrame.unionByName, _registered(landing, "hrv", HRV_VERSION_COLUMNS, platforms, registry), own)


def body_versions(landing: DataFrame, platforms=None, registry: dict[str, Platform] | None = None) -> DataFrame:
    """Garmin weigh-ins with stress, Google Fit weight points and other platforms' rows, as body row versions."""
    parts = _registered(landing, "body_metrics", BODY_VERSION_COLUMNS, platforms, registry)
    if _wanted(platforms, "garmin"):
        parts.append(
            garmin.body_metrics(records_of(landing, "garmin", ["weight"]), records_of(landing, "garmin", ["stress"]))
            .select(*BODY_VERSION_COLUMNS)
        )
    if _wanted(platforms, "google_fit"):
        parts.append(google_fit.weight(records_of(landing, "google_fit", ["weight"])).select(*BODY_VERSION_COLUMNS))
    if not parts:
        return google_fit.weight(records_of(landing, "google_fit", ["weight"])).select(*BODY_VERSION_COLUMNS).where(F.lit(False))
    return reduce(DataFrame.unionByName, parts)
