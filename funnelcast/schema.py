"""Input table schemas, label values and action type codes."""

from dataclasses import dataclass

TABLE_SCHEMAS = {
    "user_profile": "userid bigint, gender string, province string, age string",
    "user_action": "userid bigint, actiontype int, actiontime bigint",
    "late_action": "userid bigint, actiontype int, actiontime bigint, delivery int",
    "order_history": (
        "orderid bigint, userid bigint, ordertime bigint, ordertype int, "
        "city string, country string, continent string"
    ),
    "order_future": "userid bigint, ordertype int",
    "csv_line": "lineid bigint, filename string, line string",
    "user_comment": "userid bigint, orderid bigint, rating double, tags string, commentskeywords string",
}

ACTION_COLUMNS = ("userid", "actiontype", "actiontime")

# The label is 1 for a premium purchase, 0 for none, and -1 for a user still to be scored.
LABEL_COLUMN = "ordertype"
KNOWN_LABELS = (0, 1)
UNLABELLED = -1


@dataclass(frozen=True)
class EventSettings:
    """Action codes, lookback horizons and time zone used by the event features.

    By default, type 1 is an app open, 2-4 are unordered browsing actions, and 5-9 are the funnel from the
    order form to payment. Timestamps are epoch seconds and all durations are in seconds.
    """

    types: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9)
    open_type: int = 1
    browse_types: tuple[int, ...] = (2, 3, 4)
    funnel: tuple[int, ...] = (5, 6, 7, 8, 9)
    # Funnel steps with horizon counts and timing statistics; later steps are compared with the first.
    timed_steps: tuple[int, ...] = (5, 6, 7)
    # Types whose latest action provides gap and dwell time features.
    latest_types: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    # The type in latest_types whose latest dwell time is compared with its mean dwell time.
    dwell_ratio_step: int = 6
    recency_pairs: tuple[tuple[int, int], ...] = ((5, 6), (1, 5), (1, 7))
    horizons: tuple[int, ...] = (600, 1800, 3600, 36000, 100000, 100000000)
    # Sentinel for an active user's missing durations, such as the recency of a type that never occurred.
    never: int = 100000
    zone: str = "UTC"

    @classmethod
    def of(cls, config: dict) -> "EventSettings":
        """Build settings from parsed JSON, converting lists back to tuples."""

        def lists_to_tuples(value):
            return (
                tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value
            )

        return cls(**{name: lists_to_tuples(value) for name, value in config.items()})


DEFAULT_EVENT_SETTINGS = EventSettings()
