"""Brute-force reference implementation of the event features for a single user."""

import math
import statistics
from collections import defaultdict
from datetime import datetime
from zoneinfo import ZoneInfo

MISSING_DURATION = 100000


def safe_divide(numerator: float, denominator: float) -> float:
    if denominator:
        return numerator / denominator
    return math.copysign(math.inf, numerator) if numerator else 0.0


def summary_statistics(prefix: str, values: list) -> dict:
    values = [value for value in values if value is not None] or [0]
    return {
        f"{prefix}_mean": statistics.fmean(values),
        f"{prefix}_std": statistics.stdev(values) if len(values) > 1 else 0.0,
        f"{prefix}_max": max(values),
        f"{prefix}_min": min(values),
        f"{prefix}_median": statistics.median(values),
    }


def history(actions: list[tuple], user_id: int) -> list[dict]:
    """Return the user's actions with a non-null type and time, sorted by time, each with its gap and dwell time."""
    ordered = sorted(
        (time, action_type)
        for uid, action_type, time in actions
        if uid == user_id and None not in (action_type, time)
    )
    intervals = [later[0] - earlier[0] for earlier, later in zip(ordered, ordered[1:])]
    return [
        {"time": time, "kind": action_type, "gap": gap, "long": dwell}
        for (time, action_type), gap, dwell in zip(
            ordered, [None, *intervals], [*intervals, None]
        )
    ]


def calendar_features(events: list[dict], zone: str) -> dict:
    open_times = defaultdict(list)
    browse_times = defaultdict(list)
    features = defaultdict(int)
    for event in events:
        day = datetime.fromtimestamp(event["time"], ZoneInfo(zone)).date()
        if event["kind"] == 1:
            open_times[day].append(event["time"])
        elif event["kind"] in (2, 3, 4):
            browse_times[day].append(event["time"])
    for day, times in open_times.items():
        features[f"count_action_type1_day_{day.year}_{day.month}"] += len(times)
        features[
            f"time_gap_action_type1_actionTime_{day.year}_{day.month}_{day.day}"
        ] = (times[-1] - times[0])
    return dict(features) | summary_statistics(
        "action_read", [times[-1] - times[0] for times in browse_times.values()]
    )


def event_features(events: list[dict], zone: str = "UTC") -> dict:
    """Return the feature values keyed by name. Omitted features are implicitly 0."""
    if not events:
        return {}
    last_time = events[-1]["time"]
    by_type = {
        action_type: [event for event in events if event["kind"] == action_type]
        for action_type in range(1, 10)
    }
    times = {
        action_type: [event["time"] for event in by_type[action_type]] or [0]
        for action_type in by_type
    }
    features = calendar_features(events, zone)
    features |= {
        "last_time": last_time,
        "first_time": events[0]["time"],
        "time_count": len(events),
    }
    for action_type in by_type:
        features[f"type_share_{action_type}"] = len(by_type[action_type]) / len(events)
        features[f"action_last_{action_type}"] = (
            last_time - times[action_type][-1]
            if by_type[action_type]
            else MISSING_DURATION
        )
    for a, b in ((5, 6), (1, 5), (1, 7)):
        features[f"action_last_{a}_{b}"] = (
            features[f"action_last_{a}"] - features[f"action_last_{b}"]
        )
    for step in (5, 6, 7):
        for horizon in (600, 1800, 3600, 36000, 100000, 100000000):
            features[f"action_type{step}_within_{horizon}"] = sum(
                last_time - event["time"] < horizon for event in by_type[step]
            )
        for duration in ("long", "gap"):
            features |= summary_statistics(
                f"action_type{step}_{duration}",
                [event[duration] for event in by_type[step]],
            )
        (
            features[f"action_type{step}_time_max"],
            features[f"action_type{step}_time_min"],
        ) = (times[step][-1], times[step][0])
    for step in (6, 7):
        last_diff = times[step][-1] - times[5][-1]
        first_diff = times[step][0] - times[5][0]
        funnel_metrics = {
            "last_diff": last_diff,
            "first_diff": first_diff,
            "rt": safe_divide(last_diff, first_diff),
            "dif": last_diff - first_diff,
        }
        features |= {
            f"funnel_{step}_5_{name}": value for name, value in funnel_metrics.items()
        }
    if any(by_type[action_type] for action_type in range(1, 7)):
        for action_type in range(1, 7):
            for duration in ("long", "gap"):
                value = (
                    by_type[action_type][-1][duration] if by_type[action_type] else None
                )
                features[f"action_{duration}_{action_type}"] = (
                    MISSING_DURATION if value is None else value
                )
        features["action_long_6_rt"] = safe_divide(
            features["action_long_6"], features["action_type6_long_mean"]
        )
    return features
