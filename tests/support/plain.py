"""Naive pure-Python reference implementations used to verify the Spark implementations."""

import json
import math
import re
from collections.abc import Iterable, Iterator

INVALID_JSON = object()

_LOCATION_PATTERN = re.compile(
    r" *(-?[0-9]+(?:\.[0-9]+)?) *, *(-?[0-9]+(?:\.[0-9]+)?) *"
)


def parse_json(text: str | None) -> object:
    """Parse strict JSON, returning `INVALID_JSON` if the text is null or malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def iter_leaf_answers(submission: dict) -> Iterator[tuple[tuple[int, int, int], dict]]:
    for answer_no, answer in enumerate(submission["answers"] or [], 1):
        response_type = (answer or {}).get("response_type")
        if response_type in (
            "text",
            "radio",
            "multiselect",
            "slider",
            "number",
            "date",
        ):
            yield (answer_no, 0, 0), answer
        elif response_type == "matrix":
            for instance_no, instance in enumerate(answer["instances"] or [], 1):
                for member_no, member in enumerate(instance or [], 1):
                    yield (answer_no, instance_no, member_no), member or {}


def leaf_key(row: dict) -> tuple:
    return row["submission_id"], (
        row["answer_no"],
        row["instance_no"],
        row["member_no"],
    )


def parse_location(text: str | None) -> tuple[float, float] | None:
    match = _LOCATION_PATTERN.fullmatch(text or "")
    if match and abs(float(match[1])) <= 90 and abs(float(match[2])) <= 180:
        return float(match[1]), float(match[2])
    return None


def entity_locations(entities: Iterable[dict]) -> dict[str, tuple[float, float] | None]:
    return {
        entity["entity_id"]: parse_location(
            (entity["meta_information"] or {}).get("gps_location")
        )
        for entity in entities
    }


def geodesic_m(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the geodesic distance in meters using Vincenty's iterative inverse formula (1975).

    Falls back to the pole-to-pole distance for near-antipodal points that fail to converge.
    """
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (
        math.atan((1 - f) * math.tan(math.radians(point[0]))) for point in (start, end)
    )
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(end[1] - start[1])
    for _ in range(200):
        sin_s = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        cos_s = s1 * s2 + c1 * c2 * math.cos(lam)
        if sin_s == 0:
            return 0.0
        sigma = math.atan2(sin_s, cos_s)
        sin_a = c1 * c2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_2m = cos_s - 2 * s1 * s2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        series = sigma + c * sin_s * (cos_2m + c * cos_s * (2 * cos_2m**2 - 1))
        lam, prev_lam = delta_lon + (1 - c) * f * sin_a * series, lam
        if abs(lam - prev_lam) < 1e-14:
            u = cos2_a * (a**2 - b**2) / b**2
            coef_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
            coef_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
            inner = coef_b / 6 * cos_2m * (4 * sin_s**2 - 3) * (4 * cos_2m**2 - 3)
            delta = (
                coef_b
                * sin_s
                * (cos_2m + coef_b / 4 * (cos_s * (2 * cos_2m**2 - 1) - inner))
            )
            return b * coef_a * (sigma - delta)
    return 20_003_931.46


def connected_components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node to the set of nodes in its connected component."""
    components: dict[object, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
