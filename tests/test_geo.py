import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from chalkline.audits.conduct import observer_geo_compliance
from chalkline.details.answers import answer_geo_validation
from chalkline.functions import geo
from chalkline.operators.proximity import find_neighbours
from chalkline.reports.networks import school_geofence_groups
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows


def test_distances_match_iterative_geodesic_solver(spark):
    rng = random.Random(1)
    pairs = [
        ((90, 0), (90, 50)),
        ((0, 0), (0, 180)),
        ((10, 20), (-10, -160)),
        ((0, 180), (0, -180)),
    ]
    for max_offset in (0.002, 0.2, 20, 180):
        for _ in range(300):
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
            end_lat = max(-90, min(90, lat + rng.uniform(-max_offset, max_offset)))
            pairs.append(
                (
                    (lat, lon),
                    (
                        end_lat,
                        (lon + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180,
                    ),
                )
            )
    location_pairs = [
        tuple(f"{lat:.9f},{lon:.9f}" for lat, lon in pair) for pair in pairs
    ]
    points_df = spark.createDataFrame(location_pairs, "a string, b string").withColumns(
        {"p": geo.point("a"), "q": geo.point("b")}
    )
    for a, b, actual in points_df.select("a", "b", geo.distance_m("p", "q")).collect():
        expected = plain.geodesic_m(plain.parse_location(a), plain.parse_location(b))
        tolerance = (
            0.001
            if expected < 400
            else 1e-5 * expected if expected <= 1e7 else 0.005 * expected
        )
        assert actual == pytest.approx(expected, abs=tolerance), (a, b)


def compute_expected_distances(data_dir):
    entity_locations = plain.entity_locations(read_rows(data_dir, "entities"))
    for submission in read_rows(data_dir, "observation_submissions"):
        entity_location = entity_locations.get(submission["entity_id"])
        answer_locations = {
            position: plain.parse_location(leaf.get("gps_location"))
            for position, leaf in plain.iter_leaf_answers(submission)
        }
        yield submission, entity_location, {
            position: entity_location
            and location
            and plain.geodesic_m(entity_location, location)
            for position, location in answer_locations.items()
        }


def test_answer_geo_validation_matches_reference(spark, data_dir):
    rows = collect_rows(answer_geo_validation(spark, data_dir))
    rows_by_key = {plain.leaf_key(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    assert len({row["location_validated_with_geotag"] for row in rows}) == 4
    for submission, entity_location, distances in compute_expected_distances(data_dir):
        for position, expected_m in distances.items():
            row = rows_by_key.pop((submission["submission_id"], position))
            status = row["location_validated_with_geotag"]
            actual_m = row["distance_in_meters"]
            if expected_m is None:
                assert (
                    status
                    == f"gps location not found for {'question' if entity_location else 'school'}"
                )
                assert actual_m is None
            else:
                assert status == ("verified" if expected_m <= 200 else "not verified")
                assert actual_m == pytest.approx(
                    int(expected_m),
                    abs=expected_m > 0,
                    rel=1e-5 if expected_m < 1e7 else 0.005,
                )
    assert not rows_by_key


def test_observer_compliance_classes(spark, data_dir):
    counts_by_user = defaultdict(Counter)
    for submission, _, distances in compute_expected_distances(data_dir):
        if submission["completed_date"] and submission["created_by"] is not None:
            within_radius = tuple(
                sorted(
                    {
                        metres <= 200
                        for metres in distances.values()
                        if metres is not None
                    }
                )
            )
            label = {(): "unchecked", (True,): "on_site", (False,): "off_site"}.get(
                within_radius, "mixed"
            )
            counts_by_user[submission["created_by"]][label] += 1
    expected = [
        {
            "user_id": user,
            "submissions": counts.total(),
            **{
                label: counts[label]
                for label in ("unchecked", "on_site", "off_site", "mixed")
            },
            "on_site_rate": (
                counts["on_site"] / checked_count
                if (checked_count := counts.total() - counts["unchecked"])
                else None
            ),
        }
        for user, counts in counts_by_user.items()
    ]
    assert_same_rows(collect_rows(observer_geo_compliance(spark, data_dir)), expected)


def test_geofence_groups_match_brute_force_reference(spark, data_dir):
    schools = [
        entity
        for entity in read_rows(data_dir, "entities")
        if entity["entity_type"] == "school"
    ]
    locations = {
        school: location
        for school, location in plain.entity_locations(schools).items()
        if location
    }
    neighbour_pairs = [
        (a, b)
        for a, b in combinations(locations, 2)
        if plain.geodesic_m(locations[a], locations[b]) <= 200
    ]
    neighbour_counts = Counter(school for pair in neighbour_pairs for school in pair)
    expected = [
        {
            "entity_id": school,
            "neighbours": neighbour_counts[school],
            "group_id": min(group),
            "group_size": len(group),
        }
        for school, group in plain.connected_components(neighbour_pairs).items()
    ]
    assert_same_rows(collect_rows(school_geofence_groups(spark, data_dir)), expected)


def test_geofence_groups_span_pole_and_antimeridian(spark, make_tables):
    locations = {
        "a": "89.9995,0",
        "b": "89.9995,180",
        "c": "0,179.9995",
        "d": "0,-179.9995",
        "e": "0,-179.998",
        "f": "5,5",
        "g": " 5.0 , 5.0",
        "alone": "5.002,5",
        "invalid": "5;5",
    }
    entities = [
        {
            "entity_id": school,
            "entity_type": "school",
            "meta_information": {"gps_location": location},
        }
        for school, location in locations.items()
    ]
    assert sorted(
        map(
            tuple,
            school_geofence_groups(spark, make_tables(entities=entities)).collect(),
        )
    ) == [
        ("a", 1, "a", 2),
        ("b", 1, "a", 2),
        ("c", 1, "c", 3),
        ("d", 2, "c", 3),
        ("e", 1, "c", 3),
        ("f", 1, "f", 2),
        ("g", 1, "f", 2),
    ]


def test_dense_clusters_get_exact_neighbour_counts_without_enumerating_all_pairs(spark):
    rng = random.Random(3)
    clusters = [
        ((0, 0, 0), 0, 300),
        ((-150, 30, 0), 4, 600),
        ((195, 0, 0), 12, 300),
        ((0, 0, 0), 500, 200),
    ]
    points = [
        tuple(round(rng.gauss(mean, stddev), 3) for mean in centre)
        for centre, stddev, size in clusters
        for _ in range(size)
    ]
    neighbour_pairs = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if math.dist(points[a], points[b]) <= 200
    ]
    points_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)],
        "id int, x double, y double, z double",
    )

    counts_df, edges_df = find_neighbours(points_df, radius_m=200)

    assert dict(counts_df.collect()) == Counter(
        point for pair in neighbour_pairs for point in pair
    )
    edges = [tuple(edge) for edge in edges_df.collect()]
    assert plain.connected_components(edges) == plain.connected_components(
        neighbour_pairs
    )
    assert len(edges) < len(neighbour_pairs) / 5
