"""Test data quality checks that have no reference SQL against brute-force results or error bounds."""

import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from tests.brute_force import edit_distance, least_connected
from tests.building import ON_TUESDAY, create_df, patient, values
from tests.comparing import assert_same_rows, connect_duckdb
from wardhouse.model import FACT_PROCEDURE, PATIENTS, PATIENTS_RAW
from wardhouse.operators.constraints import ConstraintViolation
from wardhouse.quality import amounts, columns, identity, jobs
from wardhouse.sources.store import TableStore


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


def collect_patients_with_id(spark, data_dir):
    return (
        TableStore(spark, data_dir)
        .read(PATIENTS_RAW)
        .where("patient_id IS NOT NULL")
        .collect()
    )


def has_birth_date(row) -> bool:
    return row.date_of_birth not in (None, date(1900, 1, 1))


def test_near_duplicates_match_all_pairs_comparison(spark, data_dir):
    def precedence(row):
        return [(row[name] is not None, row[name]) for name in PATIENTS.precedence]

    blocks = defaultdict(list)
    for key, row in {
        row.patient_id: row
        for row in sorted(collect_patients_with_id(spark, data_dir), key=precedence)
    }.items():
        first, last, zip_code = (
            (text or "").strip(" \t")
            for text in (row.first_name, row.last_name, row.zip_code)
        )
        if first and last and zip_code and has_birth_date(row):
            blocks[row.date_of_birth, zip_code].append((key, f"{first} {last}".lower()))
    pairs = [
        (a, b, edit_distance(name_a, name_b))
        for block in blocks.values()
        for (a, name_a), (b, name_b) in combinations(sorted(block), 2)
    ]
    assert (
        values(jobs.near_duplicate_patients(spark, data_dir))
        == sorted(pair for pair in pairs if pair[2] <= 2)
        != []
    )


def test_near_duplicates_use_latest_record_per_patient(spark):
    person = {"date_of_birth": date(1980, 1, 1), "zip_code": "1"}
    rows = [
        patient("a", **person),
        patient(
            "B",
            **person | {"zip_code": " 1\t", "first_name": " ADA", "last_name": "Tést"},
        ),
        patient("moved", **person),
        patient("moved", ON_TUESDAY, **person | {"zip_code": "2"}),
    ]
    assert values(identity.near_duplicates(create_df(spark, PATIENTS_RAW, *rows))) == [
        ("B", "a", 1)
    ]


def test_identity_clusters_match_reference_connected_components(spark, data_dir):
    rows = collect_patients_with_id(spark, data_dir)
    ids_by_match_key = defaultdict(list)
    for row in filter(has_birth_date, rows):
        phone = re.sub("[^0-9]", "", row.phone or "")[-10:]
        email = (row.email or "").strip(" \t").lower()
        if len(phone) == 10 and int(phone):
            ids_by_match_key[row.date_of_birth, "phone", phone].append(row.patient_id)
        if email:
            ids_by_match_key[row.date_of_birth, "email", email].append(row.patient_id)
    cluster_ids = {row.patient_id: row.patient_id for row in rows}
    cluster_ids |= least_connected(
        pair for ids in ids_by_match_key.values() for pair in zip(ids, ids[1:])
    )
    sizes = Counter(cluster_ids.values())
    expected = sorted(
        (patient_id, cluster_id, sizes[cluster_id])
        for patient_id, cluster_id in cluster_ids.items()
    )
    assert (
        values(jobs.patient_identity_clusters(spark, data_dir)) == expected
        and max(sizes.values()) > 1
    )


def reference_trim(rows) -> list[tuple]:
    groups, result = defaultdict(list), []
    for code, cost in rows:
        groups[code].append(Fraction(cost))
    for code, costs in groups.items():
        inliers, passes = costs, 0
        while passes < 10 and len(inliers) > 1:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            within_bounds = [
                cost for cost in inliers if (cost - mean) ** 2 <= 9 * variance
            ]
            if len(within_bounds) == len(inliers):
                break
            inliers, passes = within_bounds, passes + 1
        moments = float(statistics.mean(inliers)), (
            statistics.stdev(inliers) if len(inliers) > 1 else None
        )
        result.append(
            (
                code,
                len(inliers),
                len(costs) - len(inliers),
                passes,
                *moments,
                min(inliers),
                max(inliers),
            )
        )
    return result


def test_trimmed_baseline_matches_reference(spark, data_dir):
    costs = (
        TableStore(spark, data_dir)
        .read(FACT_PROCEDURE)
        .where("cost IS NOT NULL")
        .select("procedure_code", "cost")
    )
    assert_same_rows(
        jobs.trimmed_cost_baseline(spark, data_dir).collect(),
        reference_trim(costs.collect()),
    )


def test_trimmed_baseline_edge_cases(spark):
    groups = {
        "exactly three deviations": [
            Decimal("0.99"),
            Decimal("1.01"),
            *[Decimal(1)] * 17,
        ],
        "more than ten passes": [
            *(Decimal(4**power) for power in range(14)),
            *[Decimal(0)] * 15,
        ],
        "huge and equal": [Decimal("99999999.99")] * 7,
        "huge and close": [Decimal("-99999999.99"), Decimal("-99999999.98")] * 4,
        None: [Decimal(5)],
    }
    rows = [(code, cost) for code, costs in groups.items() for cost in costs]
    procedures = create_df(
        spark, "procedure_code string, cost decimal(10,2)", *rows, ("no cost", None)
    )
    actual = amounts.compute_trimmed_baseline(procedures)
    assert_same_rows(actual.collect(), reference_trim(rows))


def test_approx_quartiles_are_observed_costs_within_one_percent_rank_error(
    spark, data_dir
):
    with connect_duckdb(data_dir) as conn:
        query = "SELECT procedure_code, list(cost ORDER BY cost) FROM procedures_raw WHERE cost IS NOT NULL GROUP BY 1"
        groups = dict(conn.sql(query).fetchall())
    for code, count, *quartiles in jobs.approx_cost_quartiles(
        spark, data_dir
    ).collect():
        for prob, estimate in zip((0.25, 0.5, 0.75), quartiles):
            rank_lo = bisect_left(groups[code], estimate)
            rank_hi = bisect_right(groups[code], estimate)
            assert (
                rank_lo < rank_hi
                and rank_lo <= (prob + 0.01) * count + 1
                and rank_hi >= (prob - 0.01) * count - 1
            )


def test_validate_and_append_rejects_entire_batch_on_violation(spark, staging):
    valid_row = patient("P", gender="😀" * 10)
    columns.validate_and_append(
        staging, PATIENTS, create_df(spark, PATIENTS_RAW, valid_row)
    )
    with pytest.raises(
        ConstraintViolation,
        match=r"not_null of patient_id \(1 rows\), max_length of gender",
    ):
        columns.validate_and_append(
            staging,
            PATIENTS,
            create_df(spark, PATIENTS_RAW, valid_row, patient(None, gender=" " * 11)),
        )
    assert values(
        TableStore(spark, staging.location).read(PATIENTS_RAW), "patient_id"
    ) == [("P",)]
