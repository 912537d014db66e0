"""Test golden records against brute-force pairwise scoring. All customer data is synthetic."""

import random
from datetime import date
from itertools import combinations

from starloom.plans.identity import golden
from tests.brute_force import components, within_one_edit
from tests.comparing import create_df

CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_number string, first_name string, last_name string, "
    "country string, birthdate date, marital_status string, gender string, creation_date date"
)
BIRTHDATE = date(1980, 5, 17)


def is_match(a, b):
    def field_matches(field, normalize=str.upper):
        missing = {None, "", "n/a", golden.PLACEHOLDER_BIRTHDATE}
        return missing.isdisjoint([a[field], b[field]]) and normalize(
            a[field]
        ) == normalize(b[field])

    named_records = [
        record for record in (a, b) if record.first_name and record.last_name
    ]
    full_names = [
        f"{record.first_name} {record.last_name}".upper() for record in named_records
    ]
    name_evidence = {
        "same_name": len(full_names) == 2 and full_names[0] == full_names[1],
        "similar_name": len(full_names) == 2 and within_one_edit(*full_names),
        "same_first_name": field_matches("first_name"),
        "same_last_name": field_matches("last_name"),
    }
    field_evidence = {
        "birthdate": field_matches("birthdate", str),
        "number": field_matches(
            "customer_number", lambda number: number.upper().replace("-", "")
        ),
        "country": field_matches("country"),
    }
    name_score = max(
        points * name_evidence[level] for level, points in golden.NAME_POINTS.items()
    )
    field_score = sum(
        points * field_evidence[name] for name, points in golden.FIELD_POINTS.items()
    )
    return name_score > 0 and name_score + field_score >= golden.MATCH_POINTS


def test_golden_ids_match_brute_force_pairwise_scoring(spark):
    rng = random.Random(5)
    choices = [
        [None, "", "k-1", *(f"K{n}" for n in range(25))],
        [None, "", "Ann", "ANN", "Anne", "Bo", "Cy", "Dee", "Eli"],
        [None, "Lee", "Lea", "Ek", "Moss", "Park"],
        [None, "n/a", "Chile", "Japan"],
        [
            None,
            golden.PLACEHOLDER_BIRTHDATE,
            *(BIRTHDATE.replace(day=n) for n in range(1, 9)),
        ],
    ]
    rows = [(n % 280, *map(rng.choice, choices), None, None, None) for n in range(300)]
    customers_df = create_df(spark, rows, CUSTOMER_SCHEMA)
    pairs = combinations(customers_df.collect(), 2)
    expected = components(
        range(280), ((a[0], b[0]) for a, b in pairs if is_match(a, b))
    )
    assert 100 < len(set(expected.values())) < 250
    assert (
        dict(golden.with_golden_id(customers_df)["customer_id", "golden_id"].collect())
        == expected
    )


def test_survivorship_uses_latest_non_missing_value_per_attribute(spark):
    old_date = date(2019, 1, 1)
    new_date = date(2023, 1, 1)
    rows = [
        (7, "K7", "Ann", "Lee", "Chile", BIRTHDATE, "Single", "Female", old_date),
        (8, "K8", "Anne", "Lee", None, BIRTHDATE, "Married", "n/a", new_date),
        (9, "K9", "ann", "lee", "Japan", BIRTHDATE, "n/a", "n/a", None),
        (
            10,
            "",
            "Bo",
            "Ek",
            "Japan",
            golden.PLACEHOLDER_BIRTHDATE,
            "n/a",
            "Male",
            old_date,
        ),
    ]
    golden_df = golden.build_golden_records(
        golden.with_golden_id(create_df(spark, rows, CUSTOMER_SCHEMA))
    )
    assert sorted(golden_df.collect()) == [
        (
            7,
            3,
            "K8",
            "Anne",
            "Lee",
            "Chile",
            "Married",
            "Female",
            BIRTHDATE,
            old_date,
            new_date,
        ),
        (10, 1, None, "Bo", "Ek", "Japan", None, "Male", None, old_date, old_date),
    ]


def test_former_customer_number_supports_match_but_is_insufficient_alone(spark):
    rows = [(1, "K1", "Ann", "Lee"), (2, "K2", "ANN", "LEE"), (3, "K3", "Bo", "Ek")]
    customers_df = create_df(
        spark, [(*row, *[None] * 5) for row in rows], CUSTOMER_SCHEMA
    )
    former_numbers_df = create_df(
        spark, [(2, "k-1"), (3, "K1"), (3, None)], "id bigint, number string"
    )
    matched_df = golden.with_golden_id(customers_df, former_numbers_df)
    assert dict(matched_df["customer_id", "golden_id"].collect()) == {1: 1, 2: 1, 3: 3}


def test_no_match_rule_requires_both_birthdate_and_country():
    assert not any(
        {"birthdate", "country"} <= set(fields) for _, fields in golden.match_rules()
    )
