"""Client resolution and cash statements, against reference SQL and on payments made up for the tests."""

from __future__ import annotations

import pytest
from test_reference_sql import compare

from ledgerlens.operators.links import linked_groups
from ledgerlens.plans import accounts

JOBS = [
    (accounts.resolve_client_identities, accounts.RESOLVE_CLIENT_IDENTITIES_SQL),
    (accounts.monthly_cash_statement, accounts.MONTHLY_CASH_STATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_equals_reference_sql(spark, sf0001, odd, job, sql):
    compare(spark, sf0001, job, sql)
    compare(spark, odd, job, sql)


def test_long_chain_is_one_group(spark):
    pairs = spark.createDataFrame([(f"v{i:03}", f"v{i + 1:03}") for i in range(99)] + [("x", "y"), ("z", "z")], "a string, b string")
    found = {r.value: r.group for r in linked_groups(pairs).collect()}
    assert found == {f"v{i:03}": "v000" for i in range(100)} | {"x": "x", "y": "x"}
    assert linked_groups(pairs.limit(0)).count() == 0


def test_payments_share_a_client_by_email_or_customer_id(spark):
    rows = [
        ("p1", "Ann@x.org ", "cus_1", "Ann"), ("p2", None, "cus_1\t", "Ann"), ("p3", "ann@x.org", "cus_2", None), ("p3", "ann@x.org", "cus_2", None),
        ("p4", "NaN", "cus_2", "B"), ("p5", None, None, "Ann"), ("p6", "", "None", " Ann"), ("p7", None, None, None), ("p8", None, "nan", "none"), ("p9", "cus_1", None, None),
    ]
    payments = spark.createDataFrame(rows, "id string, customer_email string, customer_id string, customer_name string")
    found = {r.id: r.resolved_client for r in accounts.resolve_clients(payments).collect()}
    assert found == {"p1": "p1", "p2": "p1", "p3": "p1", "p4": "p1", "p5": "p5", "p6": "p5", "p7": "p7", "p8": "p8", "p9": "p9"}
