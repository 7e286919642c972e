"""Tests for customer identity resolution. All contact details are synthetic."""

from random import Random

from tests import brute_force
from tests.compare import Database, assert_rows_equal
from tillwise.jobs.reports import customer_identity_groups

LINKS_SQL = """
WITH contacts AS (
    SELECT customer_id,
           nullif(translate(trim(customer_primary_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email,
           nullif(nullif(trim(customer_primary_phone, ' '), ''), '+70000000000') AS phone
    FROM personal_data
)
SELECT one.customer_id, other.customer_id
FROM contacts AS one JOIN contacts AS other ON one.email = other.email OR one.phone = other.phone
"""


def test_identity_groups_match_connected_components(spark, data_dir):
    database = Database(data_dir)
    customer_ids = [
        customer_id
        for (customer_id,) in database.query("SELECT customer_id FROM personal_data")
    ]
    components = brute_force.connected_components(
        customer_ids, database.query(LINKS_SQL)
    )
    expected = [
        (customer_id, min(members), len(members))
        for customer_id, members in components.items()
    ]
    assert_rows_equal(customer_identity_groups(spark, data_dir), expected)


def test_transitive_chain_and_shared_email_each_resolve_to_one_identity(spark, chain):
    indexed_ids = enumerate(Random(4).sample(range(600), 600))
    chained_rows = [
        (customer_id, None, None, f"{i // 2}@shop.test", f"+7{(i + 1) // 2 + 1:010d}")
        for i, customer_id in indexed_ids
    ]
    shared_email_rows = [
        (customer_id, None, None, "desk@shop.test", None)
        for customer_id in range(1_000, 6_000)
    ]
    identities_df = customer_identity_groups(
        spark, chain(personal_data=chained_rows + shared_email_rows)
    )
    assert_rows_equal(
        identities_df.groupBy("identity_id", "identity_size").count(),
        [(0, 600, 600), (1_000, 5_000, 5_000)],
    )
