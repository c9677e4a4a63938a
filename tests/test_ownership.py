from collections import Counter, defaultdict

import pytest

from firmlake.queries import ownership
from firmlake.queries.shared_sql import CORPORATE_STAKES_SQL, STAKES_SQL
from tests.support import brute_force
from tests.support.tables import assert_same_rows, read_table, run_sql


def get_ownership_pairs(data_dir):
    return {
        (owner, owned) for owner, owned, _ in run_sql(CORPORATE_STAKES_SQL, data_dir)[1]
    }


def test_economic_groups(spark, data_dir):
    edges, holdings = list(get_ownership_pairs(data_dir)), defaultdict(list)
    for document, name, cnpj in run_sql(STAKES_SQL, data_dir)[1]:
        holdings[document, name].append(cnpj)
    edges += [
        (src, dst) for cnpjs in holdings.values() for src in cnpjs for dst in cnpjs
    ]
    companies = {row["cnpj"] for row in read_table(data_dir, "silver_socios")} - {None}
    expected = [
        (cnpj, min(group), len(group))
        for group in brute_force.find_connected_components(companies, edges)
        for cnpj in group
    ]
    assert_same_rows(ownership.economic_groups(spark, data_dir), expected)


def test_owner_influence_rank(spark, data_dir):
    edges = [
        (owner, owned)
        for owner, owned in get_ownership_pairs(data_dir)
        if owner != owned
    ]
    n_owned = Counter(owner for owner, _ in edges)
    n_owners = Counter(owned for _, owned in edges)
    scores = dict.fromkeys(n_owned | n_owners, 1.0)
    for _ in range(10):
        contributions = Counter()
        for owner, owned in edges:
            contributions[owner] += scores[owned] / n_owners[owned]
        scores = {cnpj: 0.15 + 0.85 * contributions[cnpj] for cnpj in scores}

    ranked = ownership.owner_influence_rank(spark, data_dir).collect()
    assert {row.cnpj: row.score for row in ranked} == pytest.approx(scores, rel=1e-12)
    assert_same_rows(
        [(row.cnpj, row.n_owned) for row in ranked], [(c, n_owned[c]) for c in scores]
    )
