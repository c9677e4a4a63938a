import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from firmlake.queries.models import partner_identity_resolution
from firmlake.queries.shared_sql import CLEAN_PARTNERS_SQL
from firmlake.queries.streams import STREAM_GOLD_UPKEEP_SQL
from tests.support.tables import assert_matches_sql, write_tables

LOAD_METADATA = datetime(2025, 6, 1, tzinfo=UTC), "2025-06"

# Synthetic ground truth. Each list holds the (cnpj, name, document) mentions of a single partner.
PARTNERS = {
    "JOÃO MÁRIO CONCEIÇÃO": [
        *[("1", "JOÃO MÁRIO CONCEIÇÃO", "***123456**")] * 3,
        ("2", "JOAO MARIO CONCEICAO", "00012345699"),
        ("3", "JOÃO M. CONCEIÇÃO", "***123456**"),
        ("4", "JO�O M�RIO CONCEI��O", "123456"),
        ("5", "JOÃO\xa0MÁIRO CONCEIÇÃO", "***123456**"),
        ("1", "JOÃO MÁRIO CONCEIÇÃ", ""),
        ("3", None, "***123456**"),
        ("6", "JOAO MARIO CONCEICAO", None),
    ],
    "BEATRIZ LIMA": [("1", "BEATRIZ LIMA", "***123456**")],
    "ACME LTDA": [
        *[("1", "ACME LTDA", "11222333000181")] * 2,
        ("2", "ACME COMÉRCIO E SERVIÇOS", "11222333000262"),
    ],
    "HANS PETER MEIER": [
        ("7", "HANS PETER MEIER", "9" * 14),
        ("8", "HANS PETER MEIER", "9" * 14),
    ],
    "YUKI TANAKA": [
        ("7", "YUKI TANAKA", "9" * 14),
        ("00.000.007", "YUKI TANAKA", None),
    ],
}

# Synthetic mentions that look similar but must each resolve to a different partner.
SAME_NAME_PARTNERS = [
    ("10", "ANA PAULA SOUZA", "11165432111"),
    ("10", "ANA PAULA SOUZA", "22265432122"),
    ("11", "ANA PAULA SOUZA", "***654321**"),
    ("10", "ANA PAULA SOUZA", None),
    ("12", "ANA PAULA SOUZA", None),
    ("13", "JOSÉ DA SILVA", ""),
    ("14", "JOSÉ DA SILVA", ""),
    ("15", "LI WU", "***777777**"),
    ("16", "LU XU", "***777777**"),
    ("17", None, None),
    ("18", None, None),
]


def test_links_matching_mentions_without_merging_same_name_partners(spark, tmp_path):
    expected_clusters = [
        *PARTNERS.values(),
        *([mention] for mention in SAME_NAME_PARTNERS),
    ]
    rows = [
        (cnpj, 2, *fields, "49", *LOAD_METADATA)
        for mentions in expected_clusters
        for cnpj, *fields in mentions
    ]
    resolved_df = partner_identity_resolution(
        spark, write_tables(tmp_path, {"silver_socios": rows})
    )

    clusters, canonical_names = defaultdict(set), {}
    for row in resolved_df.collect():
        mention = row.cnpj, row.nome_socio, row.documento_socio
        clusters[row.partner_id].add(mention)
        canonical_names[mention] = row.partner_name
    assert set(map(frozenset, clusters.values())) == set(
        map(frozenset, expected_clusters)
    )
    assert all(
        canonical_names[mentions[-1]] == name for name, mentions in PARTNERS.items()
    )


def test_every_mention_gets_exactly_one_identity(spark, data_dir):
    resolved_df = partner_identity_resolution(spark, data_dir)
    sql = f"""
        SELECT cnpj, tipo_socio, nome_socio, documento_socio,
               min(ano_mes) AS first_ano_mes, max(ano_mes) AS last_ano_mes, count(*) AS n_rows
        FROM (FROM silver_socios UNION ALL BY NAME {CLEAN_PARTNERS_SQL}) GROUP BY ALL
    """
    assert_matches_sql(
        resolved_df.drop("partner_id", "partner_name", "evidence"), sql, data_dir
    )
    assert resolved_df.filter("partner_id IS NULL OR evidence IS NULL").isEmpty()


def generate_mentions(n_people):
    """Map synthetic mentions to true person IDs. Names and masked documents often collide."""
    rng, ground_truth = random.Random(1), {}
    syllables = "MA RI JO SÉ AN TÔ LU CA SIL VA PE DRO".split()
    words = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(40)]
    for person_id in range(n_people):
        name = " ".join(rng.choices(words, k=rng.choice([2, 3, 3, 4])))
        cpf = "{:03d}{:06d}{:02d}".format(*map(rng.randrange, [1000, n_people, 100]))
        for company_id in rng.sample(range(n_people // 2), rng.randint(1, 4)):
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(name))
                typos = [
                    name[:pos] + name[pos + 1 :],
                    name.replace("É", "E"),
                    f" {name}",
                ]
                documents = [f"***{cpf[3:9]}**"] * 7 + [cpf, cpf, None]
                spelling = rng.choice([name] * 9 + typos)
                ground_truth[str(company_id), spelling, rng.choice(documents)] = (
                    person_id
                )
    return ground_truth


def test_pairwise_precision_and_recall_meet_thresholds(spark, tmp_path):
    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    ground_truth = generate_mentions(1500)
    rows = [(cnpj, 2, *fields, "49", *LOAD_METADATA) for cnpj, *fields in ground_truth]
    resolved_df = partner_identity_resolution(
        spark, write_tables(tmp_path, {"silver_socios": rows})
    )
    labels = [
        (row.partner_id, ground_truth[row.cnpj, row.nome_socio, row.documento_socio])
        for row in resolved_df.collect()
    ]
    predicted_ids, true_ids = zip(*labels)
    assert count_pairs(labels) / count_pairs(predicted_ids) >= 0.99
    assert count_pairs(labels) / count_pairs(true_ids) >= 0.95
