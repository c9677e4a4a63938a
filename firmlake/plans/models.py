"""Spark MLlib models for imputing missing registry values and segmenting companies."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.cleaning import is_finite
from firmlake.functions.documents import CORPORATE_PARTNER, PERSON_PARTNER
from firmlake.plans import gold
from firmlake.storage.scratch import Snapshot, materialize

log = logging.getLogger(__name__)

SIZE_CLASSES = ("01", "03", "05")
N_SEGMENTS = 8
SEED = 7

_CAPITAL_BINS_PER_LOG_UNIT = 2
_PARTNER_COUNT_CAP = 4
_SMOOTHING = 0.05


def impute_size_classes(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Predict a size class for every company, returning (cnpj, label, split, predicted).

    Naive Bayes is trained on binned capital and on legal form crossed with partner count, since the
    legal form largely determines that count. Companies whose CNPJ ends in 0 or 1 are held out.
    """
    label = F.when(F.col("cod_porte").isin(*SIZE_CLASSES), F.col("cod_porte"))
    capital = F.col("capital_social")
    capital_bin = F.when(
        is_finite(capital), F.floor(F.log1p(capital) * _CAPITAL_BINS_PER_LOG_UNIT)
    )
    n_partners = F.least("qtde_socios", F.lit(_PARTNER_COUNT_CAP))
    tokens = F.array(
        F.format_string("capital %s", capital_bin),
        F.format_string("form %s with %s", "natureza_juridica", n_partners),
    )
    examples = gold.add_gold_measures(
        companies.filter("cnpj IS NOT NULL"), partners
    ).select(
        "cnpj",
        label.alias("label"),
        _assign_split(label, held_out=F.col("cnpj").rlike(r"[01]\z")),
        tokens.alias("tokens"),
    )
    return _fit_predict(examples, n_features=1 << 12, fallback=SIZE_CLASSES[0])


def impute_partner_types(partners: DataFrame) -> DataFrame:
    """Classify each distinct partner name as 'company' or 'person'.

    Returns (nome_socio, label, split, predicted). Naive Bayes is trained on the words in each name
    and their suffixes. Names whose length is a multiple of five are held out.
    """
    name = F.col("nome_socio")
    partner_type = F.col("tipo_socio")
    seen_as_company = F.bool_or(partner_type.eqNullSafe(CORPORATE_PARTNER))
    seen_as_person = F.bool_or(partner_type.eqNullSafe(PERSON_PARTNER))
    label = F.when(seen_as_company & ~seen_as_person, "company").when(
        seen_as_person & ~seen_as_company, "person"
    )
    examples = (
        partners.filter(name.isNotNull())
        .groupBy(name)
        .agg(label.alias("label"))
        .select("*", _assign_split(F.col("label"), held_out=F.length(name) % 5 == 0))
        .withColumn("tokens", _tokenize_name(name))
    )
    return _fit_predict(examples, n_features=1 << 16, fallback="person")


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return (label, n_rows, accuracy) per test split label; the null label is the overall result."""
    accuracy = F.avg((F.col("predicted") == F.col("truth")).cast("double"))
    return (
        predictions.filter("split = 'test'")
        .withColumn("truth", F.col("label"))
        .rollup("label")
        .agg(F.count("*").alias("n_rows"), accuracy.alias("accuracy"))
    )


def segment_companies(
    companies: DataFrame, partners: DataFrame, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Cluster companies with k-means on log-scaled capital and partner count."""
    capital = F.col("capital_social")
    valid_companies = companies.filter(
        F.col("cnpj").isNotNull() & is_finite(capital) & (capital >= 0)
    )
    points = materialize(
        gold.add_gold_measures(valid_companies, partners).select(
            "cnpj",
            F.log10(1 + capital).alias("log_capital"),
            F.log2(1 + F.col("qtde_socios")).alias("log_partners"),
        )
    )
    feature_cols = ["log_capital", "log_partners"]
    features = array_to_vector(F.array(*feature_cols))
    kmeans = KMeans(
        k=n_segments, weightCol="count", predictionCol="segment", tol=0.01, seed=SEED
    )
    # Capital is mostly declared in round amounts, so distinct points are far fewer than companies.
    distinct_points = Snapshot.counted(points.groupBy(*feature_cols).count())
    with distinct_points as weighted_points:
        if not distinct_points.count:
            return points.withColumn("segment", F.lit(0))
        model = kmeans.fit(weighted_points.withColumn("features", features))
    return model.transform(points.withColumn("features", features)).drop("features")


def _assign_split(label: Column, held_out: Column) -> Column:
    split = (
        F.when(label.isNull(), "unlabelled").when(held_out, "test").otherwise("train")
    )
    return split.alias("split")


def _tokenize_name(name: Column) -> Column:
    """Return a name's words, their suffixes and an extra token for the first name's suffix."""
    words = F.regexp_extract_all(F.upper(name), F.lit(r"[^\s\p{Z}]+"), 0)
    suffixes = F.transform(
        words, lambda word: F.concat(F.lit("-"), F.right(word, F.lit(3)))
    )
    first_name_suffix = F.concat_ws(" ", F.lit("first"), F.get(suffixes, 0))
    return F.concat(words, suffixes, F.array(first_name_suffix))


def _fit_predict(examples: DataFrame, n_features: int, fallback: str) -> DataFrame:
    """Fit on the 'train' split, replace ``tokens`` with ``predicted``, and log holdout accuracy.

    Naive Bayes is count-based, so training takes one pass and is independent of row order.
    If there is no training data, ``fallback`` is predicted for every row.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features
    )
    df = hashing_tf.transform(materialize(examples))
    train_df = df.filter("split = 'train'")
    predicted = F.lit(fallback)
    if labels := sorted(
        row.label for row in train_df.select("label").distinct().collect()
    ):
        label_index = F.array_position(F.lit(labels), F.col("label")) - 1
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            train_df.withColumn("label", label_index)
        )
        df = model.transform(df)
        predicted = F.lit(labels)[F.col("prediction").cast("int")]
    predictions = df.select(
        *examples.drop("tokens").columns, predicted.alias("predicted")
    )
    for label, n_rows, accuracy in compute_holdout_accuracy(predictions).collect():
        scope = label or "all labels"
        log.info("Held-out accuracy for %s: %.3f of %d rows", scope, accuracy, n_rows)
    return predictions
