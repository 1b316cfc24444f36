"""Extract outcome themes from the free-text resolution descriptions of complaints."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from civicmill.functions.text import text_template, distinct_words
from civicmill.runtime.scratch import materialize

# Outcome categories used by city staff, each with a regex that identifies it. The first match wins.
OUTCOME_PATTERNS = {
    "duplicate": "duplicate|already (holds|has|been|reported)|earlier complaint",
    "no access": "(could not|unable to|not able to) (get in|gain|enter|reach)|no access",
    "too little information": "(too little|insufficient|not enough) (detail|information)",
    "passed on": "passed (along|on)|referred|forwarded|transferred|remit|jurisdiction",
    "nothing found": "nothing|no (evidence|violation|sign)|not (find|observe)",
    "ended by itself": "has ended|no longer|withdr[ae]w|were gone",
    "penalty": "penalty|summons|fined|violations? (was|were) issued",
    "warning": "warning|warned",
    "stopgap": "for now|temporar",
    "fixed": "put .* right|fixed|repaired|corrected|cleaned|removed|restored",
}

_THEME_LABEL_WORDS = 4


def _classify_outcome(text_col: str) -> Column:
    return coalesce(
        *(
            when(col(text_col).rlike(pattern), outcome)
            for outcome, pattern in OUTCOME_PATTERNS.items()
        )
    )


def _get_distinct_resolutions(enriched: DataFrame) -> DataFrame:
    """Aggregate by resolution text, masking numbers and the agency name so that themes don't cluster by agency."""
    normalized_text = text_template(
        "replace(resolution_description, coalesce(agency_name, ''), 'agency')"
    )
    resolutions_df = (
        enriched.filter("is_resolved AND resolution_description IS NOT NULL")
        .groupBy(expr(normalized_text).alias("text"))
        .agg(
            count("*").alias("complaints"),
            count("response_time_hours").alias("timed"),
            F.sum("response_time_hours").alias("hours"),
        )
        .withColumns(
            {
                "wordings": lit(1),
                "theme": _classify_outcome("text"),
                "all_words": expr(distinct_words("text")),
            }
        )
    )
    stop_words_remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", locale="en_US"
    )
    return stop_words_remover.transform(resolutions_df).drop("all_words")


def _cluster_resolutions(
    resolutions_df: DataFrame, clusters: int, seed: int
) -> DataFrame:
    if resolutions_df.isEmpty():
        return resolutions_df.withColumn("cluster", lit(0))
    hashed_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=2**14
    ).transform(resolutions_df)
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        hashed_df
    )
    kmeans = KMeans(
        k=clusters,
        weightCol="complaints",
        predictionCol="cluster",
        seed=seed,
        solver="row",
    )
    return kmeans.fit(features_df).transform(features_df)


def extract_resolution_themes(
    enriched: DataFrame, clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Summarize resolved complaints by theme: volume, mean response time, distinct text count and most common text.

    Any text matching one of the `OUTCOME_PATTERNS` is assigned that theme, regardless of frequency. The rest are
    clustered on bag-of-words features, and each cluster is labeled with the first words of its most common text.
    """
    resolutions_df = materialize(_get_distinct_resolutions(enriched)).withColumn(
        "typical", struct("complaints", "text", "words")
    )
    sum_exprs = [
        F.sum(column).alias(column)
        for column in ("complaints", "timed", "hours", "wordings")
    ]
    agg_exprs = [*sum_exprs, F.max("typical").alias("typical")]
    cluster_label = concat(
        lit("other: "), array_join(F.slice("typical.words", 1, _THEME_LABEL_WORDS), " ")
    )
    clusters_df = (
        _cluster_resolutions(resolutions_df.filter("theme IS NULL"), clusters, seed)
        .groupBy("cluster")
        .agg(*agg_exprs)
    )
    return (
        resolutions_df.filter("theme IS NOT NULL")
        .unionByName(
            clusters_df.withColumn("theme", cluster_label), allowMissingColumns=True
        )
        .groupBy("theme")
        .agg(*agg_exprs)
        .select(
            "theme",
            "complaints",
            (
                col("complaints") / resolutions_df.agg(F.sum("complaints")).scalar()
            ).alias("share"),
            try_divide("hours", "timed").alias("mean_hours"),
            "wordings",
            col("typical.text").alias("typical_text"),
        )
        .orderBy(desc("complaints"), "theme")
    )
