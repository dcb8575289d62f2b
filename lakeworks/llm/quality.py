"""Score document quality with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A host's rate of good documents has a beta prior centered on the corpus rate, and a path's rate has one centered on
its host's. Both prior strengths are estimated from the variance between sites, so sites with few documents shrink
toward their parent rate while large sites are dominated by their own data.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.quality_model import QualityModel
from lakeworks.llm.relations import pack_columns, unpack_columns
from lakeworks.llm.words import NON_SPACE
from lakeworks.operators.joins import lookup_join
from lakeworks.sources.workspace import materialize

# Bounds on prior strength, as a pseudo-count of documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1e6


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_prior_strength(sites: DataFrame, parent_rate: Column) -> float:
    """Estimate beta-binomial prior strength from the overdispersion of the ``good`` counts (method of moments)."""
    size = F.col("size")
    variance = parent_rate * (1 - parent_rate)
    excess_variance = F.sum(
        F.pow(F.col("good") - size * parent_rate, 2) / size - variance
    )
    correlation = (
        sites.agg(F.try_divide(excess_variance, F.sum((size - 1) * variance))).first()[
            0
        ]
        or 0.0
    )
    return max(MIN_PRIOR_STRENGTH, 1 / max(correlation, 1 / MAX_PRIOR_STRENGTH) - 1)


def _smoothed_rate(
    good_count: Column, total_count: Column, parent_rate: Column, strength: float
) -> Column:
    return (good_count + strength * parent_rate) / (total_count + strength)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add ``text_quality``, ``host_prior``, ``path_prior``, the posterior ``quality``, and a ``keep`` flag.

    ``path`` should identify a section of the host, such as a URL's first path segment. Priors are leave-one-out:
    they aggregate the model's probabilities for all other documents on the site.

    Null or blank text has quality 0 and is excluded from site statistics. Texts are not truncated, and rows are not
    deduplicated by id. A null host or path is treated as a separate site. ``min_quality`` is inclusive.
    """
    # Wrap the host and path in structs to get null-safe join keys.
    scored = pack_columns(
        docs,
        site=F.struct(F.struct(host.alias("name")).alias("host"), path.alias("path")),
        log_odds=F.when(F.col("text").rlike(NON_SPACE), model.log_odds("text")),
        doc_id=F.col("doc_id"),
    )
    probability = _sigmoid(F.col("log_odds"))
    site_totals = scored.groupBy("site").agg(
        F.sum(probability).alias("good"), F.count("log_odds").alias("size")
    )
    path_stats = materialize(
        site_totals.filter("size > 0").withColumn("host", F.col("site.host"))
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("good").alias("good"), F.sum("size").alias("size")
        )
    )

    overall_rate = host_stats.agg(
        _smoothed_rate(
            F.sum("good"), F.sum("size"), F.lit(model.base_rate), MIN_PRIOR_STRENGTH
        )
    ).first()[0]
    corpus_rate = F.lit(overall_rate or model.base_rate)
    host_strength = _estimate_prior_strength(host_stats, corpus_rate)
    sites = lookup_join(
        path_stats, host_stats.toDF("host", "host_good", "host_size"), ["host"]
    )
    path_strength = _estimate_prior_strength(
        sites,
        _smoothed_rate(
            F.col("host_good"), F.col("host_size"), corpus_rate, host_strength
        ),
    )

    def leave_one_out(total_col: str, contribution: Column) -> Column:
        return F.greatest(F.col(total_col) - contribution, F.lit(0.0))

    doc_probability = F.coalesce(probability, F.lit(0.0))
    doc_count = F.isnotnull("log_odds").cast("int")
    host_prior = _smoothed_rate(
        leave_one_out("host_good", doc_probability),
        leave_one_out("host_size", doc_count),
        corpus_rate,
        host_strength,
    )
    path_prior = _smoothed_rate(
        leave_one_out("good", doc_probability),
        leave_one_out("size", doc_count),
        host_prior,
        path_strength,
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        model.base_rate / (1 - model.base_rate)
    )
    quality = F.coalesce(
        _sigmoid(log_likelihood_ratio + 2 * F.atanh(2 * path_prior - 1)), F.lit(0.0)
    )
    new_columns = {
        "text_quality": doc_probability,
        "host_prior": host_prior,
        "path_prior": path_prior,
        "quality": quality,
        "keep": quality >= min_quality,
    }
    return unpack_columns(
        lookup_join(scored, sites.drop("host"), ["site"], "left", identity=["doc_id"]),
        new_columns,
    )
