"""Language identification that combines text, declared language and host using Bayes' rule.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

Only the first factor needs labels. The others are estimated from the corpus itself: each text in a
known language contributes its posterior as a soft vote, and votes are summed per declared language
and per host. Host priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import total
from panelcast.functions.sql import column, to_column_map
from panelcast.llm.addresses import extract_domain, extract_host, extract_tld
from panelcast.llm.frames import batched_udf, unpack_row, utf8
from panelcast.llm.html.content import main_text
from panelcast.llm.html.dom import parse
from panelcast.llm.language.text_model import TEXT_SCORES_SCHEMA, TextModel
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import materialize

# Country-code TLDs, keyed by the ISO 639-1 code of their dominant language.
_COUNTRY_TLDS = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}
_COUNTRY_SHARE = 0.7
_DECLARATION_ACCURACY = 0.8
_LANG_ATTRIBUTE = r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]+)"""
_LANGUAGE_HEADER = (
    r"""(?i)<meta\s[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)


@dataclass(frozen=True)
class FusionSettings:
    smoothing: float = 20.0
    """Prior pseudo-count, in votes, for smoothing a TLD, domain, host or declared language."""
    min_familiarity: float = 0.3
    """Texts below this threshold match no known language: they are rejected and cast no vote."""
    min_confidence: float = 0.65


def identify_pages(
    pages: DataFrame,
    model: TextModel,
    keep: Sequence[str] = ("page_id",),
    *,
    url_column: str = "url",
    html_column: str = "html",
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Identify the language of each page from its main text, HTML markup and URL.

    Returns one row per page with the ``keep`` columns, ``language``, its posterior ``confidence``,
    and ``accepted``, which is true if both the familiarity and confidence thresholds are met. These
    three overwrite ``keep`` columns of the same name. Ties are broken by ascending language code.

    A page that is null or has no letters is assigned a language from the remaining evidence but is
    not accepted. Missing or unknown declared languages are ignored, and pages without a host form
    one group. Duplicate rows are all counted. If the model has no languages, ``language`` is null
    and nothing is accepted. Empty input returns no rows.

    Texts are scored once, without truncation, and are never shuffled. Votes are partially
    aggregated before the shuffle.
    """
    score_text = model.reader(pages.sparkSession)

    def score_html(html: bytes) -> tuple:
        return score_text(main_text(parse(html)).encode())

    markup = column(html_column).cast("string")
    declarations = (
        F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
        for pattern in (_LANG_ATTRIBUTE, _LANGUAGE_HEADER)
    )
    evidence = pages.select(
        F.struct(*map(column, keep)).alias("row"),
        batched_udf(score_html, f"struct<{TEXT_SCORES_SCHEMA}>")(
            utf8(html_column)
        ).alias("reading"),
        F.lower(F.coalesce(*declarations)).alias("declared"),
        extract_host(column(url_column)).alias("host"),
    )
    return _fuse_evidence(evidence, model.languages, settings)


def identify_documents(
    docs: DataFrame,
    model: TextModel,
    keep: Sequence[str] = ("doc_id",),
    *,
    text_column: str = "text",
    host_column: str = "source",
    declared_column: str | None = None,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Like :func:`identify_pages`, but for plain text. Any source name can serve as the host."""
    score_udf = batched_udf(
        model.reader(docs.sparkSession), f"struct<{TEXT_SCORES_SCHEMA}>"
    )
    declared = column(declared_column) if declared_column else F.lit(None)
    evidence = docs.select(
        F.struct(*map(column, keep)).alias("row"),
        score_udf(utf8(text_column)).alias("reading"),
        declared.cast("string").alias("declared"),
        column(host_column).cast("string").alias("host"),
    )
    return _fuse_evidence(evidence, model.languages, settings)


def _fuse_evidence(
    evidence: DataFrame, languages: Sequence[str], settings: FusionSettings
) -> DataFrame:
    language_codes = F.lit(list(languages)).cast("array<string>")
    scored = materialize(
        evidence.select(
            "row",
            F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce(
                F.array_position(language_codes, F.col("declared")), F.lit(0)
            ).alias("declared"),
            F.col("reading.log_likelihoods").alias("likelihood"),
            (F.col("reading.familiarity") >= settings.min_familiarity).alias(
                "familiar"
            ),
        )
        .withColumn(
            "likelihood", F.expr("transform(likelihood, x -> if(familiar, exp(x), 1D))")
        )
        .withColumn("sum", F.expr(total("likelihood")))
        .withColumn(
            "vote", F.expr("transform(likelihood, x -> if(familiar, x / sum, 0D))")
        )
    )
    n_languages = len(languages)
    smoothing = settings.smoothing
    votes_by_declared = {0: np.zeros(n_languages)}
    votes_by_declared.update(
        scored.groupBy("declared").agg(_elementwise_sum("vote", n_languages)).collect()
    )
    declared_ids = sorted(votes_by_declared)
    votes = np.array([votes_by_declared[declared_id] for declared_id in declared_ids])
    host_priors = _compute_host_priors(scored, languages, votes.sum(axis=0), smoothing)

    declared_likelihoods = _array_literal(
        _declaration_likelihoods(declared_ids[1:], votes[1:], smoothing)
    )
    declared_position = F.array_position(
        F.lit(declared_ids).cast("array<bigint>"), F.col("declared")
    )
    fused = (
        join_group_facts(scored, host_priors, ["host"], "n_rows")
        .withColumn(
            "declaration", declared_likelihoods[declared_position.cast("int") - 1]
        )
        .transform(_update_prior, "host_votes", "vote", smoothing)
        .withColumn(
            "joint", F.expr(_product("likelihood", _product("declaration", "prior")))
        )
        .withColumns(to_column_map(best="array_max(joint)", sum=total("joint")))
        .withColumn(
            "language",
            F.get(language_codes, F.expr("int(array_position(joint, best)) - 1")),
        )
        .withColumn("confidence", F.expr("coalesce(try_divide(best, sum), 0D)"))
        .withColumn(
            "accepted", F.expr(f"familiar AND confidence >= {settings.min_confidence}D")
        )
    )
    return unpack_row(fused, "language", "confidence", "accepted")


def _compute_host_priors(
    scored: DataFrame,
    languages: Sequence[str],
    corpus_votes: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each host's vote totals and the ``prior`` derived from its domain, TLD and the corpus.

    Each level excludes the votes of the child group, so no vote is counted twice.
    """
    n_languages = len(languages)
    hosts = materialize(
        scored.groupBy("host")
        .agg(
            _elementwise_sum("vote", n_languages).alias("host_votes"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("domain", extract_domain(F.col("host")))
        .withColumn("suffix", F.coalesce(extract_tld(F.col("host")), F.lit("")))
    )
    hierarchy = hosts
    for level in ("domain", "suffix"):
        level_votes = hosts.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes"),
            F.count("*").alias("n_hosts"),
        )
        hierarchy = join_group_facts(hierarchy, level_votes, [level], "n_hosts").drop(
            "n_hosts"
        )

    tld_language = F.when(F.lit(False), 0)
    for index, language in enumerate(languages):
        tld_language = tld_language.when(
            F.col("suffix").isin(_COUNTRY_TLDS.get(language, "").split()), index
        )
    tld_boost = (
        f"(p, at) -> {1 - _COUNTRY_SHARE}D * p + if(at = usual, {_COUNTRY_SHARE}D, 0D)"
    )
    uniform_prior = np.full(n_languages, 1 / max(n_languages, 1))
    return (
        hierarchy.withColumns(
            {
                "all_votes": _array_literal(corpus_votes),
                "prior": _array_literal(uniform_prior),
            }
        )
        .transform(_update_prior, "all_votes", "suffix_votes", smoothing)
        .withColumn("usual", tld_language)
        .withColumn(
            "prior", F.expr(f"if(usual IS NULL, prior, transform(prior, {tld_boost}))")
        )
        .transform(_update_prior, "suffix_votes", "domain_votes", smoothing)
        .transform(_update_prior, "domain_votes", "host_votes", smoothing)
        .select("host", "host_votes", "prior", "n_rows")
    )


def _update_prior(
    frame: DataFrame, votes_column: str, excluded_column: str, smoothing: float
) -> DataFrame:
    """Update ``prior``, a Dirichlet mean, with one level's votes minus the excluded votes."""
    remaining_votes = f"zip_with({votes_column}, {excluded_column}, (every, own) -> greatest(every - own, 0D))"
    smoothed_counts = (
        f"zip_with({remaining_votes}, prior, (n, p) -> n + {smoothing}D * p)"
    )
    return (
        frame.withColumn("mass", F.expr(smoothed_counts))
        .withColumn("sum", F.expr(total("mass")))
        .withColumn("prior", F.expr("transform(mass, x -> x / sum)"))
    )


def _declaration_likelihoods(
    declared_ids: list[int], votes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return P(declared | language): a row for no declaration, then one per declared language."""
    n_languages = votes.shape[1]
    is_correct = np.array(declared_ids)[:, None] == np.arange(1, n_languages + 1)
    prior = _DECLARATION_ACCURACY * is_correct + (1 - _DECLARATION_ACCURACY) / max(
        n_languages, 1
    )
    likelihoods = (votes + smoothing * prior) / (votes.sum(axis=0) + smoothing)
    return np.vstack([np.ones(n_languages), likelihoods])


def _array_literal(values: np.ndarray) -> Column:
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(str(values.tolist())), schema)


def _elementwise_sum(array_column: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(array_column)[i]) for i in range(size))).cast(
        "array<double>"
    )


def _product(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a * b)"
