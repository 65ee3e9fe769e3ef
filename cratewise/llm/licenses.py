"""Detect licence notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on a paragraph's unigrams and bigrams. The `unknown` class
covers paragraphs with no licence or an unlisted one. Its bias and a temperature are calibrated on held-out examples.
Inference joins each paragraph's n-grams with the weights and uses only built-in Spark functions.
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cratewise.llm.corpus import select_document_texts
from cratewise.llm.expressions import let, extract_terms, expand_struct
from cratewise.llm.license_texts import (
    LICENSE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
)
from cratewise.sources.scratch import materialize

UNKNOWN = "unknown"

# Match a blank line or a line break after the end of a sentence, so that wrapped lines stay together.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?:[ \t\r]*+\n)++|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# N-grams made up entirely of these English stop words are excluded from the features.
_STOP_WORDS = "a an and are as at be by for from if in is it of on or that the this to was with".split()

_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
_UNKNOWN_BIASES = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by n-gram, with one value per class; `UNKNOWN` is the first class."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))


def _extract_ngrams(paragraph: Column | str) -> Column:
    return let(
        extract_terms(paragraph), lambda words: array_union(words, _bigrams(words))
    )


def _is_informative(ngram: Column) -> Column:
    return exists(split(ngram, " "), lambda word: ~word.isin(_STOP_WORDS))


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    return let(
        let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        ),
        normalize,
    )


def generate_training_examples(
    spark: SparkSession, examples_per_class: int = 300
) -> DataFrame:
    """Generate labelled paragraphs (`paragraph`, `family`) from the standard licence names and notices.

    Each text is augmented into many variants by dropping a few words and appending noise words from other texts.
    The unknown class consists of other licences, hard negatives and single words, since one word is never a notice.
    """

    def format_grants(names: Iterable[str]) -> list[str]:
        return [template.format(name) for name in names for template in GRANT_TEMPLATES]

    def hash_mod(salt: Column, modulus: Column | int) -> Column:
        return pmod(xxhash64("wording", "variant", salt), modulus).cast("int")

    def apply_word_dropout(words: Column) -> Column:
        return F.filter(words, lambda _, i: (hash_mod(i, 25) > 0) | (size(words) < 5))

    texts_by_family = {
        name: [*format_grants(family.names), *family.notices * len(GRANT_TEMPLATES)]
        for name, family in LICENSE_FAMILIES.items()
    }
    single_words = sorted(
        {
            word
            for texts in texts_by_family.values()
            for text in texts
            for word in re.findall(r"\w+", text)
        }
    )
    texts_by_family[UNKNOWN] = [
        *format_grants(OTHER_LICENSES) * 2,
        *HARD_NEGATIVES * 4,
        *single_words,
    ]
    rows = [
        (family, texts[variant % len(texts)], variant)
        for family, texts in texts_by_family.items()
        for variant in range(examples_per_class * (10 if family == UNKNOWN else 1))
    ]
    notices = [text for family in LICENSE_FAMILIES.values() for text in family.notices]
    noise_vocab = split(
        lit(" ".join(sorted(set(" ".join([*HARD_NEGATIVES, *notices]).split())))), " "
    )
    noise_count = greatest(hash_mod(lit(-1), 30) - 15, lit(0))
    noise_words = transform(
        array_repeat(lit(0), noise_count),
        lambda _, i: noise_vocab[hash_mod(-2 - i, size(noise_vocab))],
    )
    paragraph = concat_ws(
        " ", let(extract_terms("wording"), apply_word_dropout), noise_words
    )
    variants = _create_literal_df(
        spark, rows, family="string", wording="string", variant="int"
    )
    return variants.select(paragraph.alias("paragraph"), "family", "variant")


def _fit_calibration(holdout: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class bias that minimise log loss on rows of `logits` and `label`."""
    calibrated_logits = transform(
        "logits",
        lambda logit, i: logit / col("temperature")
        + when(i == 0, col("bias")).otherwise(0.0),
    )
    losses = (
        holdout.withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("bias", explode(lit(_UNKNOWN_BIASES)))
        .groupBy("temperature", "bias")
        .agg(
            avg(-log(let(calibrated_logits, _softmax)[col("label")] + 1e-12)).alias(
                "loss"
            )
        )
    )
    best = losses.orderBy("loss", "temperature", "bias").first()
    return (best["temperature"], best["bias"]) if best else (1.0, 0.0)


def fit_license_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    max_ngrams: int = 20_000,
    reg_param: float = 1e-3,
) -> LicenseModel:
    """Train the classifier on rows of `paragraph` and `family`, holding out a quarter for calibration.

    At most `max_examples` rows are used, sampled by a hash of the whole row. The features are the `max_ngrams`
    most frequent n-grams among those seen at least five times, which bounds the size of the model.
    """
    labelled = examples.dropna(subset=["paragraph", "family"]).withColumn(
        "draw", xxhash64("*")
    )
    sample = (
        labelled.orderBy("draw")
        .limit(max_examples)
        .select("family", "draw", _extract_ngrams("paragraph").alias("grams"))
    )
    sample = materialize(sample, "license-examples")
    classes = [
        UNKNOWN,
        *sorted(set(sample.agg(collect_set("family")).first()[0]) - {UNKNOWN}),
    ]
    ngram_counts = sample.select(explode("grams").alias("gram")).groupBy("gram").count()
    frequent_ngrams = ngram_counts.filter(
        _is_informative(col("gram")) & (col("count") >= 5)
    ).orderBy(desc("count"), "gram")
    vocabulary = [row["gram"] for row in frequent_ngrams.take(max_ngrams)]
    if len(classes) < 2 or not vocabulary:
        raise ValueError("there are too few examples of licences to learn from")

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    label = array_position(lit(classes), col("family")).cast("int") - 1
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    features = vectorizer.transform(sample).select(
        "features", "draw", label.alias("label", metadata=label_metadata)
    )
    is_holdout = pmod("draw", 4) == 0
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=30
    )
    lr_model = estimator.fit(features.filter(~is_holdout))
    holdout_logits = lr_model.transform(features.filter(is_holdout)).select(
        "label", vector_to_array("rawPrediction").alias("logits")
    )
    temperature, bias = _fit_calibration(holdout_logits)
    unknown_intercept, *family_intercepts = (
        value / temperature for value in lr_model.interceptVector.toArray().tolist()
    )
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).tolist()
    return LicenseModel(
        classes,
        [unknown_intercept + bias, *family_intercepts],
        dict(zip(vocabulary, weights)),
    )


def _build_templates(
    spark: SparkSession, families: Mapping[str, LicenseFamily], vocabulary: DataFrame
) -> DataFrame:
    """Return each family's names and notices as templates, with their bigrams that are in the model's vocabulary."""
    rows = [
        (name, text)
        for name, family in families.items()
        for text in (*family.names, *family.notices)
    ]
    templates = _create_literal_df(spark, rows, family="string", template="string")
    bigrams = templates.withColumn(
        "gram", explode(let(extract_terms("template"), _bigrams))
    )
    return (
        bigrams.join(broadcast(vocabulary), "gram", "left_semi")
        .groupBy("family", "template")
        .agg(collect_set("gram").alias("pairs"))
        .groupBy("family")
        .agg(collect_list(struct("template", "pairs")).alias("templates"))
    )


def find_notices(
    documents: DataFrame,
    model: LicenseModel,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return the paragraphs whose predicted class is a licence family.

    The columns are `doc_id`, `paragraph` (zero-based index), `family`, `probability`, the family's closest `template`,
    `coverage` (the fraction of that template's bigrams found in the paragraph) and `confirmed`. Ties go to the
    first class. Null and empty texts have no notices; input rows are read with `select_document_texts`.
    """
    spark = documents.sparkSession
    weights = _create_literal_df(
        spark, model.weights.items(), gram="string", weights="array<double>"
    )
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "wording"
    )
    ngrams = (
        select_document_texts(documents)
        .select("doc_id", paragraphs)
        .withColumn("gram", explode(_extract_ngrams("wording")))
    )
    logits = array(
        *(
            F.sum(col("weights")[k]) + intercept
            for k, intercept in enumerate(model.intercepts)
        )
    )
    scored = (
        ngrams.join(broadcast(weights), "gram")
        .groupBy("doc_id", "paragraph")
        .agg(logits.alias("logits"), collect_list("gram").alias("grams"))
    )
    argmax_position = array_position("logits", array_max("logits")).cast("int")
    predictions = scored.filter(argmax_position > 1).withColumns(
        {
            "family": element_at(lit(model.classes), argmax_position),
            "probability": F.round(array_max(_softmax(col("logits"))), 6),
        }
    )

    def score_template(template: Column) -> Column:
        n_matches = size(array_intersect(template["pairs"], col("grams")))
        coverage = n_matches / size(template["pairs"])
        return struct(
            coverage.alias("coverage"),
            n_matches.alias("found"),
            template["template"].alias("template"),
        )

    return (
        predictions.join(
            broadcast(_build_templates(spark, families, weights)), "family", "left"
        )
        .select("*", expand_struct(array_max(transform("templates", score_template))))
        .withColumn("confirmed", coalesce(col("coverage") >= min_coverage, lit(False)))
        .select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            "template",
            "coverage",
            "confirmed",
        )
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
) -> DataFrame:
    """Aggregate the results of `find_notices` into one row per document.

    `license` and `probability` come from the most probable confirmed notice, or are `UNKNOWN` and null if there is
    none. `licenses` lists all confirmed families, comma-separated. `n_confirmed` and `n_unconfirmed` count notices.
    """
    is_confirmed = col("confirmed")
    notice_summary = (
        find_notices(documents, model, families)
        .groupBy("doc_id")
        .agg(
            F.max(when(is_confirmed, struct("probability", "family"))).alias("best"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(is_confirmed).alias("n_confirmed"),
            count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    doc_ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(notice_summary, "doc_id", "left").select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        concat_ws(",", "families").alias("licenses"),
        zeroifnull("n_confirmed").alias("n_confirmed"),
        zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )
