"""Approximate statistics from mergeable sketches, and models that impute missing catalog values.

Each model is trained on rows before a cutoff date and evaluated on labelled rows from that date onward. The model is
saved with its output, and `keep_model` reuses it to score new rows without retraining.
"""

import uuid
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock import schemas
from partsdock.columns import (
    MONEY_TYPE,
    PLAIN_NUMBER_PATTERN,
    matches,
    trimmed,
    to_utc_ntz,
    utc_month,
)
from partsdock.jobs.price_review import with_amounts
from partsdock.jobs.products import owner_columns, parse_stored_section
from partsdock.model import ATTRIBUTES, PACKAGES
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)
from partsdock.sources.store import Store

# 2^14 retained hashes: exact up to that many products, with a standard error of 0.8% beyond.
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1_000

CENTIMETRES_PER_UNIT = {"IN": 2.54, "CM": 1.0, "MM": 0.1}
KILOGRAMS_PER_UNIT = {"KG": 1.0, "G": 0.001, "LB": 0.45359237, "OZ": 0.45359237 / 16}

# Minimum P(code | word) - P(code) for a word to vote for a code. This limits each word to at most 20 codes.
MIN_LIFT = 0.05
HAZARD_FEATURES = 2**16
SCORE_BINS = 10_000
# Minimum number of packages with a known weight for a class or package unit to get its own density.
MIN_WEIGHT_SAMPLES = 3


def build_product_sketches(forms: DataFrame) -> DataFrame:
    """Return the form count and a theta sketch of products for each vendor and month.

    A union of theta sketches depends only on the set of products, so duplicates and input order don't affect it.
    """
    product_key = F.concat(
        F.length("vendor").cast("string"), F.lit(":"), "vendor", "sku"
    )
    return (
        forms.select(*owner_columns(), utc_month("submitted_at").alias("intake_month"))
        .filter((F.col("vendor") != "") & (F.col("sku") != ""))
        .groupBy("vendor", "intake_month")
        .agg(
            F.count("*").alias("forms"),
            F.theta_sketch_agg(product_key, SKETCH_BITS).alias("products"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge `build_product_sketches` rows to estimate distinct products per vendor, per month and overall."""
    form_count = F.coalesce(F.sum("forms"), F.lit(0)).alias("forms")
    product_count = F.theta_sketch_estimate(
        F.theta_union_agg("products", SKETCH_BITS)
    ).alias("approx_products")
    grains = {"vendor": ["vendor"], "month": ["intake_month"], "all": []}
    aggregates = (
        sketches.groupBy(*keys).agg(
            F.lit(name).alias("grain"), form_count, product_count
        )
        for name, keys in grains.items()
    )
    totals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    )
    return totals.select("grain", "vendor", "intake_month", "forms", "approx_products")


def approx_distinct_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add new forms to the product `sketches` and estimate distinct products per vendor, per month and overall.

    Each run appends its own sketches, so late-arriving forms count toward their submission month. Input files are
    tracked in `loads` by row count and a hash of their ids, so a previously loaded file is skipped even if it moved.
    """
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    forms = forms.withColumn("file", F.col("_metadata.file_path"))
    store = Store(spark, output)
    loads = forms.groupBy("file").agg(
        F.count("*").alias("forms"), F.bit_xor(F.xxhash64("submission_id")).alias("ids")
    )
    with scratch_space(), store.commit() as commit:
        if "loads" in store:
            loads = prepare_for_content_join(
                loads.join(store["loads"], ["forms", "ids"], "left_anti")
            )
            forms = forms.join(loads, "file", "left_semi")
        commit.append("loads", loads)
        commit.append("sketches", build_product_sketches(forms))
    return estimate_distinct_products(store["sketches"])


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of numeric amounts per method, currency and pricing type. Each is an observed amount."""
    prices = with_amounts(
        spark.read.schema(schemas.STORED_PRICES).parquet(
            f"{source}/stored_prices.parquet"
        )
    )
    group_keys = ["pricing_method", "currency", "pricing_type"]
    # The quantile sketch stores doubles. Scale amounts to integers and centre the range on zero to keep them exact.
    offset = 5 * 10**15
    scaled_amount = (F.col("amount") * 10_000).cast("long") - offset
    quantile_amounts = (
        (F.col("estimates")[i] + offset) * Decimal("0.0001")
        for i in range(len(QUANTILES))
    )
    return (
        prices.select("submission_id", "pos", *group_keys, "amount")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("prices"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.percentile_approx(
                scaled_amount, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {
                name: amount.cast(MONEY_TYPE)
                for name, amount in zip(QUANTILES, quantile_amounts)
            }
        )
        .drop("estimates")
    )


def frequent_attribute_values(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Return values that make up at least `min_percent` of all attribute rows, as candidates for new code lists.

    Deduplication already requires a shuffle, so exact counts cost little more than a sketch.
    """
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    counts = (
        parse_stored_section(details, ATTRIBUTES)
        .filter((F.col("attribute_name") != "") & (F.col("attribute_value") != ""))
        .groupBy("attribute_name", "attribute_value")
        .agg(F.count_distinct("submission_id", "pos").alias("approx_rows"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent
    )


def _split(label_column: str, timestamp_column: str, cutoff: date) -> Column:
    is_before_cutoff = to_utc_ntz(timestamp_column).cast("date") < F.lit(
        cutoff.isoformat()
    ).cast("date")
    return (
        F.when(F.col(label_column).isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )


def _description_words() -> Column:
    text = F.lower(F.upper(F.concat_ws(" ", "desc_value")))
    return F.array_remove(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+")), "")


def _train_commodity_model(train: DataFrame) -> DataFrame:
    """Train the commodity model, a table that maps each word to weighted votes for commodity codes.

    The table is sparse and grows only with co-occurring words and codes; a dense word-by-code matrix would not fit
    on one machine. An empty token is added to every form and casts a minimal fallback vote for the most frequent code.
    """
    words = train.select(
        F.explode(F.array_append("words", "")).alias("word"),
        F.col("given_code").alias("code"),
    )
    pair_counts = materialize(words.groupBy("word", "code").count())
    # Add one to the denominator to down-weight rare words.
    word_counts = pair_counts.groupBy("word").agg((F.sum("count") + 1).alias("uses"))
    probabilities = pair_counts.join(word_counts.hint("rebalance"), "word").withColumn(
        "share", F.col("count") / F.col("uses")
    )
    priors = probabilities.filter(F.col("word") == "").select(
        "code", F.col("share").alias("usual_share")
    )

    # Integer weights make sums order-independent, so identical descriptions get identical suggestions.
    lift = F.col("share") - F.col("usual_share")
    predictive_pairs = probabilities.join(priors, "code").filter(lift >= MIN_LIFT)
    most_frequent_code = priors.orderBy(F.desc("usual_share"), "code").limit(1)
    return (
        predictive_pairs.select(
            "word", "code", (lift * 1e6).cast("long").alias("weight")
        )
        .unionByName(
            most_frequent_code.select(
                F.lit("").alias("word"), "code", F.lit(1).alias("weight")
            )
        )
        .groupBy("word")
        .agg(F.collect_list(F.struct("code", "weight")).alias("votes"))
    )


def suggest_unspsc(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2025, 7, 1),
    keep_model: bool = False,
) -> DataFrame:
    """Train a commodity code classifier on descriptions and write the `model`, `suggestions` and `quality` tables.

    Returns the top-voted code for each form. `confidence` is its vote share, discounted when the total weight is low.
    """
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    code = trimmed("unspsc_code")
    store = Store(spark, output)
    form_columns = ["submission_id", "split", "given_code", "described"]

    with scratch_space(), store.commit() as commit:
        examples = materialize(
            forms.withColumns(
                {
                    "given_code": F.when(matches(code, "[0-9]{8}"), code),
                    "words": _description_words(),
                }
            )
            .withColumns(
                {
                    "split": _split("given_code", "submitted_at", cutoff),
                    "described": F.size("words") > 0,
                }
            )
            .select(*form_columns, "words")
        )
        train = examples.filter(F.col("split") == "train")
        model = (
            store["model"]
            if keep_model
            else commit.replace("model", _train_commodity_model(train))
        )
        suggestions = commit.replace(
            "suggestions",
            examples.select(
                *form_columns, F.explode(F.array_append("words", "")).alias("word")
            )
            .join(model, "word", "left")
            .select(*form_columns, F.inline_outer("votes"))
            .groupBy(*form_columns, "code")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*form_columns)
            .agg(
                F.max(F.struct("weight", "code"))["code"].alias("suggested_code"),
                (F.max("weight") / (F.sum("weight") + 1e5)).alias("confidence"),
            ),
        )

        is_correct = F.col("suggested_code").eqNullSafe(F.col("given_code")).cast("int")
        metrics = suggestions.filter(F.col("split") == "test").agg(
            F.count("*").alias("test_forms"),
            F.avg(is_correct).alias("accuracy"),
            F.avg(F.when(F.col("described"), is_correct)).alias(
                "accuracy_if_described"
            ),
        )
        commit.replace("quality", metrics)
    return suggestions.drop("described")


def _area_under_roc(scores: DataFrame) -> DataFrame:
    """Approximate ROC AUC from a score histogram, so only the bins need sorting."""
    positives = F.col("hazardous")
    negatives = F.col("harmless")
    return (
        scores.groupBy(
            "split", (F.col("hazard_score") * SCORE_BINS).cast("int").alias("step")
        )
        .agg(
            F.count_if(F.col("given_flag") == "Y").alias("hazardous"),
            F.count_if(F.col("given_flag") == "N").alias("harmless"),
        )
        .withColumn(
            "outranked",
            F.sum(negatives).over(Window.partitionBy("split").orderBy("step"))
            - negatives / 2,
        )
        .agg(
            F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("test_forms"),
            F.sum(positives * F.col("outranked")).alias("right_pairs"),
            (F.sum(positives).cast("double") * F.sum(negatives)).alias("pairs"),
        )
        .select(
            "test_forms", F.try_divide("right_pairs", "pairs").alias("area_under_roc")
        )
    )


def suggest_hazmat_flag(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2025, 7, 1),
    keep_model: bool = False,
) -> DataFrame:
    """Train and save a hazmat classifier, and write the `scores` and `quality` tables.

    The model is a logistic regression on hashed tokens: the description words plus the commodity code. Returns each
    form's hazard probability, with `needs_review` set if the product is predicted hazardous but not flagged as such.
    """
    forms = spark.read.schema(schemas.PRODUCT_FORMS).parquet(
        f"{source}/product_forms.parquet"
    )
    flag = trimmed("hazmat_flag")
    is_flagged_hazardous = F.col("given_flag").eqNullSafe("Y")
    words = F.array_append(
        _description_words(), F.concat(F.lit("unspsc:"), trimmed("unspsc_code"))
    )
    store = Store(spark, output)
    model_path = store.notes["model"] if keep_model else f"model/{uuid.uuid4().hex}"

    with scratch_space(), store.commit(model=model_path) as commit:
        examples = materialize(
            forms.withColumn("given_flag", F.when(flag.isin("Y", "N"), flag))
            .withColumn("split", _split("given_flag", "submitted_at", cutoff))
            .select("submission_id", "split", "given_flag", words.alias("words"))
        )
        if not keep_model:
            train = examples.filter(F.col("split") == "train").withColumn(
                "label", is_flagged_hazardous.cast("long")
            )
            # Add one empty example per class so that fitting works even on empty or single-class data.
            dummy_examples = spark.range(2, numPartitions=1).select(
                F.array().alias("words"), F.col("id").alias("label")
            )
            hashing_tf = HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=HAZARD_FEATURES,
                binary=True,
            )
            pipeline = Pipeline(
                stages=[hashing_tf, LogisticRegression(maxIter=15, regParam=0.02)]
            )
            pipeline.fit(
                train.select("words", "label").unionByName(dummy_examples)
            ).save(f"{store.root}/{model_path}")

        # Always score with the saved model: a freshly fitted one would serialize its Spark session into tasks.
        scores = commit.replace(
            "scores",
            PipelineModel.load(f"{store.root}/{model_path}")
            .transform(examples)
            .select(
                "submission_id",
                "split",
                "given_flag",
                vector_to_array("probability")[1].alias("hazard_score"),
            )
            .withColumn(
                "needs_review", (F.col("hazard_score") >= 0.5) & ~is_flagged_hazardous
            ),
        )
        commit.replace(
            "quality", _area_under_roc(scores.filter(F.col("split") == "test"))
        )
    return scores


def estimate_package_weight(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2024, 9, 1),
    keep_model: bool = False,
) -> DataFrame:
    """Estimate weights of packages with known dimensions and write the `model`, `estimates` and `quality` tables.

    The model holds median densities per class and packaging, per class, and overall (null keys). Medians are robust to
    outliers from wrong units and misplaced decimal points, which would skew a least-squares fit. Returns each
    package's volume times the most specific density available, in kilograms.
    """
    items = spark.read.schema(schemas.STORED_ITEMS).parquet(
        f"{source}/stored_items.parquet"
    )
    details = spark.read.schema(schemas.STORED_DETAILS).parquet(
        f"{source}/stored_details.parquet"
    )
    packaging_keys = ["unspsc", "package_uom", "qty_each"]
    store = Store(spark, output)

    def convert_to_metric(
        value_column: str, unit_column: str, unit_factors: dict[str, float]
    ) -> Column:
        number = F.when(
            matches(value_column, PLAIN_NUMBER_PATTERN),
            F.col(value_column).try_cast("double"),
        )
        factor = F.coalesce(
            *(
                F.when(F.col(unit_column) == unit, factor)
                for unit, factor in unit_factors.items()
            )
        )
        return F.when(number > 0, number * factor)

    length, width, height = (
        convert_to_metric(f"merch_{dim}", "dimension_uom", CENTIMETRES_PER_UNIT)
        for dim in ("length", "width", "height")
    )
    measures = {
        "volume_cm3": length * width * height,
        "given_kg": convert_to_metric("weight", "weight_uom", KILOGRAMS_PER_UNIT),
    }

    with scratch_space(), store.commit() as commit:
        examples = materialize(
            parse_stored_section(details, PACKAGES)
            .withColumns(measures)
            .filter(F.col("volume_cm3").isNotNull())
            .withColumn("split", _split("given_kg", "stored_at", cutoff))
            .select(
                "submission_id", "pos", "split", "package_uom", "qty_each", *measures
            )
            .distinct()
            .join(items.select("submission_id", "unspsc"), "submission_id", "left")
            .fillna({"unspsc": ""})
        )
        median_density = F.percentile_approx(
            F.col("given_kg") / F.col("volume_cm3"), 0.5, QUANTILE_ACCURACY
        )
        densities = (
            examples.filter(F.col("split") == "train")
            .groupingSets([packaging_keys, packaging_keys[:1], []], *packaging_keys)
            .agg(median_density.alias("density"), F.count("*").alias("weighed"))
            .filter(F.col("unspsc").isNull() | (F.col("weighed") >= MIN_WEIGHT_SAMPLES))
        )
        model = store["model"] if keep_model else commit.replace("model", densities)

        density = F.col("density")
        has_class = F.col("unspsc").isNotNull()
        has_packaging = F.col("qty_each").isNotNull()
        estimates = commit.replace(
            "estimates",
            examples.join(
                model.filter(has_packaging).select(
                    *packaging_keys, density.alias("of_packing")
                ),
                packaging_keys,
                "left",
            )
            .join(
                model.filter(has_class & ~has_packaging).select(
                    "unspsc", density.alias("of_class")
                ),
                "unspsc",
                "left",
            )
            .withColumn("of_all", model.filter(~has_class).agg(F.max(density)).scalar())
            .withColumn(
                "estimated_kg",
                F.col("volume_cm3") * F.coalesce("of_packing", "of_class", "of_all"),
            )
            .select("submission_id", "pos", "split", *measures, "estimated_kg"),
        )

        relative_error = F.abs(F.col("estimated_kg") / F.col("given_kg") - 1)
        metrics = estimates.filter(F.col("split") == "test").agg(
            F.count("*").alias("test_rows"),
            F.percentile_approx(relative_error, 0.5).alias("median_error"),
            F.avg((relative_error <= 0.25).cast("int")).alias("share_within_quarter"),
        )
        commit.replace("quality", metrics)
    return estimates
