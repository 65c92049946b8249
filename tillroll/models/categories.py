"""Infer product categories from free-text descriptions, without a predefined taxonomy.

The first clause of an English product label ends with its head noun, as in
"RED SPOTTY TEA TOWEL, BOXED". Colours and range names precede it, and a few qualifiers follow it.
Each word's role is inferred from its usage across the whole catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.products import most_common_descriptions
from tillroll.functions import measures
from tillroll.functions.money import pence_to_pounds
from tillroll.functions.text import title_case, words
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize

UNCATEGORISED = "Other"

# Punctuation and prepositions that begin a new clause of a label.
_CLAUSE_DELIMITER_PATTERN = r"(?U)[,;(]|\s(?:-|IN|WITH|FOR)\s"
_MAX_NAME_WORDS = 4
# Thresholds for using a phrase as a category name: the share of the category's products that use it
# (coverage), and the share of its first word's occurrences that fall within it (specificity).
_NAME_COVERAGE = 0.8
_NAME_SPECIFICITY = 0.4


def product_categories(sales: DataFrame, min_products: int = 3) -> DataFrame:
    """Return each stock code's description, ``category`` and revenue, plus the category's size and revenue.

    A head noun needs ``min_products`` stock codes to form a category. Codes without one are 'Other'.
    """
    product_totals = materialize(_categorised_totals(sales, [], min_products))
    category_totals = product_totals.groupBy("category").agg(
        F.count("*").alias("category_products"), measures.revenue("category_revenue")
    )
    return lookup_join(product_totals, category_totals, "category").select(
        "stock_code",
        "description",
        "category",
        pence_to_pounds(F.col("pence")).alias("revenue"),
        "category_products",
        "category_revenue",
    )


def category_revenue(sales: DataFrame, min_products: int = 3) -> DataFrame:
    """Aggregate revenue, units and the number of stock codes sold by month and category."""
    return (
        _categorised_totals(sales, ["year_month"], min_products)
        .groupBy("year_month", "category")
        .agg(measures.revenue(), measures.units(), F.count("*").alias("products"))
    )


def categorise(labels: DataFrame, min_products: int) -> DataFrame:
    """Return (stock_code, category) for codes whose single ``description`` contains a known head noun."""
    tokens = materialize(_tokenize_labels(labels))
    word_stats = materialize(
        tokens.filter(F.col("clause") == 0)
        .groupBy("word")
        .agg(F.count("*").alias("uses"), F.count_if("is_last").alias("endings"))
    )
    # Prefer the earliest clause, then the last noun within it: a CAKE TIN LID is a lid.
    best_match = F.min(F.struct("clause", -F.col("index"), "word", "phrase"))
    product_nouns = materialize(
        lookup_join(
            tokens, _find_head_nouns(tokens, word_stats, min_products), "word", "semi"
        )
        .groupBy("stock_code")
        .agg(best_match["word"].alias("noun"), best_match["phrase"].alias("phrase"))
    )
    return lookup_join(
        product_nouns, _derive_category_names(product_nouns, word_stats), "noun"
    ).select("stock_code", "category")


def _categorised_totals(
    sales: DataFrame, group_cols: list[str], min_products: int
) -> DataFrame:
    """Sum pence and units by stock code and ``group_cols``, adding the most common description and the category."""
    aggregates = measures.pence(), measures.units()
    variants = sales.groupBy("stock_code", "description", *group_cols).agg(
        measures.line_count(), *aggregates
    )
    variants = materialize(variants)
    labels = materialize(most_common_descriptions(variants))
    return (
        variants.groupBy("stock_code", *group_cols)
        .agg(*aggregates)
        .join(labels, "stock_code", "left")
        .join(categorise(labels, min_products), "stock_code", "left")
        .fillna({"category": UNCATEGORISED})
    )


def _tokenize_labels(labels: DataFrame) -> DataFrame:
    """Explode labels into one row per word, dropping words with digits (sizes and counts).

    ``phrase`` holds the word and the words preceding it, in reverse order.
    """
    clauses = F.posexplode(
        F.split(F.upper("description"), _CLAUSE_DELIMITER_PATTERN)
    ).alias("clause", "text")
    index = F.col("index")
    phrase = F.array(
        *(F.get("words", index - offset) for offset in range(_MAX_NAME_WORDS))
    )
    return (
        labels.select("stock_code", clauses)
        .withColumn(
            "words", F.filter(words(F.col("text")), lambda word: ~word.rlike(r"\d"))
        )
        .select("*", F.posexplode("words").alias("index", "word"))
        .withColumns(
            {"is_last": index + 1 == F.size("words"), "phrase": F.array_compact(phrase)}
        )
        .drop("text", "words")
    )


def _find_head_nouns(
    tokens: DataFrame, word_stats: DataFrame, min_products: int
) -> DataFrame:
    """Find words that end the first clause of at least ``min_products`` labels.

    Trailing qualifiers, which mostly follow a word that could itself end the clause, are excluded.
    """
    ending_rates = word_stats.select(
        F.col("word").alias("previous"),
        (F.col("endings") / F.col("uses")).alias("could_end"),
    )
    last_words = tokens.filter((F.col("clause") == 0) & F.col("is_last"))
    return (
        lookup_join(
            last_words.withColumn("previous", F.get("phrase", 1)),
            ending_rates,
            "previous",
            "left",
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("endings"),
            measures.total("could_end").alias("afterthoughts"),
        )
        .filter(
            (F.col("endings") >= min_products)
            & (F.col("afterthoughts") * 2 < F.col("endings"))
        )
    )


def _derive_category_names(
    product_nouns: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Name each noun's category after its longest representative phrase, e.g. 'Tea Towel' over 'Towel'."""
    lengths = F.explode(F.sequence(F.lit(1), F.size("phrase")))
    phrases = (
        product_nouns.withColumn("length", lengths)
        .groupBy(
            "noun",
            "length",
            F.reverse(F.slice("phrase", 1, F.col("length"))).alias("phrase"),
        )
        .agg(F.count("*").alias("holders"))
    )
    product_counts = product_nouns.groupBy("noun").agg(F.count("*").alias("products"))
    is_representative = (F.col("holders") >= F.col("products") * _NAME_COVERAGE) & (
        F.col("holders") >= F.col("uses") * _NAME_SPECIFICITY
    )
    longest_phrase = F.max(F.struct("length", "phrase"))["phrase"]
    candidates = lookup_join(phrases, product_counts, "noun").withColumn(
        "word", F.get("phrase", 0)
    )
    return (
        lookup_join(candidates, word_stats, "word")
        .filter((F.col("length") == 1) | is_representative)
        .groupBy("noun")
        .agg(title_case(F.array_join(longest_phrase, " ")).alias("category"))
    )
