"""Data quality checks for input issues that would distort a forecast without failing a job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.codes import SALES, SEGMENT
from monthcast.functions.columns import evaluate_once
from monthcast.functions.dates import month_key, week_of_month, weekday_number
from monthcast.functions.measures import zero_if_null, ratio_unless_zero, sum_or_zero
from monthcast.functions.rules import all_not_null, has_indicator
from monthcast.functions.text import clean_category
from monthcast.operators.cleaning import clean_categories, with_sale_date
from monthcast.operators.joins import union_with_label
from monthcast.plans.sales import history_since
from monthcast.schemas import SALES_FACT

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Maximum size of the Bloom filter of duplicate hashes, in 64-bit words.
_FILTER_WORDS = 1 << 20
# This many hashes per word gives a false positive rate of about 1%.
_HASHES_PER_WORD = 4


def lookup_audit(
    facts: DataFrame, channel_map: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Classify each channel and territory lookup key as unmapped, repeated, unused or ok.

    ``excess_qty`` is the quantity that jobs overcount when a duplicate key fans out the join.
    """
    raw_totals = (
        facts.unpivot("qty", ["channel", "territory"], "lookup", "spelling")
        .groupBy("lookup", "spelling")
        .agg(F.count("*").alias("n_facts"), F.sum("qty").alias("qty"))
    )
    lookup_entries = union_with_label(
        "lookup",
        channel=channel_map.select(F.col("channel").alias("spelling")),
        territory=region_map.select(F.col("territory").alias("spelling")),
    ).withColumns({"n_facts": F.lit(0), "is_entry": F.lit(True)})
    n_map_rows = F.col("n_map_rows")
    verdict = (
        F.when(n_map_rows == 0, "unmapped")
        .when(n_map_rows > 1, "repeated")
        .when(F.col("n_facts") == 0, "unused")
        .otherwise("ok")
    )
    excess_qty = F.when(n_map_rows > 1, F.col("qty") * (n_map_rows - 1)).otherwise(0.0)
    return (
        raw_totals.unionByName(lookup_entries, allowMissingColumns=True)
        .filter(all_not_null("spelling"))
        .groupBy("lookup", clean_category("spelling").alias("lookup_key"))
        .agg(
            F.sum("n_facts").alias("n_facts"),
            sum_or_zero("qty").alias("qty"),
            F.count("is_entry").alias("n_map_rows"),
        )
        .withColumns({"verdict": verdict, "excess_qty": excess_qty})
    )


def date_text_audit(facts: DataFrame) -> DataFrame:
    """Parse each distinct date string and check it against the month keys it appears with."""
    date_counts = facts.groupBy("date_text", "year_month").agg(
        F.count("*").alias("n_rows")
    )
    return with_sale_date(date_counts).withColumns(
        {
            "week": week_of_month("sale_date"),
            "month_agrees": month_key("sale_date") == F.col("year_month"),
        }
    )


def proforma_gap(proforma: DataFrame, sales: DataFrame, start: date) -> DataFrame:
    """Compare the supplied pro forma history with ``segment_sales``, by day and segment."""
    columns = ["sale_date", "indicator", *SEGMENT, "qty"]
    combined = union_with_label(
        "side", proforma=proforma.select(*columns), facts=sales.select(*columns)
    )
    is_proforma = F.col("side") == "proforma"
    found_in = (
        F.when(F.bool_and(is_proforma), "proforma_only")
        .when(F.bool_or(is_proforma), "both")
        .otherwise("facts_only")
    )
    return (
        history_since(combined, start)
        .filter(has_indicator(SALES))
        .groupBy("sale_date", *SEGMENT)
        .agg(
            found_in.alias("found_in"),
            F.sum(F.when(is_proforma, F.col("qty"))).alias("proforma_qty"),
            F.sum(F.when(~is_proforma, F.col("qty"))).alias("fact_qty"),
        )
        .withColumn("gap", zero_if_null("proforma_qty") - zero_if_null("fact_qty"))
    )


def day_size_quantiles(
    series: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of daily quantity over long series, per product and weekday."""
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = F.percentile_approx("qty", probabilities, _QUANTILE_ACCURACY)
    return series.groupBy("product", weekday_number("sale_date").alias("weekday")).agg(
        F.count("*").alias("n_days"),
        F.max("qty").alias("max_qty"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ),
    )


def find_duplicate_hashes(facts: DataFrame) -> DataFrame:
    """Return each ``fact_hash`` that occurs more than once. Only hashes and counts are shuffled."""
    hash_counts = facts.groupBy(_fact_hash().alias("fact_hash")).count()
    return hash_counts.filter(F.col("count") > 1).select("fact_hash")


def find_duplicate_candidates(facts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Prefilter facts by the cached result of ``find_duplicate_hashes``, without shuffling them.

    The hashes are broadcast as a Bloom filter of bounded size. False positives increase as it
    saturates, but there are no false negatives, so ``repeated_facts`` still finds every duplicate.
    """
    n_words = min(_FILTER_WORDS, hashes.count() // _HASHES_PER_WORD + 1)
    word_index = F.pmod("fact_hash", F.lit(n_words))
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(fact_hash, {n}) & 63))")
        for n in (46, 52, 58)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = hashes.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    hashed = facts.select(*SALES_FACT.names).withColumn(
        "fact_hash", evaluate_once(_fact_hash())
    )
    return hashed.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "fact_hash"
    )


def _fact_hash() -> Column:
    return F.xxhash64(*SALES_FACT.names)


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Return facts that are exact duplicates on all raw columns, with their count as ``n_copies``."""
    fact_counts = facts.groupBy(*SALES_FACT.names).agg(F.count("*").alias("n_copies"))
    return fact_counts.filter(F.col("n_copies") > 1)


def duplicate_inflation(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Measure how much the duplicates from ``repeated_facts`` inflate each branch's monthly totals.

    ``inflation`` is the surplus quantity divided by the deduplicated quantity, or null if that is 0.
    """
    keys = ("year_month", "indicator", "product", "territory")
    n_surplus = F.col("n_copies") - 1
    raw_totals = facts.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("qty").alias("qty")
    )
    surplus = duplicates.select(
        *keys, "n_copies", (n_surplus * F.col("qty")).alias("surplus_qty")
    )
    deduplicated_qty = F.col("qty") - F.col("surplus_qty")
    return (
        clean_categories(raw_totals.unionByName(surplus, allowMissingColumns=True))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.zeroifnull(F.sum(n_surplus)).alias("n_surplus"),
            F.coalesce(F.max("n_copies"), F.lit(1)).alias("max_copies"),
            sum_or_zero("qty").alias("qty"),
            sum_or_zero("surplus_qty").alias("surplus_qty"),
        )
        .withColumn(
            "inflation", ratio_unless_zero(F.col("surplus_qty"), deduplicated_qty)
        )
    )
