"""Map reported country names to codes using a lookup table of `country_name` (unique) and `country_code`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.functions.text import normalise_text, sort_words
from millrace.operators.similarity_join import find_similar_pairs
from millrace.session import create_report_df
from millrace.settings import Settings
from millrace.storage.scratch import materialize

# Names in common use that differ from the Java runtime's English ones, with their ISO 3166-1 alpha-3 codes.
COMMON_NAMES = {
    "Cote d'Ivoire": "CIV",
    "Czech Republic": "CZE",
    "Democratic Republic of the Congo": "COD",
    "Kosovo": "XKX",
    "Republic of the Congo": "COG",
    "Saint Vincent and the Grenadines": "VCT",
    "Turkey": "TUR",
    "UK": "GBR",
    "US": "USA",
}


def iso_country_codes(spark: SparkSession) -> DataFrame:
    """Build the default lookup table from the English name of every ISO 3166 country, plus `COMMON_NAMES`."""
    locale = getattr(spark._jvm, "java.util.Locale")
    codes = {}
    for region in locale.getISOCountries():
        country = locale.forLanguageTag(f"und-{region}")
        name, code = country.getDisplayCountry(locale.ENGLISH), country.getISO3Country()
        codes |= {
            name: code,
            name.replace(" & ", " and ").replace("St. ", "Saint "): code,
        }
    rows = [
        {"country_name": name, "country_code": code}
        for name, code in (codes | COMMON_NAMES).items()
    ]
    return create_report_df(spark, rows, "country_name string, country_code string")


def map_country_code(
    df: DataFrame, codes: DataFrame | None = None, override: bool = False
) -> DataFrame:
    """Add `country_code` by exact match on `country_name`.

    An existing `country_code` column is left unchanged unless `override` is set, in which case matched codes replace it.
    """
    has_codes = "country_code" in df.columns
    if "country_name" not in df.columns or (has_codes and not override):
        return df
    codes = iso_country_codes(df.sparkSession) if codes is None else codes
    mapped = df.join(
        codes.selectExpr("country_name", "country_code AS _mapped"),
        "country_name",
        "left",
    )
    code = F.coalesce("_mapped", "country_code") if has_codes else named("_mapped")
    return mapped.withColumn("country_code", code).drop("_mapped")


def find_unmapped_names(
    reports: Sequence[DataFrame],
    codes: DataFrame,
    threshold: float = Settings.match_threshold,
) -> DataFrame:
    """Return each reported `country` missing from the lookup table, with its row count and best fuzzy match, if any."""
    names = reduce(
        DataFrame.union, [report.select("country") for report in reports]
    ).filter("country IS NOT NULL")
    name_counts = names.groupBy("country").agg(F.count("*").alias("source_rows"))
    unmapped = materialize(
        name_counts.join(
            codes.selectExpr("country_name AS country"), "country", "left_anti"
        ),
        "names",
    )
    pairs = find_similar_pairs(
        unmapped.select(
            "country", sort_words(normalise_text(named("country"))).alias("text")
        ),
        codes.select(
            "country_name",
            "country_code",
            sort_words(normalise_text(named("country_name"))).alias("text"),
        ),
        threshold,
    )
    best_matches = pairs.groupBy("left.country").agg(
        F.expr(
            "min(struct(-score AS shortfall, `right`.country_name, `right`.country_code)) AS best"
        )
    )
    return unmapped.join(best_matches, "country", "left").selectExpr(
        "country",
        "source_rows",
        "best.country_name AS suggested_name",
        "best.country_code AS suggested_code",
        "-best.shortfall AS score",
    )
