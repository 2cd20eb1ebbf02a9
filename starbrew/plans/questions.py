"""Analytic questions over the wide view of the star schema.

Each question is one lazy plan: the filters on country and category reach the scan of the
stored rows, counting is partial before the shuffle, and the ordering and any top-k cut run
on the already aggregated groups. The questions also take the wide view of a published model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbrew.functions.text import classify_phone_prefix, extract_prefix, highlight_label
from starbrew.operators.aggregates import count_by, largest_first, position_by, top_k, top_k_per_group
from starbrew.plans.layout import PLACE_COLUMNS, WIDE_COLUMNS, read_table
from starbrew.plans.staging import stage_records
from starbrew.plans.star import current_rows, star_ctes, star_from_dir

# Parameters of the four questions asked of the directory.
US = "United States"
KOREA = "South Korea"
MICRO = "micro"
BREWPUB = "brewpub"
INCHEON = "Incheon"


def _matching(wide: DataFrame, **equals: str) -> DataFrame:
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return wide.where(cond)


def top_regions(
    wide: DataFrame, country: str = US, category: str = MICRO, k: int = 5, count_col: str = "microbrewery_count"
) -> DataFrame:
    """The ``k`` states of ``country`` with the most rows of ``category``, largest first."""
    rows = _matching(wide, country=country, type=category)
    counts = count_by(rows, ["state_province"], count_col)
    return top_k(counts, count_col, ["state_province"], k)


def segment_count(
    wide: DataFrame, country: str = KOREA, state: str = INCHEON, category: str = BREWPUB, count_col: str = "brewpub_count"
) -> DataFrame:
    """One row: the number of rows matching all three parameters exactly (0 if none)."""
    rows = _matching(wide, country=country, state_province=state, type=category)
    return rows.agg(F.count(F.lit(1)).alias(count_col))


def region_distribution(
    wide: DataFrame, country: str = KOREA, category: str = BREWPUB, count_col: str = "brewpub_count"
) -> DataFrame:
    """Rows of ``category`` per state of ``country``, largest first, none cut."""
    rows = _matching(wide, country=country, type=category)
    counts = count_by(rows, ["state_province"], count_col)
    return counts.orderBy(*largest_first(count_col, ["state_province"]))


def phones_of(wide: DataFrame, country: str = KOREA) -> DataFrame:
    """Rows of ``country`` with a phone, with ``area_code``: the text before the first dash."""
    rows = _matching(wide, country=country).where(F.col("phone").isNotNull())
    return rows.withColumn("area_code", extract_prefix("phone"))


def prefix_by(wide: DataFrame, group_col: str, country: str = KOREA) -> DataFrame:
    """Phone prefixes counted per ``group_col``, ordered by prefix then group."""
    counts = count_by(phones_of(wide, country), [group_col, "area_code"], "count")
    return counts.orderBy(F.col("area_code").asc(), F.col(group_col).asc())


def ranked_chart_data(top: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Bars of a horizontal chart: position 1 is the smallest value, ties by label."""
    bars = top.select(F.col(label_col).alias("label"), F.col(value_col).alias("value"))
    return position_by(bars, [F.col("value").asc(), F.col("label").asc()])


def highlight_chart_data(
    dist: DataFrame, label_col: str, value_col: str, highlight: str = INCHEON,
    on: str = "orange", off: str = "lightgray",
) -> DataFrame:
    """Bars of a vertical chart in descending value order, one label highlighted."""
    bars = dist.select(F.col(label_col).alias("label"), F.col(value_col).alias("value"))
    ranked = position_by(bars, [F.col("value").desc(), F.col("label").asc()])
    return ranked.select(
        "label", "value", "position",
        highlight_label("label", highlight, on, off).alias("colour"),
        F.col("value").cast("string").alias("text"),
    )


def classify_prefix(wide: DataFrame, country: str = KOREA) -> DataFrame:
    """Per phone prefix: its class, its rows and the number of distinct provinces."""
    phones = phones_of(wide, country)
    return phones.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_province").alias("provinces"),
    ).select("area_code", classify_phone_prefix("area_code").alias("class"), "rows", "provinces")


def counts_largest_first(wide: DataFrame, key: str, count_col: str = "breweries") -> DataFrame:
    """Rows per non-NULL ``key``, largest first, ties by key."""
    return count_by(wide, [key], count_col).orderBy(*largest_first(count_col, [key]))


def country_type_matrix(wide: DataFrame) -> DataFrame:
    """Rows per observed (country, type) pair with both parts known."""
    return count_by(wide, ["country", "type"], "breweries")


def top_regions_per_country(wide: DataFrame, category: str = MICRO, k: int = 3) -> DataFrame:
    """Per country, its ``k`` states with the most rows of ``category``."""
    counts = count_by(_matching(wide, type=category), ["country", "state_province"], "breweries")
    ranked = top_k_per_group(counts, ["country"], "breweries", ["state_province"], k)
    return ranked.select("country", "state_province", "breweries", "position")


def preview_rows(wide: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest brewery_id: a stable preview."""
    return wide.orderBy(F.col("brewery_id").asc()).limit(n).select(*WIDE_COLUMNS)


def place_case_variants(current: DataFrame) -> DataFrame:
    """Exact places whose lower-cased form is shared with another exact place."""
    places = count_by(
        current.where(F.col("country").isNotNull()),
        ["country", "state_province", "city"], "breweries", keep_nulls=True,
    )
    folded = [F.lower(F.col(c)) for c in ("country", "state_province", "city")]
    # Partitions hold the exact spellings of one folded place: small by nature.
    variants = F.count(F.lit(1)).over(Window.partitionBy(*folded))
    return places.withColumn("variants", variants).where("variants > 1").drop("variants")


def city_namesakes(current: DataFrame) -> DataFrame:
    """(country, city) pairs found in two or more states, with their rows."""
    known = current.where(
        F.col("country").isNotNull() & F.col("state_province").isNotNull() & F.col("city").isNotNull()
    )
    return known.groupBy("country", "city").agg(
        F.count_distinct("state_province").alias("provinces"), F.count(F.lit(1)).alias("breweries")
    ).where("provinces >= 2")


def located_rows(current: DataFrame, null_safe: bool = False) -> DataFrame:
    """Current rows that have a place in the wide view, without building its dimensions.

    The place lookup succeeds exactly when all parts of the place are known (``null_safe``:
    when its country is). Every question about one country, or per country, asks only for
    such rows, so its filters reach the stored current rows and nothing is joined.
    """
    known = ["country"] if null_safe else PLACE_COLUMNS
    return current.dropna(subset=known).withColumnRenamed("brewery_type", "type")


def _located(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    staged = stage_records(read_table(spark, data_dir, "raw_breweries"))
    return located_rows(current_rows(staged).rows, null_safe)


def _wide(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    return star_from_dir(spark, data_dir, null_safe=null_safe).wide()


def run_top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions(_located(spark, data_dir), k=1)


def run_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions(_located(spark, data_dir), k=5)


def run_top_regions_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions(_located(spark, data_dir, null_safe=True), k=5)


def run_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_count(_located(spark, data_dir))


def run_region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_distribution(_located(spark, data_dir))


def run_prefix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_by(_located(spark, data_dir), "state_province")


def run_prefix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_by(_located(spark, data_dir), "city")


def run_ranked_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_chart_data(top_regions(_located(spark, data_dir), k=5), "state_province", "microbrewery_count")


def run_highlight_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return highlight_chart_data(region_distribution(_located(spark, data_dir)), "state_province", "brewpub_count")


def run_classify_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_prefix(_located(spark, data_dir))


def run_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_largest_first(_wide(spark, data_dir), "type")


def run_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_largest_first(_located(spark, data_dir), "country")


def run_country_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_type_matrix(_wide(spark, data_dir))


def run_top_regions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_regions_per_country(_located(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(_wide(spark, data_dir))


def run_place_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_case_variants(_located(spark, data_dir, null_safe=True))


def run_city_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_namesakes(_located(spark, data_dir))


# Reference SQL (DuckDB dialect) of each question over a view named raw_breweries.
_W = star_ctes()
_W_NULL_SAFE = star_ctes(null_safe=True)

TOP_REGION_SQL = f"""WITH {_W}
SELECT state_province, CAST(count(*) AS BIGINT) AS microbrewery_count FROM wide
WHERE country = 'United States' AND type = 'micro' AND state_province IS NOT NULL
GROUP BY state_province ORDER BY microbrewery_count DESC, state_province LIMIT 1"""

TOP_REGIONS_SQL = TOP_REGION_SQL.replace("LIMIT 1", "LIMIT 5")
TOP_REGIONS_NULL_SAFE_SQL = TOP_REGIONS_SQL.replace(_W, _W_NULL_SAFE)

SEGMENT_COUNT_SQL = f"""WITH {_W}
SELECT CAST(count(*) AS BIGINT) AS brewpub_count FROM wide
WHERE country = 'South Korea' AND state_province = 'Incheon' AND type = 'brewpub'"""

REGION_DISTRIBUTION_SQL = f"""WITH {_W}
SELECT state_province, CAST(count(*) AS BIGINT) AS brewpub_count FROM wide
WHERE country = 'South Korea' AND type = 'brewpub' AND state_province IS NOT NULL
GROUP BY state_province ORDER BY brewpub_count DESC, state_province"""

PREFIX_BY_REGION_SQL = f"""WITH {_W}
SELECT state_province, split_part(phone, '-', 1) AS area_code, CAST(count(*) AS BIGINT) AS count FROM wide
WHERE country = 'South Korea' AND phone IS NOT NULL AND state_province IS NOT NULL
GROUP BY ALL ORDER BY area_code, state_province"""

PREFIX_BY_CITY_SQL = f"""WITH {_W}
SELECT city, split_part(phone, '-', 1) AS area_code, CAST(count(*) AS BIGINT) AS count FROM wide
WHERE country = 'South Korea' AND phone IS NOT NULL AND city IS NOT NULL
GROUP BY ALL ORDER BY area_code, city"""

RANKED_CHART_DATA_SQL = f"""WITH top AS ({TOP_REGIONS_SQL})
SELECT state_province AS label, microbrewery_count AS value,
       CAST(row_number() OVER (ORDER BY microbrewery_count, state_province) AS INTEGER) AS position
FROM top"""

HIGHLIGHT_CHART_DATA_SQL = f"""WITH dist AS ({REGION_DISTRIBUTION_SQL})
SELECT state_province AS label, brewpub_count AS value,
       CAST(row_number() OVER (ORDER BY brewpub_count DESC, state_province) AS INTEGER) AS position,
       CASE WHEN state_province = 'Incheon' THEN 'orange' ELSE 'lightgray' END AS colour,
       CAST(brewpub_count AS VARCHAR) AS text
FROM dist"""

CLASSIFY_PREFIX_SQL = f"""WITH {_W},
phones AS (SELECT *, split_part(phone, '-', 1) AS area_code FROM wide WHERE country = 'South Korea' AND phone IS NOT NULL)
SELECT area_code,
       CASE WHEN area_code = '010' THEN 'mobile' WHEN area_code = '070' THEN 'voip'
            WHEN regexp_matches(area_code, '^0[0-9]{{1,3}}$') THEN 'geographic' ELSE 'unknown' END AS class,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT state_province) AS BIGINT) AS provinces
FROM phones GROUP BY area_code"""

TYPE_COUNTS_SQL = f"""WITH {_W}
SELECT type, CAST(count(*) AS BIGINT) AS breweries FROM wide WHERE type IS NOT NULL
GROUP BY type ORDER BY breweries DESC, type"""

COUNTRY_COUNTS_SQL = f"""WITH {_W}
SELECT country, CAST(count(*) AS BIGINT) AS breweries FROM wide WHERE country IS NOT NULL
GROUP BY country ORDER BY breweries DESC, country"""

COUNTRY_TYPE_MATRIX_SQL = f"""WITH {_W}
SELECT country, type, CAST(count(*) AS BIGINT) AS breweries FROM wide
WHERE country IS NOT NULL AND type IS NOT NULL GROUP BY country, type"""

TOP_REGIONS_PER_COUNTRY_SQL = f"""WITH {_W},
counts AS (
  SELECT country, state_province, CAST(count(*) AS BIGINT) AS breweries FROM wide
  WHERE type = 'micro' AND country IS NOT NULL AND state_province IS NOT NULL
  GROUP BY country, state_province
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY breweries DESC, state_province) AS INTEGER) AS position
  FROM counts
)
SELECT country, state_province, breweries, position FROM ranked WHERE position <= 3"""

PREVIEW_ROWS_SQL = f"""WITH {_W}
SELECT * FROM wide ORDER BY brewery_id LIMIT 5"""

PLACE_CASE_VARIANTS_SQL = f"""WITH {_W},
places AS (
  SELECT country, state_province, city, CAST(count(*) AS BIGINT) AS breweries
  FROM current_rows WHERE country IS NOT NULL GROUP BY ALL
)
SELECT country, state_province, city, breweries FROM places
QUALIFY count(*) OVER (PARTITION BY lower(country), lower(state_province), lower(city)) > 1"""

CITY_NAMESAKES_SQL = f"""WITH {_W}
SELECT country, city, CAST(count(DISTINCT state_province) AS BIGINT) AS provinces, CAST(count(*) AS BIGINT) AS breweries
FROM current_rows WHERE country IS NOT NULL AND state_province IS NOT NULL AND city IS NOT NULL
GROUP BY country, city HAVING count(DISTINCT state_province) >= 2"""
