"""Reports that bring different namings of one product or country together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import line_revenue
from tillroll.functions.money import round_money
from tillroll.operators.components import linked_groups
from tillroll.plans.reports import valid_sales
from tillroll.storage import stored


def product_groups(lines: DataFrame) -> DataFrame:
    """Stock codes that name the same article, with the group's number of codes and units sold.

    Codes belong together when sale lines give them the same description (ignoring case and
    surrounding spaces), directly or through other codes.  A group is named by its smallest code.
    """
    sales = valid_sales(lines).filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    article = F.lower(F.trim("description")).alias("article")
    units = sales.groupBy("stock_code", article).agg(F.sum("quantity").alias("units"))
    grouped = linked_groups(units, "stock_code", "article", "product_group")
    per_code = units.groupBy("stock_code").agg(F.sum("units").alias("units")).join(grouped, "stock_code")
    totals = per_code.groupBy("product_group").agg(F.count("*").alias("group_codes"), F.sum("units").alias("group_units"))
    return grouped.join(totals, "product_group").select("stock_code", "product_group", "group_codes", "group_units")


def most_frequent(rows: DataFrame, key: str, text: str, output: str, count: Column | None = None) -> DataFrame:
    """The ``text`` that most rows of each ``key`` have; of equally frequent ones the smallest.

    ``count`` is an aggregate that counts otherwise, for rows that stand for several.
    """
    counts = rows.groupBy(key, text).agg((F.count("*") if count is None else count).alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("n"), text))[text].alias(output))


def standardize_lines(lines: DataFrame) -> DataFrame:
    """All lines with one spelling for each country and one ``product_name`` for each stock code.

    Spellings differ in case or surrounding spaces; the most frequent one is kept, without the spaces.
    The product name is the most frequent description on the code's sale lines.  Standardized lines stay as they are
    when the job runs on them again.  Spellings and names are stored before the join: Spark then knows how small they are
    and need not move all lines of a country to one task.
    """
    keyed = lines.withColumns({"_country": F.lower(F.trim("country")), "_spelling": F.trim("country"), "_name": F.trim("description")})
    spellings = most_frequent(keyed.filter(F.col("_country").isNotNull()), "_country", "_spelling", "_standard")
    named = valid_sales(keyed).filter(F.col("stock_code").isNotNull() & F.col("_name").isNotNull())
    names = most_frequent(named, "stock_code", "_name", "product_name")
    joined = keyed.join(stored(spellings, "spellings"), "_country", "left").join(stored(names, "product-names"), "stock_code", "left")
    return joined.select(*(F.col("_standard").alias(c) if c == "country" else F.col(c) for c in lines.columns), "product_name")


def product_categories(lines: DataFrame, longest: int = 4, min_codes: int = 3) -> DataFrame:
    """Every sold stock code with its name, its category and its sales.

    An article is named by the end of its description ("VINTAGE IVORY STORAGE JAR" is a jar), so a category is an
    ending that at least ``min_codes`` codes share.  A further word belongs to it if at least half of the codes with
    that word before another one have it before this ending: "STORAGE" mostly stands before "JAR", while "IVORY"
    stands before anything.  What follows a comma or a dash is left out.  Codes without such an
    ending have the category ``OTHER``.
    """
    sales = valid_sales(lines).filter(F.col("stock_code").isNotNull())
    named = sales.withColumn("_name", F.trim("description")).filter(F.col("_name") != "")
    names = most_frequent(named, "stock_code", "_name", "product_name")
    head = F.regexp_extract(F.upper("product_name"), r"^(.*?)(,| - |\z)", 1)
    words = names.select("stock_code", F.regexp_extract_all(head, F.lit(r"(\p{L}+)"), 1).alias("words"))
    size = F.size("words")
    endings = (
        words.filter(size > 0)
        .select("stock_code", "words", F.explode(F.sequence(F.lit(1), F.least(size, F.lit(longest)))).alias("length"))
        .select("stock_code", "length", F.slice("words", size - F.col("length") + 1, F.col("length")).alias("ending"))
    )
    codes = endings.groupBy("ending", "length").agg(F.count("*").alias("codes")).withColumn("first", F.col("ending")[0])
    uses = codes.filter(F.col("length") > 1).groupBy("first").agg(F.sum("codes").alias("uses"))
    belongs = (F.col("length") == 1) | (2 * F.col("codes") >= F.col("uses"))
    shared = codes.filter(F.col("codes") >= min_codes).join(uses, "first", "left").filter(belongs).select("ending")
    # An ending counts only if all shorter ones do: as many were found as it has words.
    by_length = F.array_sort(F.collect_list(F.struct("length", "ending")))
    unbroken = F.filter(by_length, lambda found, i: found["length"] == i + 1)
    category = F.array_join(F.try_element_at(unbroken, F.lit(-1))["ending"], " ")
    found = endings.join(shared, "ending").groupBy("stock_code").agg(category.alias("category"))
    totals = sales.groupBy("stock_code").agg(F.count("*").alias("sale_lines"), round_money(F.sum(line_revenue())).alias("revenue"))
    return totals.join(names, "stock_code", "left").join(found, "stock_code", "left").select(
        "stock_code", "product_name", F.coalesce(F.nullif("category", F.lit("")), F.lit("OTHER")).alias("category"), "sale_lines", "revenue"
    )
