"""The stock list: reading, typing, validating and choosing the basket.

The stock list arrives as the screener's CSV export, so every field is raw
text and a blank field is the empty string.  The ticker ``NA`` is a real
symbol and must stay a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import blank_to_null, cap_billions

SCREENER_COLUMNS = ("Symbol", "Name", "Last_Sale", "Net_Change", "Pct_Change", "Market_Cap",
                    "Country", "IPO_Year", "Volume", "Sector", "Industry")


def read_screener_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the screener CSV export as raw text fields.

    The header row names the columns.  Every field is read as a string (no
    inference, so ``NA`` and leading zeros survive), doubled quotes inside
    quoted fields are unescaped, and an empty field stays the empty string
    like the other raw fields, ready for :func:`parse_screener`.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("escape", '"').option("multiLine", "true")
           .csv(path))
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def _number(raw: Column, strip: str | None = None, kind: str = "double") -> Column:
    text = blank_to_null(raw)
    if strip:
        text = F.regexp_replace(text, strip, "")
    return text.try_cast(kind)


def parsed_fields(df: DataFrame) -> list[Column]:
    """Typed columns of a raw stock row; a field that does not parse is NULL."""
    return [
        blank_to_null(F.col("Symbol")).alias("Symbol"),
        blank_to_null(F.col("Name")).alias("Name"),
        _number(F.col("Last_Sale"), r"^\$").alias("Last_Sale"),
        _number(F.col("Net_Change")).alias("Net_Change"),
        _number(F.col("Pct_Change"), r"%$").alias("Pct_Change"),
        _number(F.col("Market_Cap")).alias("Market_Cap"),
        blank_to_null(F.col("Country")).alias("Country"),
        _number(F.col("IPO_Year"), kind="bigint").alias("IPO_Year"),
        _number(F.col("Volume"), kind="bigint").alias("Volume"),
        blank_to_null(F.col("Sector")).alias("Sector"),
        blank_to_null(F.col("Industry")).alias("Industry"),
    ]


def parse_screener(screener: DataFrame) -> DataFrame:
    """One typed row per raw row, with ``valid``.

    A row is invalid when its Symbol is blank or a non-blank numeric field
    does not parse.
    """
    typed = screener.select(*parsed_fields(screener),
                            *[F.col(c).alias(f"_raw_{c}") for c in
                              ("Last_Sale", "Net_Change", "Pct_Change", "Market_Cap", "IPO_Year", "Volume")])
    failed = [F.col(f"_raw_{c}").isNotNull() & (F.col(f"_raw_{c}") != "") & F.col(c).isNull()
              for c in ("Last_Sale", "Net_Change", "Pct_Change", "Market_Cap", "IPO_Year", "Volume")]
    bad = F.col("Symbol").isNull()
    for f in failed:
        bad = bad | f
    return typed.withColumn("valid", ~bad).select(*SCREENER_COLUMNS, "valid")


def quarantine_invalid(screener: DataFrame, parsed: DataFrame, path: str) -> None:
    """Append the raw form of every invalid row to the quarantine table at ``path``."""
    bad = parsed.where(~F.col("valid")).select("Symbol").withColumnRenamed("Symbol", "_s")
    raw = screener.join(bad, F.nullif(screener["Symbol"], F.lit("")).eqNullSafe(bad["_s"]), "left_semi")
    raw.write.mode("append").parquet(path)


def stock_message_fields(screener: DataFrame, *carried: str) -> DataFrame:
    """A stock-list row as its stock message carries it, with the ``carried`` columns as they are.

    Net_Change, Market_Cap and IPO_Year as doubles and Volume as bigint;
    Last_Sale and Pct_Change stay text; a blank field is NULL.
    """
    return screener.select(
        blank_to_null(F.col("Symbol")).alias("Symbol"),
        blank_to_null(F.col("Name")).alias("Name"),
        blank_to_null(F.col("Last_Sale")).alias("Last_Sale"),
        _number(F.col("Net_Change")).alias("Net_Change"),
        blank_to_null(F.col("Pct_Change")).alias("Pct_Change"),
        _number(F.col("Market_Cap")).alias("Market_Cap"),
        blank_to_null(F.col("Country")).alias("Country"),
        _number(F.col("IPO_Year")).alias("IPO_Year"),
        _number(F.col("Volume"), kind="bigint").alias("Volume"),
        blank_to_null(F.col("Sector")).alias("Sector"),
        blank_to_null(F.col("Industry")).alias("Industry"),
        *carried,
    )


def stock_descriptors(screener: DataFrame) -> DataFrame:
    """Symbol with the warehouse descriptors: Name, Market_Cap_B, Country, Sector, Indutry.

    ``Indutry`` is the warehouse's own spelling of the industry column.
    """
    return screener.select(
        "Symbol",
        blank_to_null(F.col("Name")).alias("Name"),
        cap_billions(_number(F.col("Market_Cap"))).alias("Market_Cap_B"),
        blank_to_null(F.col("Country")).alias("Country"),
        blank_to_null(F.col("Sector")).alias("Sector"),
        blank_to_null(F.col("Industry")).alias("Indutry"),
    )


def select_stock_basket(screener: DataFrame, n: int = 40, threshold: float = 50_000_000.0,
                        home_country: str = "United States") -> DataFrame:
    """The basket: foreign stocks above the cap threshold, topped up with home ones.

    Candidates have a known cap above ``threshold`` and a non-blank Country.
    Foreign candidates come first, then home-country ones, each by cap
    descending then Symbol; the first ``n`` form the basket, ``pick`` 1..n.
    The first ``n`` are taken as a top-k (each task keeps its own best ``n``),
    and only those ``n`` rows are numbered.
    """
    cap = _number(F.col("Market_Cap"))
    country = blank_to_null(F.col("Country"))
    cands = (screener.select("Symbol", country.alias("Country"), cap.alias("Market_Cap"))
             .where(F.col("Market_Cap").isNotNull() & ~F.isnan("Market_Cap")
                    & (F.col("Market_Cap") > F.lit(threshold)) & F.col("Country").isNotNull()))
    order = [(F.col("Country") == F.lit(home_country)).cast("int"), F.col("Market_Cap").desc(), F.col("Symbol")]
    top = cands.orderBy(*order).limit(n)
    return top.withColumn("pick", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
