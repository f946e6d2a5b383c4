"""Missing pay filled in from respondents alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import usd_amount
from tabulon.operators.lines import survey_lines
from tabulon.operators.ranks import ordered_positions
from tabulon.schema import LINE_KEY
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table


def _alike(country="country", years="years_coding_prof"):
    """What a donor and a receiver share, from the closest likeness to none: both answers, the country, nothing."""
    none = F.lit(None).cast("string")
    levels = [(0, F.col(country), F.col(years)), (1, F.col(country), none), (2, none, none)]
    return F.explode(F.array(*[
        F.struct(F.lit(n).alias("level"), c.alias("country"), y.alias("years")) for n, c, y in levels])).alias("alike")


def impute_pay(responses: DataFrame) -> DataFrame:
    """US-dollar pay of every line, taken from a donor where it is not stated.

    A donor has the same country and experience; where nobody has, the same
    country; else it is anyone.  Donors and receivers stand in an order drawn by
    a hash of their line, and receivers take the donors in turn, so all donors of
    a group serve equally often, give or take one, and a rerun gives the same rows.
    Places are found over ranges of the order, so no task gathers a group.
    Without any donor, pay stays NULL.
    """
    lines = survey_lines(responses, ["country", "years_coding_prof", "converted_salary"])
    lines = cut_lineage(lines.select(*LINE_KEY, "country", "years_coding_prof", usd_amount().alias("usd")))
    drawn = [F.xxhash64(*LINE_KEY).asc(), *[F.col(c).asc() for c in LINE_KEY]]
    stated = lines.filter("usd is not null")
    donors = ordered_positions(stated.select(*LINE_KEY, "usd", _alike()), drawn, "alike").select(
        "alike", F.col("rows_before").alias("turn"), "usd", F.col("src_file").alias("donor_file"), F.col("src_line").alias("donor_line"))
    groups = ["country", "years_coding_prof"]
    receivers = ordered_positions(lines.filter("usd is null").drop("usd"), drawn, groups)
    # The closest likeness with a donor, once for each combination of answers.
    sizes = stated.select(_alike()).groupBy("alike").agg(F.count(F.lit(1)).alias("donors"))
    closest = lines.filter("usd is null").select(*groups).distinct().select(*groups, _alike()).join(sizes, "alike").groupBy(*groups).agg(
        F.min(F.struct("alike.level", "alike", "donors")).alias("closest")).select(
        F.col("country").alias("_country"), F.col("years_coding_prof").alias("_years"), "closest.alike", "closest.donors")
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("years_coding_prof").eqNullSafe(F.col("_years"))
    # Groups begin at different donors, so that small ones don't all take the first.
    turn = F.pmod(F.col("rows_before") + F.pmod(F.xxhash64(*groups), F.col("donors")), F.col("donors"))
    served = receivers.join(closest, same, "left").withColumn("turn", turn).join(donors, ["alike", "turn"], "left")
    columns = [*LINE_KEY, "usd", "imputed", "donor_file", "donor_line"]
    none = {"imputed": F.lit(False), "donor_file": F.lit(None).cast("string"), "donor_line": F.lit(None).cast("bigint")}
    return served.withColumn("imputed", F.col("donor_file").isNotNull()).select(*columns).unionByName(
        stated.withColumns(none).select(*columns))


def impute_pay_job(spark: SparkSession, tables: str) -> DataFrame:
    return impute_pay(read_table(spark, tables, "responses"))
